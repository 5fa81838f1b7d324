"""Command line: ``python -m ledgerline`` (or ``spark-submit`` with this
module) runs a full or daily refresh, or any ready-made job over landed tables.

    python -m ledgerline --master local[8] full-refresh --database retail --input /data/inbox
    python -m ledgerline daily-refresh --database retail --input /data/inbox
    python -m ledgerline job customer_rfm --data /data/landed --output /data/out/rfm
    python -m ledgerline list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import (
    changes,
    entities,
    feeds,
    fields,
    forecasts,
    learning,
    lines,
    loads,
    matching,
    order_documents,
    people,
    publishing,
    quality,
    reach,
    refresh,
    repairs,
    retail,
    retention,
    stages,
)
from ledgerline.streaming import landing, messages

_MODULES = (
    retail, fields, lines, quality, changes, retention, stages, publishing, feeds, loads, entities, learning, messages, landing,
    forecasts, matching, order_documents, people, reach, repairs,
)


def ready_made_jobs() -> dict[str, object]:
    """Every ``<name>_at(spark, folder)`` job, by name."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_at") and callable(getattr(module, attr)):
                jobs[attr[: -len("_at")]] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, what in (("full-refresh", "rebuild the 14 tables from one input folder"), ("daily-refresh", "bring them up to date from its new order files")):
        run = sub.add_parser(name, help=what)
        run.add_argument("--database", required=True)
        run.add_argument("--input", required=True)
        run.add_argument("--location", default=None)
    job = sub.add_parser("job", help="run a ready-made job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder of landed Parquet tables")
    job.add_argument("--output", required=True)
    sub.add_parser("list", help="list the ready-made jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(ready_made_jobs()))
        return 0
    builder = SparkSession.builder.appName("ledgerline")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.command == "daily-refresh":
        refresh.daily_refresh(spark, args.input, args.database, args.location)
    elif args.command == "full-refresh":
        stages.full_refresh(spark, args.input, args.database, args.location).show(truncate=False)
    else:
        jobs = ready_made_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        jobs[args.name](spark, args.data).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
