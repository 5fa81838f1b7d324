"""Mixing sources to target weights by pivotal dependent rounding.

A source of ``s`` words that should contribute ``t`` words gives each of its
documents ``t / s`` copies.  The whole part is taken as it is; the fraction is
a probability, and dependent rounding turns all fractions into 0 or 1: two
documents of a source meet, and words move from one fraction to the other, in
a random direction weighted to leave both expectations unchanged, until one
of them is 0 or 1.  The words taken from the source stay the same at every
meeting, so the mix misses a target by less than one document.

Meetings form a reduction tree.  Documents are dealt over groups of a fixed
size by a hash of their id, whatever their source, so a source that holds most
rows is spread like any other.  Each group leaves at most one undecided
document per source, and those meet in the next, smaller set of groups.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import landed, stored

WORD = r"[^\x20\x09-\x0D]+"


def proportional_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    together get ``share`` times all words.  A target stops at ``most`` times
    its source's words; what is above is shared out again by weight until no
    target is above.  The table has one row per source.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn(
        "weight", F.get(cycle, (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights))
    ).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap / weight.  With the first k
    # at their caps, the others get `level` words per unit of weight, which
    # is right for the first k whose next source stays below its cap; a later k
    # leaves less.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    levelled = ranked.withColumn(
        "level",
        (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)),
    )
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    level = F.max(fits).over(everything)
    return levelled.withColumn("target", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target"
    )


def _meet(words: list[float], part: list[float], draw: list[float]) -> list[float]:
    """Dependent rounding of the fractions ``part`` of one source's documents
    of ``words`` words: at most one fraction is left between 0 and 1.

    Documents come in the order of their size, largest first, so that the one
    left open tends to be small.
    """
    part, held = list(part), None
    for new, value in enumerate(part):
        if not 0 < value < 1:
            continue
        if held is None:
            held = new
            continue
        up = min(words[held] * (1 - part[held]), words[new] * value)
        down = min(words[held] * part[held], words[new] * (1 - value))
        moved = up if draw[new] * (up + down) < down else -down
        for doc, change in ((held, moved), (new, -moved)):
            part[doc] += change / words[doc]
            if abs(part[doc] - round(part[doc])) < 1e-9:
                part[doc] = float(round(part[doc]))
        held = next((doc for doc in (held, new) if 0 < part[doc] < 1), None)
    return part


def _meet_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "doc_id", "draw"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    part = rows["part"].to_numpy(copy=True)
    for index in rows.groupby("source", dropna=False, sort=False).indices.values():
        part[index] = _meet(*(rows[c].to_numpy(float)[index].tolist() for c in ("size", "part", "draw")))
    return rows.assign(part=part)


def mix_to_targets(sizes: DataFrame, targets: DataFrame, group_rows: int = 1024, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``sizes`` with ``copies``.

    ``sizes`` holds (doc_id, source, size); ``targets`` one row per source with
    ``source_size`` and ``target`` words.  A document is taken ``floor(r)`` or
    ``floor(r) + 1`` times, where ``r = target / source_size``, and not at all
    if it has no words.  The last open document of a source is rounded to the
    nearer side.  The same input and ``seed`` give the same mix, however the
    rows are partitioned.  An empty table gives an empty mix.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]), "left")
        .select("doc_id", sizes["source"], "size", "source_size", "target", ratio.alias("ratio"))
        .withColumn("ratio", F.when(F.col("size") > 0, F.col("ratio")).otherwise(0.0))
        .withColumn("whole", F.floor("ratio"))
        .withColumn("part", F.col("ratio") - F.col("whole"))
    )
    groups = max(1, -(-sizes.count() // group_rows))
    decided = None
    level = 0
    while True:
        dealt = rows.withColumn("draw", (F.xxhash64("doc_id", F.lit(seed + level)) / F.lit(2.0**64)) + 0.5).withColumn(
            "group", F.pmod(F.xxhash64("doc_id", F.lit(-seed - level)), F.lit(groups))
        )
        met = dealt.groupBy("group").applyInPandas(_meet_in_group, dealt.schema).select(rows.columns)
        if groups == 1:
            last = met.withColumn("part", F.round("part"))
            break
        met = stored(met, "mix")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        closed = met.where(~is_open)
        decided = closed if decided is None else decided.unionByName(closed)
        rows = met.where(is_open)
        groups = min(groups // 2, -(-rows.count() // group_rows)) or 1
        level += 1
    everything = last if decided is None else decided.unionByName(last)
    return everything.withColumn("copies", (F.col("whole") + F.col("part")).cast("long")).drop("whole", "part", "ratio")


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of every text (null: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def mix_documents(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Mix all documents so that sources reach targets in proportion to
    ``weights``: (doc_id, size, source_size, target, taken, source, copies).

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted.  Documents without words are never taken.
    """
    return mix_sizes(word_counts(docs), weights, share, most)


def mix_sizes(sizes: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``mix_documents`` for documents whose (doc_id, source, size) is known."""
    sizes = stored(sizes, "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(proportional_targets(totals, weights, share, most), "targets")
    return mix_to_targets(sizes, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mix_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of every landed document, sources weighing 3, 1, 2, repeating."""
    return mix_documents(landed(spark, folder, "documents"), weights=[3, 1, 2])
