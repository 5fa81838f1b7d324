"""Where jobs keep intermediate and scratch tables.

Jobs that must cut lineage or stage data write to the shared folder the
cluster names in ``spark.checkpoint.dir`` -- never to a machine-local
temporary folder, which an executor on another host could not read.  Only a
``local[...]`` session, where driver and executors share one machine, gets a
fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster session without ``spark.checkpoint.dir``; a local
    session without it gets a new temporary folder (set as its checkpoint
    directory, so ``DataFrame.checkpoint`` works too).
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="ledgerline-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading
    it back, cutting the lineage (``DataFrame.checkpoint``)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
