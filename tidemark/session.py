"""Session-level helpers: shared work folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (as the context has it, or as
    set on the session).  Only a local-mode session without that setting
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    base = checkpoint_root(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over the cluster when a scan yields too few splits.

    A small file (one row group) is one split, so the CPU-heavy JSON work
    above it would run in a single task.  Large inputs already have at least
    the default parallelism in splits and pass through unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a DataFrame to a fresh table in the shared work folder and read
    it back: what follows neither recomputes it nor depends on the executors
    that made it."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
