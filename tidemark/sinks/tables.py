"""Landing tables: creation, insert-only appends, routing and rejects.

Tables are Parquet data-source tables at explicit locations, so that their
files live in a shared folder and outlive the session.  Writers never
create, truncate or relax a table they append to.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, location: str, prefix: str = "tm") -> str:
    """Create a database whose managed tables live under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def create_table(spark: SparkSession, name: str, ddl: str, location: str | None = None,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create an empty Parquet table if it is missing; True when created.

    ``ddl`` is a Spark column list such as ``"a BIGINT, b STRUCT<x: INT>"``.
    Creating again changes nothing.
    """
    if spark.catalog.tableExists(name):
        return False
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts}{loc}")
    return True


def describe_columns(spark: SparkSession, name: str, label: str | None = None,
                     order: Sequence[str] | None = None) -> DataFrame:
    """One row per column of a catalog table: ordinal, name and SQL type.

    The catalog lists partition columns last; ``order`` gives the declared
    column order to number them by instead.
    """
    fields = {f.name: f for f in spark.table(name).schema.fields}
    names = list(order) if order else list(fields)
    rows = [(label or name, i + 1, n, fields[n].dataType.simpleString()) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "table_name STRING, ordinal INT, column_name STRING, data_type STRING")


def append_table(df: DataFrame, name: str) -> None:
    """Insert-only append into an existing table, columns matched by name.

    The table must exist; its schema is not relaxed.  Missing columns are
    an error, extra columns are dropped.
    """
    aligned(df, name).write.insertInto(name)


def aligned(df: DataFrame, name: str) -> DataFrame:
    """The columns of an existing table, in its order and types."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name} does not exist; create it before appending")
    target = spark.table(name).schema
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"columns {missing} missing for table {name}")
    return df.select(*[F.col(f"`{have[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                       for f in target.fields])


#: Names the micro-batch that brought a row; hidden by the view of a stream table.
BATCH = "stream_batch"


def create_stream_table(spark: SparkSession, name: str, ddl: str, location: str | None = None,
                        partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table for streams to append to, if it is missing.

    The rows lie in ``<name>_rows``, partitioned by the micro-batch that brought
    them, so that a replayed batch replaces its own rows.  ``name`` is a view of the
    declared columns.
    """
    created = create_table(spark, f"{name}_rows", f"{ddl}, {BATCH} STRING", location, [BATCH, *partition_by])
    columns = ", ".join(f"`{c}`" for c in StructType.fromDDL(ddl).names)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM {name}_rows")
    return created


def append_batch(df: DataFrame, name: str, batch: str) -> None:
    """Write a batch to a table of :func:`create_stream_table`.  Writing a batch of the same
    name again replaces it, so that a replay adds nothing, wherever a run stopped.

    Only partitions that receive rows are replaced.  Spark prepares them aside, so several
    streams can write to one table at a time.
    """
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    stored = df.sparkSession.table(f"{name}_rows").columns
    rows = aligned(df, name).withColumn(BATCH, F.lit(batch)).select(*[f"`{c}`" for c in stored])
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(f"{name}_rows", overwrite=True)
    finally:
        conf.set(mode, before)


class BatchLedger:
    """Writes each micro-batch once per output, although ``foreachBatch`` may
    replay it after a failure.

    Stream tables replace a replayed batch (:func:`append_batch`).  Other outputs write a
    marker into the query's checkpoint folder when they are done, and a
    replayed batch skips them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _path(self, output: str, batch_id: int | str):
        jvm = self._spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{output}/{batch_id}")

    def _fs(self, path):
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        return path.getFileSystem(conf)

    def done(self, output: str, batch_id: int) -> bool:
        path = self._path(output, batch_id)
        return self._fs(path).exists(path)

    def mark(self, output: str, batch_id: int, info: dict | None = None) -> None:
        path = self._path(output, batch_id)
        stream = self._fs(path).create(path, True)
        stream.write(bytearray(json.dumps(info or {}).encode()))
        stream.close()

    def append_once(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write a batch to a stream table; several streams may share one."""
        stream = hashlib.sha256(self._folder.encode()).hexdigest()[:12]
        append_batch(df, table, f"{stream}-{batch_id}")

    def write_once(self, output: str, batch_id: int, write) -> bool:
        """Run ``write()`` unless this batch already wrote ``output``."""
        if self.done(output, batch_id):
            return False
        write()
        self.mark(output, batch_id)
        return True


def split_rejects(df: DataFrame, error: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows on an error expression: (good rows, rows with ``error``)."""
    flagged = df.withColumn("_tm_split_error", error)
    good = flagged.filter(F.col("_tm_split_error").isNull()).drop("_tm_split_error")
    bad = flagged.filter(F.col("_tm_split_error").isNotNull()).withColumnRenamed("_tm_split_error", "error")
    return good, bad


def route_to_tables(df: DataFrame, dest_col: str, targets: dict[str, str],
                    columns: dict[str, Sequence[str]], batch_id: int | None = None,
                    ledger: BatchLedger | None = None) -> None:
    """Append each row to the table its ``dest_col`` names.

    ``targets`` maps destination names to catalog tables and ``columns`` the
    destination names to the columns written.  The input should be persisted
    by the caller, as it is filtered once per destination.
    """
    for dest, table in targets.items():
        rows = df.filter(F.col(dest_col) == F.lit(dest)).select(*columns[dest])
        if ledger is not None and batch_id is not None:
            ledger.append_once(rows, table, batch_id)
        else:
            append_table(rows, table)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
