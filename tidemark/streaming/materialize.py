"""Keep a current-state table up to date from a change stream.

The stored table holds one row per key with the version of the last change
applied to it and a ``_tm_deleted`` flag, so that a delete is remembered and
a late or redelivered older change cannot bring a row back.  It is
partitioned by a hash bucket of the key: applying changes reads and rewrites
only the buckets their keys fall in (dynamic partition overwrite).  A
:class:`MaintainedTable` gathers the changes of several micro-batches first.

Within a batch the latest change per key is a ``max_by`` aggregate; it wins
over the stored row only when it is later in version order.  Re-applying a
batch therefore changes nothing, which makes replays safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reconstruct as R
from tidemark.spec import TableSpec

DEFAULT_BUCKETS = 64
# Rows per hash bucket aimed at when sizing the table from its baseline.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 32768
#: Micro-batches whose changes are kept beside a stored table before they are merged into it.
MERGE_EVERY = 50


def buckets_for(rows: int) -> int:
    """Hash buckets for a table of ``rows`` rows: one per two million rows,
    at least one, so a micro-batch rewrites a bounded slice of the table."""
    return max(1, min(MAX_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def initial_state(baseline: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  version: Sequence[Column], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """State rows for a baseline: one per key (repeats collapse), with its version."""
    vstruct = F.struct(*[c.alias(f"v{i}") for i, c in enumerate(version)])
    rec = F.struct(*[F.col(c) for c in columns if c not in keys], vstruct.alias("_tm_version"))
    latest = baseline.groupBy(*keys).agg(F.max_by(rec, vstruct).alias("_tm_r"))
    return latest.select(
        *[F.col(k) for k in keys],
        *[F.col("_tm_r")[c].alias(c) for c in columns if c not in keys],
        F.col("_tm_r._tm_version").alias("_tm_version"),
        F.lit(False).alias("_tm_deleted"),
        _bucket(keys, buckets).alias("_tm_bucket"),
    ).select(*columns, "_tm_version", "_tm_deleted", "_tm_bucket")


def write_state(state: DataFrame, path: str):
    """Write the initial state; returns its schema for later reads."""
    state.write.mode("overwrite").partitionBy("_tm_bucket").parquet(path)
    return state.schema


def read_state(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def apply_changes(spark: SparkSession, changes: DataFrame, path: str, schema, keys: Sequence[str],
                  columns: Sequence[str], version: Sequence[Column], deleted: Column,
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply one batch of changes to the stored state at ``path``.

    ``version`` orders changes of one key; ``deleted`` marks removals.  Rows
    with a NULL key column are skipped.
    """
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    vstruct = F.struct(*[c.alias(f"v{i}") for i, c in enumerate(version)])
    rec = F.struct(*[F.col(c) for c in columns if c not in keys],
                   vstruct.alias("_tm_version"), deleted.alias("_tm_deleted"))
    latest = (changes.filter(keep).groupBy(*keys).agg(F.max_by(rec, vstruct).alias("_tm_r"))
              .select(*keys, "_tm_r", _bucket(keys, buckets).alias("_tm_bucket")))
    # Touched buckets are at most ``buckets`` small integers.
    touched = [r[0] for r in latest.select("_tm_bucket").distinct().collect()]
    if not touched:
        return
    stored = read_state(spark, path, schema).filter(F.col("_tm_bucket").isin(touched))
    old = stored.select(*keys, F.struct(*[F.col(c) for c in columns if c not in keys],
                                        "_tm_version", "_tm_deleted").alias("_tm_o"), "_tm_bucket")
    j = old.join(latest.drop("_tm_bucket"), list(keys), "full_outer")
    newer = F.col("_tm_o").isNull() | (F.col("_tm_r").isNotNull() & (F.col("_tm_r._tm_version") > F.col("_tm_o._tm_version")))
    pick = F.when(newer, F.col("_tm_r")).otherwise(F.col("_tm_o"))
    merged = j.select(*keys, pick.alias("_tm_p")).select(
        *keys, *[F.col("_tm_p")[c].alias(c) for c in columns if c not in keys],
        F.col("_tm_p._tm_version").alias("_tm_version"), F.col("_tm_p._tm_deleted").alias("_tm_deleted"),
        _bucket(keys, buckets).alias("_tm_bucket"),
    ).select(*columns, "_tm_version", "_tm_deleted", "_tm_bucket")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_tm_bucket").parquet(path))


def current_rows(spark: SparkSession, path: str, schema, columns: Sequence[str]) -> DataFrame:
    """The visible table: live rows of the stored state."""
    return read_state(spark, path, schema).filter(~F.col("_tm_deleted")).select(*columns)


class MaintainedTable:
    """The current rows of one declared table: its baseline, stored at ``path`` and
    kept up to date from change-log rows.

    A micro-batch only adds its latest change per key to the recent changes beside the
    stored table.  They are merged into it when the rows are read, and after
    :data:`MERGE_EVERY` micro-batches, so that a small batch does not rewrite a large table.
    """

    def __init__(self, spark: SparkSession, baseline: DataFrame, spec: TableSpec, path: str):
        self._spark, self._spec, self._path = spark, spec, path
        self._buckets = buckets_for(baseline.count())
        version = [F.timestamp_micros(F.lit(-2208988800000000)), F.lit(0), F.lit("")]
        first = initial_state(R.conform_baseline(baseline, spec), spec.keys, spec.column_names, version, self._buckets)
        self._schema = write_state(first, path)
        self._recent_schema = first.drop("_tm_bucket").withColumn("_tm_applied", F.lit(0)).schema
        self._applied = self._merged = self._counted = 0
        self._live: int | None = None

    def apply(self, log: DataFrame) -> None:
        """Apply change-log rows of any table; those of others and unreadable ones are skipped."""
        spec = self._spec
        changes = R.typed_changes(log, spec).filter(F.col("ERROR").isNull() & ~R.key_missing(spec.keys))
        version = F.struct(F.col("MD_op_ts").alias("v0"), F.length("MD_pos").alias("v1"), F.col("MD_pos").alias("v2"))
        deleted = F.coalesce(F.col("MD_op_type") == "D", F.lit(False))
        latest = self._latest(changes.select(*spec.column_names, version.alias("_tm_version"), deleted.alias("_tm_deleted"),
                                             F.lit(self._applied + 1).alias("_tm_applied")))
        latest.write.mode("append").parquet(self._recent_path())
        self._applied += 1
        if self._applied - self._merged >= MERGE_EVERY:
            self.merge()

    def merge(self) -> None:
        """Bring the recent changes into the stored table."""
        if self._merged == self._applied:
            return
        version = [F.col("_tm_version")[v] for v in ("v0", "v1", "v2")]
        apply_changes(self._spark, self._latest(self._recent()), self._path, self._schema, self._spec.keys,
                      self._spec.column_names, version, F.col("_tm_deleted"), self._buckets)
        self._merged = self._applied

    def rows(self) -> DataFrame:
        self.merge()
        return current_rows(self._spark, self._path, self._schema, self._spec.column_names)

    def live_rows(self) -> int:
        """The number of current rows.  Only keys that changed since the last call are looked up."""
        keys, live = self._spec.keys, ~F.col("_tm_deleted")
        stored = read_state(self._spark, self._path, self._schema)
        if self._live is None or self._counted < self._merged:
            self._live, self._counted = stored.filter(live).count(), self._merged
        if self._counted < self._applied:
            recent, order = self._recent(), _first_applied_of_latest()
            new = F.col("_tm_applied") > self._counted
            versions = stored.withColumn("_tm_applied", F.lit(0)).select(*recent.columns).unionByName(recent)
            touched = recent.filter(new).select(*keys).distinct()
            gains = (versions.join(touched, list(keys), "left_semi").groupBy(*keys)
                     .agg(F.max_by(live, order).alias("now"), F.max_by(live, F.when(~new, order)).alias("before")))
            count = F.count_if("now") - F.count_if("before")
            self._live, self._counted = self._live + gains.agg(count).first()[0], self._applied
        return self._live

    def _recent_path(self) -> str:
        return f"{self._path}-recent-{self._merged}"

    def _recent(self) -> DataFrame:
        return read_state(self._spark, self._recent_path(), self._recent_schema)

    def _latest(self, changes: DataFrame) -> DataFrame:
        """One row per key, in the columns of the recent changes."""
        keys, names = self._spec.keys, self._recent_schema.names
        rest = [c for c in names if c not in keys]
        latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), _first_applied_of_latest()).alias("_tm_r"))
        return latest.select(*keys, "_tm_r.*").select(*names)


def _first_applied_of_latest() -> Column:
    """Order of changes of one key; of equal versions, the one applied first counts."""
    return F.struct("_tm_version", -F.col("_tm_applied"))
