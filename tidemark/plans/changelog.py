"""Flow A over the landed change log: the STORE_SALES and INVENTORY layers.

Inputs in ``tables_dir``: ``image_feed`` (the keyed stream of image
envelopes as landed), ``store_sales`` (bulk baseline) and ``table_registry``
(declared tables).  The log is decoded in batch here; the streaming landing
job in :mod:`tidemark.plans.landing` writes the same rows to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.functions.merge import register_merge_function as _register_merge
from tidemark.functions.timeutil import utc_instant
from tidemark.operators import history as H
from tidemark.operators.capture import record_json
from tidemark.operators import reconstruct as R
from tidemark.session import new_work_dir, read_table, spread
from tidemark.spec import TableSpec, specs_from_registry

SNAPSHOT_AT = "2024-02-15 00:00:00"
INVENTORY_AT = "2024-03-01 00:00:00"
PRUNE_HORIZON = "2024-03-01 00:00:00"
DIFF_OLD_AT = "2024-02-01 00:00:00"
DIFF_NEW_AT = "2024-03-01 00:00:00"


def spec(spark: SparkSession, tables_dir: str, name: str) -> TableSpec:
    return specs_from_registry(read_table(spark, tables_dir, "table_registry"))[name]


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.decode_image_envelope(spread(read_table(spark, tables_dir, "image_feed")))


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic change log: accepted image-feed messages, repeats kept."""
    return E.change_log_rows(decoded_feed(spark, tables_dir))


def change_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image-feed messages refused by the landing, with their raw text."""
    return E.change_log_rejects(decoded_feed(spark, tables_dir))


def change_log_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows per exact (table, op_type)."""
    return change_log(spark, tables_dir).groupBy("table", "op_type").agg(F.count(F.lit(1)).alias("rows"))


def _changes(spark, tables_dir, name):
    s = spec(spark, tables_dir, name)
    return s, R.typed_changes(change_log(spark, tables_dir), s)


def table_merged(spark: SparkSession, tables_dir: str, name: str, baseline: str | None = None) -> DataFrame:
    """Merged layer of any declared table: its error-free typed changes, plus
    the rows of the ``baseline`` table stamped as inserts when given."""
    s, changes = _changes(spark, tables_dir, name)
    if baseline is None:
        return changes.filter(F.col("ERROR").isNull()).drop("ERROR")
    return R.union_baseline(changes, read_table(spark, tables_dir, baseline), s)


def table_history(spark: SparkSession, tables_dir: str, name: str, baseline: str | None = None,
                  mode: str = "exact") -> DataFrame:
    """Version history of any declared table from the change log."""
    return R.history(table_merged(spark, tables_dir, name, baseline), spec(spark, tables_dir, name), mode=mode)


def table_snapshot(spark: SparkSession, tables_dir: str, name: str, at: str | None = None,
                   baseline: str | None = None) -> DataFrame:
    """Any declared table as it stood at ``at`` (UTC text), or now."""
    instant = utc_instant(at) if at else F.current_timestamp()
    return R.snapshot(table_merged(spark, tables_dir, name, baseline), spec(spark, tables_dir, name), at=instant)


def store_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed STORE_SALES changes with ``ERROR`` and the ``MD_`` columns."""
    return _changes(spark, tables_dir, "store_sales")[1]


def _merged(spark, tables_dir):
    s, changes = _changes(spark, tables_dir, "store_sales")
    return s, changes, R.union_baseline(changes, read_table(spark, tables_dir, "store_sales"), s)


def store_sales_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed changes plus the baseline stamped as inserts at 1900-01-01."""
    return _merged(spark, tables_dir)[2]


def store_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every STORE_SALES version with an exact validity interval."""
    s, _, merged = _merged(spark, tables_dir)
    return R.history(merged, s, mode="exact")


def store_sales_history_lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History where each version starts at the previous version's time."""
    s, _, merged = _merged(spark, tables_dir)
    return R.history(merged, s, mode="lagged")


def store_sales_history_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows history cannot place: merge errors and NULL keys."""
    s, changes = _changes(spark, tables_dir, "store_sales")
    return R.history_rejects(changes, read_table(spark, tables_dir, "store_sales"), s)


def store_sales_snapshot_as_of(spark: SparkSession, tables_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """STORE_SALES as it stood at an instant (UTC)."""
    s, _, merged = _merged(spark, tables_dir)
    return R.snapshot(merged, s, at=utc_instant(at))


def store_sales_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STORE_SALES now: the last version of every key, deletes absent."""
    s, _, merged = _merged(spark, tables_dir)
    return R.snapshot(merged, s, at=F.current_timestamp())


def store_sales_snapshot_lagged_as_of(spark: SparkSession, tables_dir: str,
                                      at: str = SNAPSHOT_AT) -> DataFrame:
    """The closed-interval predicate over lagged history at an instant."""
    s, _, merged = _merged(spark, tables_dir)
    hist = R.history(merged, s, mode="lagged")
    return H.live_at(hist, utc_instant(at), mode="lagged").select(*s.column_names)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History in non-decreasing operation-time order (a final global sort).
    Rows of one time, such as the whole baseline, are ordered by key and
    position, so that the sort can split them."""
    hist = store_sales_history(spark, tables_dir)
    return hist.orderBy("MD_op_ts", *spec(spark, tables_dir, "store_sales").keys, "MD_pos")


def prune_history_before(spark: SparkSession, tables_dir: str, horizon: str = PRUNE_HORIZON) -> DataFrame:
    """Store the history, then rewrite it without the versions that ended at
    or before the horizon; every snapshot at or after the horizon is still
    answerable from what is kept."""
    work = new_work_dir(spark, "prune_history_before")
    stored = work + "/history"
    store_sales_history(spark, tables_dir).write.mode("overwrite").parquet(stored)
    return prune_stored_history(spark, stored, work + "/history_pruned", utc_instant(horizon))


def prune_stored_history(spark: SparkSession, path: str, out: str, horizon) -> DataFrame:
    """Write the kept versions of a stored history to ``out`` and read them
    back; versions whose ``validity_end`` is at or before ``horizon`` go."""
    end = F.col("validity_end")
    spark.read.parquet(path).filter(end.isNull() | (end > horizon)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def store_sales_snapshot_diff(spark: SparkSession, tables_dir: str,
                              old_at: str = DIFF_OLD_AT, new_at: str = DIFF_NEW_AT) -> DataFrame:
    """Rows inserted, changed or deleted between two instants, with images."""
    s, _, merged = _merged(spark, tables_dir)
    diff = H.changes_between(merged.filter(~R.key_missing(s.keys)), s.keys, "MD_op_ts", R.version_tiebreak(),
                             F.col("MD_op_type"), s.column_names, utc_instant(old_at), utc_instant(new_at))
    return diff.select(*s.keys, "op_type", record_json(F.col("before")).alias("before"),
                       record_json(F.col("after")).alias("after"))


def register_cdc_views(spark: SparkSession, tables_dir: str, prefix: str = "store_sales") -> DataFrame:
    """Register the changes, merged, history and snapshot views and read the
    snapshot through SQL."""
    s, changes, merged = _merged(spark, tables_dir)
    names = register_views(changes, merged, s, prefix)
    return spark.sql(f"SELECT * FROM {names['snapshot']}")


def register_views(changes: DataFrame, merged: DataFrame, s: TableSpec, prefix: str) -> dict[str, str]:
    """Expose the four layers as replaceable temporary views."""
    names = {layer: f"{prefix}_{layer}" for layer in ("changes", "merged", "history", "snapshot")}
    changes.createOrReplaceTempView(names["changes"])
    merged.createOrReplaceTempView(names["merged"])
    R.history(merged, s).createOrReplaceTempView(names["history"])
    R.snapshot(merged, s, at=F.current_timestamp()).createOrReplaceTempView(names["snapshot"])
    return names


def register_merge_function(spark: SparkSession, tables_dir: str, name: str = "merge_store_sales_images") -> DataFrame:
    """Register the image merge as a SQL function and apply it to the log."""
    s = spec(spark, tables_dir, "store_sales")
    _register_merge(spark, name, s.columns)
    change_log(spark, tables_dir).createOrReplaceTempView("tm_change_log")
    fields = ", ".join(f"m.`{c}`" for c in ["ERROR", *s.column_names])
    return spark.sql(
        f"SELECT {fields}, key AS MD_key, op_ts AS MD_op_ts, current_ts AS MD_current_ts, "
        f"pos AS MD_pos, op_type AS MD_op_type "
        f"FROM (SELECT *, {name}(before, after) AS m FROM tm_change_log "
        f"WHERE `table` = '{s.source_name}')"
    )


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of INVENTORY from the change log alone (no baseline)."""
    return table_history(spark, tables_dir, "inventory")


def inventory_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INVENTORY now: the last version of every key from the change log."""
    return table_snapshot(spark, tables_dir, "inventory")


def inventory_snapshot_as_of(spark: SparkSession, tables_dir: str, at: str = INVENTORY_AT) -> DataFrame:
    """INVENTORY quantities as known at an instant."""
    return table_snapshot(spark, tables_dir, "inventory", at=at)
