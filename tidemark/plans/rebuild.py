"""Rebuild the current state of every registered table in one run.

Inputs in ``tables_dir``: ``table_registry``, ``image_feed``, ``replica_messages`` and the
tables named as baselines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators import reconstruct as R
from tidemark.operators import replicate as RP
from tidemark.plans import changelog as C
from tidemark.plans import replica
from tidemark.session import new_work_dir, read_table, stored
from tidemark.sinks.tables import append_table, create_database, create_table, union_all
from tidemark.spec import TableSpec, specs_from_registry

UNUSABLE_DDL = "table_name STRING, error STRING, `row` STRING, op_ts TIMESTAMP, pos STRING"
REPORT_DDL = "table_name STRING, changes BIGINT, live_rows BIGINT, deleted_keys BIGINT, last_change BIGINT"
BASELINES = {"store_sales": "store_sales"}


def table_changes(log: DataFrame, events: DataFrame, s: TableSpec) -> DataFrame:
    """One table's changes from both feeds: ``ERROR``, the declared columns, ``op_ts``,
    ``pos`` and ``op_type``.  Only the feed that names the table's source has any."""
    images = R.typed_changes(log, s).select("ERROR", *s.column_names, F.col("MD_op_ts").alias("op_ts"),
                                            F.col("MD_pos").alias("pos"), F.col("MD_op_type").alias("op_type"))
    if s.source_name != f"{replica.SOURCE_SCHEMA}.{s.name}":
        return images
    messages = RP.rows_for(events, s, keep=["metadata"]).select(
        F.lit(None).cast("string").alias("ERROR"), *s.column_names, F.col("metadata.TimeStamp").alias("op_ts"),
        F.col("metadata.idstring").alias("pos"), F.substring("metadata.OperationName", 1, 1).alias("op_type"))
    return images.unionByName(messages)


def rebuild_all_tables(spark: SparkSession, tables_dir: str, baselines: dict[str, str] | None = None) -> DataFrame:
    """Store the current rows of every registered table, and report what came out.

    A table that is registered later needs no code: its registry row says which source
    it follows, its key and its columns.  Each feed is decoded once for all tables.  Changes
    that cannot be used (unreadable images, no key, no time) go to a table of their own.
    """
    baselines = BASELINES if baselines is None else baselines
    work = new_work_dir(spark, "rebuild_all_tables")
    db = create_database(spark, work + "/warehouse")
    create_table(spark, f"{db}.unusable_changes", UNUSABLE_DDL, work + "/unusable_changes")
    log = stored(C.change_log(spark, tables_dir), "change_log")
    events = stored(replica.classified(spark, tables_dir).filter("status = 'written'").select(
        "status", "destination", "metadata", "_tm_lkeys", "_tm_vals"), "events")
    reports = []
    for name, s in specs_from_registry(read_table(spark, tables_dir, "table_registry")).items():
        changes = table_changes(log, events, s)
        unusable = F.col("ERROR").isNotNull() | R.key_missing(s.keys) | F.col("op_ts").isNull()
        versions = changes.withColumns({"unusable": unusable, "change_ts": F.col("op_ts")}).drop("ERROR")
        if name in baselines:
            rows = H.stamp_baseline(R.conform_baseline(read_table(spark, tables_dir, baselines[name]), s))
            versions = versions.unionByName(rows.filter(~R.key_missing(s.keys)).select(
                *s.column_names, F.col("MD_op_ts").alias("op_ts"), F.col("MD_pos").alias("pos"),
                F.col("MD_op_type").alias("op_type")), allowMissingColumns=True)
        create_table(spark, f"{db}.{name}", s.ddl(), f"{work}/{name}")
        # The figures are taken while the rows are stored, so that no key is read again for them.
        figures = Observation(name)
        state = _last_versions(versions, s).observe(
            figures, F.coalesce(F.sum("changes"), F.lit(0)).alias("changes"), F.count_if(~F.col("deleted")).alias("live_rows"),
            F.count_if("deleted").alias("deleted_keys"), F.unix_micros(F.max("last_change")).alias("last_change"),
            F.sum("unusable").alias("unusable"))
        append_table(state.filter("NOT deleted").select(*s.column_names), f"{db}.{name}")
        figure = figures.get
        if figure.pop("unusable"):  # else the changes need not be read again
            append_table(changes.filter(unusable).select(
                F.lit(name).alias("table_name"), F.coalesce("ERROR", F.lit("no key or time")).alias("error"),
                F.to_json(F.struct(*s.column_names)).alias("row"), "op_ts", "pos"), f"{db}.unusable_changes")
        reports.append(spark.createDataFrame([{"table_name": name, **figure}], REPORT_DDL)
                       .withColumn("last_change", F.timestamp_micros("last_change")))
    return union_all(reports)


def _last_versions(versions: DataFrame, s: TableSpec) -> DataFrame:
    """Per key its last version, whether that is a delete, how many changes led to it, and how
    many were ``unusable``; without a usable one there is no version.  Baseline rows have no
    ``change_ts`` and are not counted."""
    usable = F.coalesce(~F.col("unusable"), F.lit(True))
    order = F.when(usable, F.struct("op_ts", F.length("pos").alias("width"), "pos"))
    change = F.when(usable, F.col("change_ts"))
    values = [c for c in s.column_names if c not in s.keys]
    record = F.struct(*values, H.flag_deleted(F.col("op_type")).alias("deleted"))
    last = versions.groupBy(*s.keys).agg(F.max_by(record, order).alias("last"), F.count(change).alias("changes"),
                                         F.max(change).alias("last_change"), F.count_if("unusable").alias("unusable"))
    return last.select(*s.keys, "last.*", "changes", "last_change", "unusable")
