"""How well row images agree with declared schemas and with each other.

Inputs in ``tables_dir``: ``image_feed``, ``store_sales`` and ``table_registry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators import reconstruct as R
from tidemark.operators.fields import field_differences
from tidemark.plans import changelog as C
from tidemark.session import read_table, stored

AMOUNT = "decimal(38,9)"


def member_usage(log: DataFrame) -> DataFrame:
    """Per table and top-level member of its row images: how many images hold it, and
    how often as null or text.  Tables without images have a row with a NULL member."""
    images = log.select("table", "op_ts", F.explode_outer(F.array_compact(F.array("before", "after"))).alias("image"))
    members = images.select("table", "op_ts", F.explode_outer(
        F.expr("try_variant_get(try_parse_json(image), '$', 'map<string,variant>')")).alias("member", "value"))
    return members.groupBy("table", "member").agg(
        F.count("member").alias("images"),
        F.count_if(F.expr("is_variant_null(value)")).alias("null_values"),
        F.count_if(F.schema_of_variant("value") == "STRING").alias("text_values"),
        F.min("op_ts").alias("first_op_ts"), F.max("op_ts").alias("last_op_ts"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that row images carry next to the declared ones: added, renamed,
    retyped and vanished source columns show up here."""
    usage = stored(member_usage(C.change_log(spark, tables_dir)), "member_usage")
    registry = read_table(spark, tables_dir, "table_registry")
    declared = (registry.select(F.col("source_name").alias("table"), F.explode("columns.name").alias("member")).distinct()
                .join(usage.select("table").distinct(), "table", "left_semi").withColumn("declared", F.lit(True)))
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("images", "null_values", "text_values")]
    return (usage.filter("member IS NOT NULL").join(declared, ["table", "member"], "full_outer")
            .select("table", "member", F.coalesce("declared", F.lit(False)).alias("declared"), *counts,
                    "first_op_ts", "last_op_ts"))


def sales_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column of which sales row changed when, from which value to which."""
    s = C.spec(spark, tables_dir, "store_sales")
    updates = C.change_log(spark, tables_dir).filter("op_type = 'U'")
    changes = R.changes_with_before(updates, s)
    merged = F.struct(*s.column_names)
    return changes.select(*s.keys, "MD_op_ts", "MD_pos", F.inline(
        field_differences(F.col("before_row"), merged, s.column_names, AMOUNT)))


def lost_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales changes whose before image disagrees with the row that earlier
    changes left: a change between them was lost or garbled."""
    s = C.spec(spark, tables_dir, "store_sales")
    # Images in the log are canonical JSON text, so a change delivered again has equal text.
    once = C.change_log(spark, tables_dir).dropDuplicates(["table", "pos", "op_ts", "op_type", "before", "after"])
    baseline = H.stamp_baseline(R.conform_baseline(read_table(spark, tables_dir, "store_sales"), s))
    versions = R.changes_with_before(once, s).unionByName(baseline, allowMissingColumns=True)
    row = F.struct(*s.column_names, H.flag_deleted(F.col("MD_op_type")).alias("deleted"))
    checked = H.with_neighbors(versions.filter(~R.key_missing(s.keys)), s.keys, [F.col("MD_op_ts"), *R.version_tiebreak()],
                               F.col("MD_op_ts"), prev={"rebuilt": row})
    checked = checked.filter(F.col("MD_op_type").isin("U", "D") & ~F.col("rebuilt.deleted"))
    differences = F.inline(field_differences(F.col("rebuilt"), F.col("before_row"), s.column_names, AMOUNT, F.col("before_has")))
    return (checked.select(*s.keys, "MD_op_ts", "MD_pos", "MD_op_type", differences)
            .withColumnsRenamed({"old_value": "rebuilt_value", "new_value": "before_value"}))
