"""Physical plan shape: exchanges, pushdown and no Python evaluation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import reconstruct as R
from tidemark.plans import audits, changelog, replica


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str):
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_unsplit_history_uses_one_exchange(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    s, _, merged = changelog._merged(spark, tables)
    for mode in ("exact", "lagged"):
        plan = _plan(R.history(merged, s, mode=mode, split_rows=None))
        assert plan.count("Exchange hashpartitioning") == 1, mode
        assert "rangepartitioning" not in plan.lower()
        _no_python(plan)


def test_snapshot_is_an_aggregate_without_range_exchange(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    plan = _plan(changelog.store_sales_snapshot_as_of(spark, tables))
    assert "rangepartitioning" not in plan.lower()
    assert "Window" not in plan
    assert "max_by" in plan
    _no_python(plan)


def test_library_plans_stay_in_the_jvm(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    for job in (changelog.store_sales_changes, changelog.change_log_rejects, replica.decode_replica_envelopes,
                replica.replicate_with_metadata_field, audits.daily_live_sales, audits.out_of_order_changes):
        _no_python(_plan(job(spark, tables)))


def test_key_filter_and_pruning_reach_the_baseline_scan(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    merged = changelog.store_sales_merged(spark, tables)
    plan = _plan(merged.filter(F.col("SS_ITEM_SK") == 7).select("SS_TICKET_NUMBER"))
    assert "EqualTo(ss_item_sk,7)" in plan
    assert "ReadSchema: struct<ss_item_sk:bigint,ss_ticket_number:bigint>" in plan


def test_ordered_history_splits_the_baseline(spark, data_dir):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = changelog.order_history(spark, str(data_dir / "sf0.01")).select("MD_op_ts", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    baseline = min(r[0] for r in rows)
    assert len({r[1] for r in rows if r[0] == baseline}) > 1
