"""Landing-table creation, appends and replaceable views."""

from __future__ import annotations

import tempfile

import pytest

from tidemark.functions import envelopes as E
from tidemark.plans import changelog
from tidemark.sinks.tables import append_table, create_database, create_table


def test_append_never_creates_and_keeps_schema(spark):
    work = tempfile.mkdtemp(prefix="run-tables-")
    db = create_database(spark, work + "/warehouse")
    name = f"{db}.log"
    assert create_table(spark, name, E.LOG_DDL, work + "/log", partition_by=["table"])
    assert not create_table(spark, name, E.LOG_DDL, work + "/log", partition_by=["table"])
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    assert parts == ["table"]
    row = spark.createDataFrame([("k", "T", "I", "1")], "key STRING, table STRING, op_type STRING, pos STRING")
    with pytest.raises(ValueError):
        append_table(row, name)
    with pytest.raises(ValueError):
        append_table(row, f"{db}.missing")


def test_views_are_replaceable(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    first = changelog.register_cdc_views(spark, tables, prefix="tm_views").count()
    again = changelog.register_cdc_views(spark, tables, prefix="tm_views").count()
    assert first == again
    for layer in ("changes", "merged", "history", "snapshot"):
        assert spark.sql(f"SELECT count(*) FROM tm_views_{layer}").collect()[0][0] > 0


def test_pruned_history_answers_later_snapshots(spark, data_dir):
    from tidemark.functions.timeutil import utc_instant
    from tidemark.operators import history as H

    tables = str(data_dir / "sf0.01")
    pruned = changelog.prune_history_before(spark, tables)
    cols = [c for c in pruned.columns if c.startswith("SS_")]
    for at in ("2024-03-01 00:00:00", "2024-03-15 12:00:00", "2024-04-01 00:00:00"):
        from_pruned = H.live_at(pruned, utc_instant(at)).select(*cols)
        full = changelog.store_sales_snapshot_as_of(spark, tables, at=at)
        assert from_pruned.exceptAll(full).count() == 0 and full.exceptAll(from_pruned).count() == 0, at
    assert pruned.count() < changelog.store_sales_history(spark, tables).count()


def test_generic_table_jobs_match_the_dedicated_ones(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    pairs = [
        (changelog.table_history(spark, tables, "store_sales", baseline="store_sales"),
         changelog.store_sales_history(spark, tables)),
        (changelog.table_snapshot(spark, tables, "store_sales", at="2024-02-15 00:00:00", baseline="store_sales"),
         changelog.store_sales_snapshot_as_of(spark, tables)),
    ]
    for generic, dedicated in pairs:
        assert generic.exceptAll(dedicated).count() == 0 and dedicated.exceptAll(generic).count() == 0
