"""The replicated addresses against a replay of the events in Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import changelog, rebuild, replica
from tidemark.session import new_work_dir, read_table, stored
from tidemark.sinks.tables import append_table, create_database


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_dir):
    folder = data_dir / request.param
    return str(folder if folder.is_dir() else data_dir.parent / request.param)


def _replayed(spark, tables, rows=None, since=None):
    """Keys and cities after all events, in order; a key that an update gave up ends."""
    rows, events = dict(rows or {}), []
    for r in replica.decode_replica_envelopes(spark, tables).filter("table = 'retail.customer_address'").collect():
        data = {k.lower(): v for k, v in (json.loads(r.data) if r.data else {}).items()}
        try:
            key = int(data["ca_address_sk"])
            float(data.get("ca_gmt_offset") or 0)
        except (KeyError, TypeError, ValueError):
            continue
        m = r.metadata
        if m.TimeStamp is not None and (since is None or m.TimeStamp > since):
            old = json.loads(r.before or "{}").get("CA_ADDRESS_SK")
            events.append(((m.TimeStamp, len(m.idstring), m.idstring), r.operation, key, old, data.get("ca_city")))
    for _, operation, key, old, city in sorted(events, key=lambda e: e[0]):
        if operation == "UPDATE" and old is not None and int(old) != key:
            rows.pop(int(old), None)
        if operation == "DELETE":
            rows.pop(key, None)
        else:
            rows[key] = city
    return rows


def test_given_up_keys_are_gone(spark, tables):
    found = replica.apply_key_changes(spark, tables).collect()
    assert {r.ca_address_sk: r.ca_city for r in found} == _replayed(spark, tables)
    assert len({r.ca_address_sk for r in found}) == len(found) > 0


def test_seeded_replica_has_no_gap_or_overlap(spark, tables):
    at = spark.range(1).select(replica.utc_instant(replica.SEED_AT)).first()[0]
    copy = {r.ca_address_sk: r.ca_city for r in replica.source_copy(spark, tables, replica.SEED_AT).collect()}
    found = replica.seed_address_replica(spark, tables).collect()
    assert {r.ca_address_sk: r.ca_city for r in found} == _replayed(spark, tables, copy, at)


def test_changes_between_two_instants_lead_from_one_to_the_other(spark, tables):
    old, new = (replica.replica_address_snapshot_as_of(spark, tables, at) for at in (replica.SEED_AT, replica.DIFF_NEW_AT))
    diff = replica.replica_address_snapshot_diff(spark, tables)
    images = {}
    for name, frame in (("old", old), ("new", new)):
        images[name] = {r.ca_address_sk: r.asDict() for r in frame.collect()}
    expected = {k: (images["old"].get(k), images["new"].get(k)) for k in images["old"].keys() | images["new"].keys()}
    found = {r.ca_address_sk: (json.loads(r.before or "null"), json.loads(r.after or "null")) for r in diff.collect()}
    assert found == {k: v for k, v in expected.items() if v[0] != v[1]}
    assert {(r.op_type, r.before is None, r.after is None) for r in diff.collect()} <= {
        ("I", True, False), ("U", False, False), ("D", False, True)}


def test_rebuilt_tables(spark, tables):
    found = {r.table_name: r for r in rebuild.rebuild_all_tables(spark, tables).collect()}
    sales = changelog.store_sales_history(spark, tables)
    last = sales.filter("validity_end IS NULL").groupBy("deleted").count().collect()
    counts = {r.deleted: r["count"] for r in last}
    made = sales.filter("MD_op_ts > '1901-01-01'").agg(F.count("*"), F.max("MD_op_ts")).first()
    assert tuple(found["store_sales"])[1:] == (made[0], counts[False], counts.get(True, 0), made[1])
    assert found["customer_address"].live_rows == replica.materialize_replica_addresses(spark, tables).count()
    assert found["inventory"].live_rows == changelog.inventory_current_snapshot(spark, tables).count()
    history = replica.warehouse_history(spark, tables)
    assert found["warehouse"].changes == history.count()
    assert found["warehouse"].live_rows == history.filter("validity_end IS NULL AND NOT deleted").count()


def test_rebuilt_rows_are_stored_once_also_for_tables_without_a_usable_change(spark, data_dir, monkeypatch):
    source, folder = str(data_dir / "sf0.01"), new_work_dir(spark, "registered")
    for name in ("image_feed", "replica_messages", "store_sales"):
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    registry = read_table(spark, source, "table_registry")
    for name, followed in (("unchanged", "CDC.NOTHING"), ("keyless", "CDC.STORE_SALES_HIST")):
        registry = registry.union(read_table(spark, source, "table_registry").filter("table_name = 'inventory'").withColumns(
            {"table_name": F.lit(name), "source_name": F.lit(followed)}))
    registry.write.parquet(f"{folder}/table_registry.parquet")
    kept, databases, written = [], [], []
    monkeypatch.setattr(rebuild, "stored", lambda df, name: kept.append(name) or stored(df, name))
    monkeypatch.setattr(rebuild, "create_database", lambda *args: databases.append(create_database(*args)) or databases[0])
    monkeypatch.setattr(rebuild, "append_table", lambda df, name: written.append(name.split(".")[1]) or append_table(df, name))
    found = {r.table_name: r for r in rebuild.rebuild_all_tables(spark, folder).collect()}
    assert kept == ["change_log", "events"]
    assert tuple(found["unchanged"])[1:] == tuple(found["keyless"])[1:] == (0, 0, 0, None)
    assert len(found) == 6
    for name, r in found.items():
        assert spark.table(f"{databases[0]}.{name}").count() == r.live_rows
    unusable = dict(spark.table(f"{databases[0]}.unusable_changes").groupBy("table_name").count().collect())
    assert unusable["keyless"] > 0 and "unchanged" not in unusable
    assert written.count("unusable_changes") == len(unusable) < len(found)  # only where there are any
