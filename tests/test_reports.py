"""Approximate reports against exact answers, and replication accounting."""

from __future__ import annotations

import bisect
import json
import math

from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.functions.timeutil import seconds_between, utc_date
from tidemark.plans import audits, changelog, replica
from tidemark.spec import TableSpec


def _rank_ok(sorted_vals, value, p, n, tolerance=0.01):
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    target = max(1, math.ceil(p * n))
    slack = tolerance * n
    return lo <= hi and lo - slack <= target <= hi + slack


def _check_quantiles(result, delays):
    groups = {}
    for r in delays:
        groups.setdefault((r["table"], r["day"]), []).append(r["delay"])
    got = {(r["table"], r["day"]): r for r in result.collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        row = got[key]
        assert row["n"] == len(vals)
        for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(vals, row[col], p, len(vals)), (key, col, row[col])


def test_replication_latency_ranks(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    log = audits.arrivals(spark, tables)
    delays = log.select("table", utc_date(F.col("op_ts")).alias("day"),
                        seconds_between(F.col("arrival_ts"), F.col("op_ts")).alias("delay")).collect()
    _check_quantiles(audits.replication_latency_quantiles(spark, tables), delays)


def test_replica_latency_ranks(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    d = replica.decode_replica_envelopes(spark, tables)
    ev = d.filter(F.col("table").isNotNull() & ~F.col("operation").isin("BEGIN", "COMMIT")
                  & F.col("metadata.TimeStamp").isNotNull())
    delays = ev.select("table", utc_date(F.col("metadata.TimeStamp")).alias("day"),
                       seconds_between(F.col("publish_ts"), F.col("metadata.TimeStamp")).alias("delay")).collect()
    _check_quantiles(replica.replica_latency_quantiles(spark, tables), delays)


def test_changed_rows_per_day_within_five_percent(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    ch = changelog.store_sales_changes(spark, tables).filter(
        F.col("SS_ITEM_SK").isNotNull() & F.col("SS_TICKET_NUMBER").isNotNull())
    exact = {r["day"]: (r["changes"], r["d"]) for r in ch.groupBy(utc_date(F.col("MD_op_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("SS_ITEM_SK", "SS_TICKET_NUMBER").alias("d")).collect()}
    got = {r["day"]: r for r in audits.approx_changed_rows_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (changes, distinct) in exact.items():
        assert got[day]["changes"] == changes
        assert abs(got[day]["distinct_rows"] - distinct) <= 0.05 * distinct


def test_replication_accounts_for_every_message(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    total = spark.read.parquet(f"{tables}/replica_messages.parquet").count()
    report = {(r["status"], r["destination"]): r["messages"]
              for r in replica.replica_quality_report(spark, tables).collect()}
    assert sum(report.values()) == total
    rejected = sum(v for (s, _), v in report.items() if s == "rejected")
    assert replica.replicate_rejects(spark, tables).count() == rejected
    written = report.get(("written", "customer_address"), 0)
    assert replica.replicate_with_metadata_field(spark, tables).count() == written
    streamed = replica.replicate_tables(spark, tables)
    batch = replica.replicate_with_metadata_field(spark, tables).drop("md")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_shaped_rows_need_readable_data_only(spark):
    spec = TableSpec("customer_address", "retail.customer_address", ("ca_address_sk",),
                     (("ca_address_sk", "BIGINT"), ("ca_gmt_offset", "DOUBLE")))
    # Made-up events: one lacks its operation name, one has an unconvertible offset.
    msgs = [
        {"metadata": {"TableName": "retail.customer_address", "TimeStamp": "2024-01-01T00:00:00.000Z"},
         "data": {"CA_ADDRESS_SK": 1, "CA_GMT_OFFSET": "-5.00"}, "before": None, "userdata": None},
        {"metadata": {"TableName": "retail.customer_address", "OperationName": "UPDATE"},
         "data": {"CA_ADDRESS_SK": "2", "CA_GMT_OFFSET": "n/a"}, "before": {"CA_ADDRESS_SK": 2}, "userdata": None},
        {"metadata": {"TableName": "retail.warehouse", "OperationName": "INSERT"}, "data": {"W": 1}},
    ]
    rows = [(json.dumps(m).encode(), str(i), None, None) for i, m in enumerate(msgs)]
    df = spark.createDataFrame(rows, "message BINARY, id STRING, publish_ts TIMESTAMP, attributes MAP<STRING,STRING>")
    shaped = {r["id"]: r for r in replica.shape_rows(df, spec).collect()}
    assert set(shaped) == {"0", "1"}
    assert shaped["0"]["error"] is None and shaped["0"]["ca_gmt_offset"] == -5.0
    assert shaped["0"]["metadata"]["TimeStamp"] is not None
    assert shaped["1"]["error"] is not None
    assert E.METADATA_FIELDS[0] == "TableName"


def test_replica_drift_matches_brute_force(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    got = {r["ca_address_sk"]: r["status"] for r in replica.replica_drift(spark, tables).collect()}
    rep = {r["ca_address_sk"]: tuple(r) for r in
           replica.replica_address_snapshot_as_of(spark, tables, at=replica.DRIFT_AT).collect()}
    src_df = spark.read.parquet(f"{tables}/address_snapshots.parquet").filter(
        F.col("taken_at") == F.lit("2024-03-31 23:00:00").cast("timestamp")).drop("taken_at")
    src = {r["ca_address_sk"]: tuple(float(v) if k == "ca_gmt_offset" and v is not None else v
                                      for k, v in r.asDict().items()) for r in src_df.collect()}
    expected = {}
    for k in set(rep) | set(src):
        if k not in rep:
            expected[k] = "missing"
        elif k not in src:
            expected[k] = "extra"
        elif rep[k] != src[k]:
            expected[k] = "differs"
    assert got == expected


def test_replica_history_matches_brute_force(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    rows = replica.replicate_with_metadata_field(spark, tables).filter(
        F.col("ca_address_sk").isNotNull() & F.col("md.TimeStamp").isNotNull()).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["ca_address_sk"], []).append(r)
    expected = []
    for key, versions in by_key.items():
        versions.sort(key=lambda r: (r["md"]["TimeStamp"], len(r["md"]["idstring"] or ""), r["md"]["idstring"] or ""))
        for i, r in enumerate(versions):
            end = versions[i + 1]["md"]["TimeStamp"] if i + 1 < len(versions) else None
            expected.append((key, r["ca_city"], r["md"]["TimeStamp"], end, r["md"]["OperationName"] == "DELETE"))
    got = [(r["ca_address_sk"], r["ca_city"], r["validity_start"], r["validity_end"], r["deleted"])
           for r in replica.replica_address_history(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
