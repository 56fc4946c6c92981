"""Envelope decoding, replication routing and destination names."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.operators import replicate as RP
from tidemark.spec import TableSpec

GOOD = {"table": "CDC.T", "op_type": "U", "op_ts": "2024-01-02 10:00:00.000123",
        "current_ts": "2024-01-02T10:00:01.000000", "pos": "42"}


def _env(**changes):
    env = dict(GOOD)
    env.update(changes)
    return json.dumps({k: v for k, v in env.items() if v is not ...})


# Made-up change messages, several deliberately broken.
FEED = [
    ("ok", _env(before={"A": 1}, after={"A": 2}, extra="dropped")),
    ("null_before", _env(before=None, after={"A": 2})),
    ("no_images", _env()),
    ("dup", '{"op_type":"U","table":"CDC.T","op_type":"I","op_ts":"2024-01-02 10:00:00.000123",'
            '"current_ts":"2024-01-02T10:00:01.000000","pos":"1"}'),
    ("array", "[" + _env() + "]"),
    ("truncated", _env()[:40]),
    ("no_pos", _env(pos=...)),
    ("null_table", _env(table=None)),
    ("bad_ts", _env(op_ts="2024-02-30 10:00:00.000000")),
    ("zoned_ts", _env(op_ts="2024-01-02 10:00:00.000000Z")),
    ("short_ts", _env(op_ts="2024-01-02 10:00:00.12")),
    ("string_image", _env(before="text")),
    ("null_value", None),
]


def test_image_envelope_accepts_and_rejects(spark):
    df = spark.createDataFrame(FEED, "key STRING, value STRING")
    decoded = E.decode_image_envelope(df)
    good = {r["key"]: r for r in E.change_log_rows(decoded).collect()}
    bad = {r["key"]: r["error"] for r in E.change_log_rejects(decoded).collect()}
    assert set(good) == {"ok", "null_before", "no_images"}
    assert set(bad) == {k for k, _ in FEED} - set(good)
    assert all(bad.values())
    ok = good["ok"]
    assert json.loads(ok["before"]) == {"A": 1} and json.loads(ok["after"]) == {"A": 2}
    assert ok["pos"] == "42" and ok["table"] == "CDC.T"
    assert ok["op_ts"].isoformat() == "2024-01-02T10:00:00.000123"
    assert good["null_before"]["before"] is None
    assert good["no_images"]["after"] is None


def test_image_envelope_round_trip(spark):
    df = spark.createDataFrame([("CDC.T", "I", "7")], "t STRING, op STRING, pos STRING")
    enc = df.select(E.encode_image_envelope(
        F.col("t"), F.col("op"), F.timestamp_micros(F.lit(1704189600000123)), F.col("pos"),
        F.lit(None).cast("variant"), E.image_json({"A": F.lit(1), "B": F.lit(None).cast("string")})).alias("value"))
    value = json.loads(enc.collect()[0]["value"])
    assert value["op_ts"] == "2024-01-02 10:00:00.000123"
    assert value["current_ts"] == "2024-01-02T10:00:00.000123"
    assert "before" not in value and value["after"] == {"A": 1, "B": None}
    back = E.change_log_rows(E.decode_image_envelope(enc.select(F.lit("k").alias("key"), "value")))
    assert back.count() == 1


ADDRESS = TableSpec("customer_address", "retail.customer_address", ("ca_address_sk",), (
    ("ca_address_sk", "BIGINT"), ("ca_city", "STRING"), ("ca_gmt_offset", "DOUBLE"),
    ("ca_location_type", "STRING")))

# An insert made up for the test: a quoted offset and a location type of two words.
SAMPLE = {
    "metadata": {"TableName": "retail.customer_address", "TxnID": "77.5.1902", "OperationName": "INSERT",
                 "TimeStamp": "2024-02-11T07:45:12.250Z"},
    "data": {"CA_ADDRESS_SK": 48213, "CA_CITY": "Lindenau", "CA_GMT_OFFSET": "3.50",
             "CA_LOCATION_TYPE": "garden flat"},
    "before": None, "userdata": None,
}


def _messages(spark, items):
    rows = [(m if isinstance(m, bytes) else json.dumps(m, indent=2).encode(), i, None, None) for i, m in items]
    return spark.createDataFrame(rows, "message BINARY, id STRING, publish_ts TIMESTAMP, attributes MAP<STRING,STRING>")


def test_sample_event_replicates_with_metadata(spark):
    msgs = _messages(spark, [("1", SAMPLE)])
    c = RP.classify_events(E.decode_metadata_envelope(msgs), {"customer_address": ADDRESS}, "retail")
    row = RP.rows_for(c, ADDRESS, metadata_field="md").collect()[0]
    assert row["md"]["OperationName"] == "INSERT"
    assert row["ca_location_type"] == "garden flat"
    assert row["md"]["TableName"] == "retail.customer_address"
    assert row["ca_gmt_offset"] == 3.5
    assert row["md"]["TimeStamp"].isoformat() == "2024-02-11T07:45:12.250000"


def test_replication_status_of_made_up_messages(spark):
    def ev(**kw):
        m = json.loads(json.dumps(SAMPLE))
        for k, v in kw.items():
            if k.startswith("md_"):
                m["metadata"][k[3:]] = v
            else:
                m[k] = v
        return m

    items = [
        ("written", SAMPLE),
        ("lower_key", ev(data={"ca_address_sk": 5, "Ca_City": "X"})),
        ("begin", {"metadata": {"OperationName": "BEGIN"}, "data": None}),
        ("no_table", ev(md_TableName=None)),
        ("unknown", ev(md_TableName="retail.audit_trail")),
        ("upper_table", ev(md_TableName="retail.CUSTOMER_ADDRESS")),
        ("null_data", ev(data=None)),
        ("bad_offset", ev(data={"CA_ADDRESS_SK": 1, "CA_GMT_OFFSET": "n/a"})),
        ("no_operation", ev(md_OperationName=None)),
        ("no_metadata", {"data": {"CA_ADDRESS_SK": 1}}),
        ("truncated", b'{"metadata": {"TableName": "retail.customer_address"'),
        ("bad_utf8", b'{"metadata": {"TableName": "retail.customer_address", "OperationName": "INSERT"}, '
                     b'"data": {"CA_ADDRESS_SK": 3, "CA_CITY": "\xff\xfe"}}'),
    ]
    c = RP.classify_events(E.decode_metadata_envelope(_messages(spark, items)),
                           {"customer_address": ADDRESS}, "retail")
    status = {r["id"]: (r["status"], r["destination"]) for r in c.collect()}
    assert status["written"] == ("written", "customer_address")
    assert status["lower_key"] == ("written", "customer_address")
    assert status["bad_utf8"] == ("written", "customer_address")
    assert status["begin"][0] == "dropped" and status["no_table"][0] == "dropped"
    assert status["unknown"] == ("rejected", "audit_trail")
    assert status["upper_table"] == ("rejected", "CUSTOMER_ADDRESS")
    for k in ("null_data", "bad_offset"):
        assert status[k] == ("rejected", "customer_address"), k
    for k in ("no_operation", "no_metadata", "truncated"):
        assert status[k] == ("rejected", None), k
    rows = {r["ca_address_sk"]: r for r in RP.rows_for(c, ADDRESS).collect()}
    assert rows[5]["ca_city"] == "X"
    assert rows[3]["ca_city"] == "��"


def test_resolve_destination_strips_prefix_once(spark):
    df = spark.createDataFrame([("retail.customer_address",), ("retail.retail.x",), ("x.retail.y",),
                                ("RETAIL.y",)], "t STRING")
    got = [r[0] for r in df.select(RP.resolve_destination(F.col("t"), "retail", "replica")).collect()]
    assert got == ["replica.customer_address", "replica.retail.x", "replica.x.retail.y", "replica.RETAIL.y"]


def test_metadata_timestamp_with_and_without_zone(spark):
    from tidemark.functions.timeutil import parse_utc

    df = spark.createDataFrame([("2024-01-01T03:05:41.347Z",), ("2024-01-01T03:05:41.347",),
                                ("2024-01-01T04:05:41.347+01:00",), ("junk",)], "s STRING")
    got = [r[0] for r in df.select(parse_utc(F.col("s"), E.METADATA_TS_PATTERN, zone="optional")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2024-01-01T03:05:41.347000", "2024-01-01T03:05:41.347000", "2024-01-01T03:05:41.347000", None]
