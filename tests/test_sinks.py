"""Stream readers over file streams, routing, reject splitting, expansion."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidemark.operators.reconstruct import expand_struct
from tidemark.sinks.tables import (BatchLedger, create_database, create_stream_table, route_to_tables,
                                   split_rejects)
from tidemark.streaming import jobs


def _memory(stream, name):
    q = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def test_keyed_stream_reader_over_files(spark):
    folder = tempfile.mkdtemp(prefix="run-keyed-")
    rows = [("k1", '{"a":1}', 0, 5), ("k2", None, 1, 6)]
    schema = "key STRING, value STRING, feed_partition INT, feed_offset BIGINT"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(folder + "/part")
    stream = jobs.read_keyed_stream(spark, "parquet", {}, folder + "/part", schema=schema)
    _memory(stream, "keyed_rows")
    got = sorted((r["key"], r["value"], r["feed_offset"]) for r in spark.table("keyed_rows").collect())
    assert got == [("k1", '{"a":1}', 5), ("k2", None, 6)]


def test_message_stream_reader_over_files(spark):
    folder = tempfile.mkdtemp(prefix="run-msgs-")
    schema = "message BINARY, id STRING, publish_ts TIMESTAMP, attributes MAP<STRING,STRING>, extra INT"
    spark.createDataFrame([(b"{}", "1", None, {"a": "b"}, 3)], schema).write.parquet(folder + "/part")
    stream = jobs.read_message_stream(spark, "parquet", {}, folder + "/part", schema=schema)
    _memory(stream, "message_rows")
    row = spark.table("message_rows").collect()[0]
    assert spark.table("message_rows").columns == ["message", "id", "publish_ts", "attributes"]
    assert (bytes(row["message"]), row["attributes"]) == (b"{}", {"a": "b"})


def test_route_to_tables_with_ledger(spark):
    work = tempfile.mkdtemp(prefix="run-route-")
    db = create_database(spark, work + "/warehouse")
    for t in ("a", "b"):
        create_stream_table(spark, f"{db}.{t}", "k BIGINT, v STRING", f"{work}/{t}")
    df = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("a", 3, "z"), ("c", 4, "w")],
                               "dest STRING, k BIGINT, v STRING")
    ledger = BatchLedger(spark, work + "/ledger")
    targets = {"a": f"{db}.a", "b": f"{db}.b"}
    cols = {"a": ["k", "v"], "b": ["k", "v"]}
    for _ in range(2):
        route_to_tables(df, "dest", targets, cols, batch_id=0, ledger=ledger)
    assert sorted(r["k"] for r in spark.table(f"{db}.a").collect()) == [1, 3]
    assert [r["k"] for r in spark.table(f"{db}.b").collect()] == [2]


def test_split_rejects_and_expand_struct(spark):
    df = spark.createDataFrame([(1, "ok"), (2, "bad")], "k INT, s STRING")
    good, bad = split_rejects(df, F.when(F.col("s") == "bad", F.lit("refused")))
    assert [r["k"] for r in good.collect()] == [1]
    assert [(r["k"], r["error"]) for r in bad.collect()] == [(2, "refused")]
    nested = df.select(F.struct("k", "s").alias("data"), F.lit("m").alias("MD_x"))
    flat = expand_struct(nested, "data", ["k", "s"], ["MD_x"])
    assert flat.columns == ["k", "s", "MD_x"]
