"""Streaming jobs: restart safety, replay safety, order independence; and
connected components against a brute-force union-find."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

import pytest

from tidemark.functions import envelopes as E
from tidemark.operators import reconstruct as R
from tidemark.operators.components import connected_components
from tidemark.plans import changelog
from tidemark.session import read_table
from tidemark.sinks.tables import BatchLedger, create_database, create_stream_table
from tidemark.spec import specs_from_registry
from tidemark.streaming import jobs
from tidemark.streaming import materialize as M


def _split_feed(spark, data_dir, parts, seed):
    """The sf0.001 feed written as several files in a shuffled order."""
    feed = read_table(spark, str(data_dir / "sf0.001"), "image_feed")
    folder = tempfile.mkdtemp(prefix="run-feed-")
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    with_part = feed.withColumn("_p", F.abs(F.xxhash64("feed_partition", "feed_offset")) % parts)
    for i, p in enumerate(order):
        with_part.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/batch={i:03d}")
    return folder, feed.schema


def test_landing_restart_adds_no_rows(spark, data_dir):
    folder, schema = _split_feed(spark, data_dir, 3, seed=1)
    work = tempfile.mkdtemp(prefix="run-land-")
    db = create_database(spark, work + "/warehouse")
    log, rejects = f"{db}.log", f"{db}.rejects"
    create_stream_table(spark, log, E.LOG_DDL, work + "/log", partition_by=["table"])
    create_stream_table(spark, rejects, "key STRING, value STRING, error STRING", work + "/rejects")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    for _ in range(2):
        jobs.await_all([jobs.land_change_log(stream, log, rejects, work + "/cp", available_now=True)])
    expected = changelog.change_log(spark, str(data_dir / "sf0.001"))
    assert spark.table(log).count() == expected.count()
    assert spark.table(log).count() + spark.table(rejects).count() == read_table(
        spark, str(data_dir / "sf0.001"), "image_feed").count()


def test_ledger_skips_replayed_batches(spark):
    ledger = BatchLedger(spark, tempfile.mkdtemp(prefix="run-ledger-"))
    calls = []
    assert ledger.write_once("t", 4, lambda: calls.append(1))
    assert not ledger.write_once("t", 4, lambda: calls.append(1))
    assert ledger.write_once("t", 5, lambda: calls.append(1))
    assert len(calls) == 2


def test_materialized_state_ignores_arrival_order(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    s = specs_from_registry(read_table(spark, sf, "table_registry"))["store_sales"]
    expected = changelog.store_sales_current_snapshot(spark, sf)
    for seed in (1, 2):
        folder, schema = _split_feed(spark, data_dir, 4, seed)
        state = tempfile.mkdtemp(prefix="run-state-") + "/state"
        base = R.conform_baseline(read_table(spark, sf, "store_sales"), s)
        version0 = [F.timestamp_micros(F.lit(-2208988800000000)), F.lit(0), F.lit("")]
        schema_state = M.write_state(M.initial_state(base, s.keys, s.column_names, version0), state)
        version = [F.col("MD_op_ts"), F.length("MD_pos"), F.col("MD_pos")]

        def sink(batch, batch_id):
            ch = R.typed_changes(E.change_log_rows(E.decode_image_envelope(batch)), s)
            M.apply_changes(spark, ch.filter(F.col("ERROR").isNull()), state, schema_state, s.keys,
                            s.column_names, version, F.coalesce(F.col("MD_op_type") == "D", F.lit(False)))

        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
        cp = tempfile.mkdtemp(prefix="run-cp-")
        jobs.await_all([jobs.run_micro_batches(stream, sink, cp, available_now=True)])
        got = M.current_rows(spark, state, schema_state, s.column_names)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 140)]
    edges += [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)]
    edges += [(7, 7), (500, 501), (501, 500)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r["node"]: r["root"] for r in connected_components(df, "src", "dst").collect()}
    expected = _union_find([(a, b) for a, b in edges if a != b])
    assert got == expected


def test_long_shuffled_chain_has_one_root(spark):
    edges = [(i, i + 1) for i in range(2, 1000)] + [(1000, 1)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = connected_components(df, "src", "dst").collect()
    assert len(got) == 1000 and {r["root"] for r in got} == {1}


def test_dedupe_and_hourly_counts_across_batches(spark, data_dir):
    folder, schema = _split_feed(spark, data_dir, 4, seed=3)
    # Redeliver a slice of the feed in a later file, as a broker would.
    feed = read_table(spark, str(data_dir / "sf0.001"), "image_feed")
    feed.limit(40).coalesce(1).write.parquet(f"{folder}/batch=999")
    work = tempfile.mkdtemp(prefix="run-dedupe-")
    db = create_database(spark, work + "/warehouse")
    log = f"{db}.log"
    create_stream_table(spark, log, E.LOG_DDL + ", feed_partition INT, feed_offset BIGINT", work + "/log",
                 partition_by=["table"])

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")

    for _ in range(2):
        jobs.await_all([jobs.dedupe_change_log(stream(), log, work + "/cp", available_now=True)])
    landed = spark.table(log)
    assert landed.count() == landed.select("feed_partition", "feed_offset").distinct().count()
    batch_log = changelog.change_log(spark, str(data_dir / "sf0.001"))
    expected_ids = E.change_log_rows(E.decode_image_envelope(feed), extra=("feed_partition", "feed_offset")) \
        .select("feed_partition", "feed_offset").distinct().count()
    assert landed.count() == expected_ids

    out = work + "/hourly"
    jobs.await_all([jobs.hourly_change_counts(stream(), out, work + "/cp_hourly", available_now=True)])
    got = {(r["table"], r["op_type"], r["window_start"]): r["changes"] for r in spark.read.parquet(out).collect()}
    redelivered = E.change_log_rows(E.decode_image_envelope(feed.limit(40)))
    both = batch_log.unionByName(redelivered)
    want = {(r["table"], r["op_type"], r["h"]): r["n"] for r in both.groupBy(
        "table", "op_type", F.window("op_ts", "1 hour").start.alias("h")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_batch_replayed_after_a_stop_adds_its_rows_once(spark):
    work = tempfile.mkdtemp(prefix="run-replay-")
    table = f"{create_database(spark, work + '/warehouse')}.t"
    create_stream_table(spark, table, "p STRING, a INT", work + "/t", partition_by=["p"])
    rows = spark.range(20).selectExpr("cast(id as int) a", "cast(id % 3 as string) p").repartition(3)
    ledger, other = BatchLedger(spark, work + "/ledger"), BatchLedger(spark, work + "/other")
    other.append_once(rows.limit(0), table, 0)
    other.append_once(rows.filter("a < 5"), table, 1)

    @F.udf("int")
    def stops(a):
        if a == 19:
            raise RuntimeError("stopped")
        return a

    with pytest.raises(Exception, match="stopped"):
        ledger.append_once(rows.withColumn("a", stops("a")), table, 1)
    # What a run left behind before it stopped is replaced as well.
    ledger.append_once(rows.filter("a > 7"), table, 1)
    for _ in range(2):
        ledger.append_once(rows, table, 1)
    found = spark.table(table)
    assert found.columns == ["p", "a"]
    assert sorted(r["a"] for r in found.collect()) == sorted([*range(20), *range(5)])


def test_stream_reads_a_table_of_one_file_or_many(spark, data_dir):
    feed = read_table(spark, str(data_dir / "sf0.001"), "image_feed")
    folder = tempfile.mkdtemp(prefix="run-parts-")
    feed.repartition(3).write.parquet(f"{folder}/image_feed.parquet")
    counts = []
    for tables in (str(data_dir / "sf0.001"), folder):
        seen = []
        stream = jobs.read_table_stream(spark, tables, "image_feed", feed.schema, max_files_per_trigger=1)
        query = (stream.writeStream.option("checkpointLocation", tempfile.mkdtemp(prefix="run-cp-"))
                 .trigger(availableNow=True).foreachBatch(lambda df, _, seen=seen: seen.append(df.count())).start())
        jobs.await_all([query])
        counts.append(seen)
    assert [sum(c) for c in counts] == [feed.count()] * 2
    assert [len(c) for c in counts] == [1, 3]
