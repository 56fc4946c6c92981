"""Both feeds in one log, and replays of refused messages."""

from __future__ import annotations

import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from tidemark.plans import replica
from tidemark.session import read_table
from tidemark.sinks.tables import BatchLedger, create_database, create_stream_table
from tidemark.spec import TableSpec
from tidemark.streaming import replay
from tidemark.streaming import unified as U


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_dir):
    folder = data_dir / request.param
    return str(folder if folder.is_dir() else data_dir.parent / request.param)


def test_every_message_is_landed_dropped_or_refused(spark, tables):
    """Made-up messages, one for each reason to refuse or drop an event."""
    def made(data='{"A": 1}', op="INSERT", more="", before="null", md='"TableName": "s.t", "TimeStamp": "2024-01-01T00:00:00.000Z", "idstring": "1"'):
        return f'{{"metadata": {{{md}, "OperationName": "{op}"}}, "data": {data}, "before": {before}{more}}}'

    good = [made(), made(op="DELETE"), made(op="UPDATE", before='{"A": 0}'), made(op="UPDATE")]
    bad = [made(op="MERGE"), made(data="null"), made(data="[1]"), made(op="UPDATE", before="3"), "{", "[]",
           made(md='"TableName": "s.t", "idstring": "1"'), made(md='"TableName": "s.t", "TimeStamp": "2024-01-01T00:00:00.000Z"')]
    dropped = [made(op="COMMIT", data="null"), made(md='"idstring": "2"')]
    rows = [(t.encode(), str(i)) for i, t in enumerate(good + bad + dropped)]
    df = spark.createDataFrame(rows, "message BINARY, id STRING").withColumn("publish_ts", F.current_timestamp())
    found = {r.key: r for r in U.message_changes(df).collect()}
    assert {k for k, r in found.items() if r.error is None} == {"0", "1", "2", "3"}
    assert {int(k) for k, r in found.items() if r.error} == set(range(4, 12))
    assert (found["1"].before, found["1"].after, found["2"].before, found["3"].before) == ('{"A":1}', None, '{"A":0}', None)


def test_images_of_messages_are_made_once(spark):
    """Made-up messages whose images are absent, null, or texts that look like an object."""
    metadata = '"metadata": {"TableName": "s.t", "TimeStamp": "2024-01-01T00:00:00.000Z", "idstring": "1", "OperationName": "UPDATE"}'
    images = {"good": '"data": {}', "null before": '"data": {}, "before": null', "no data": '"before": {}', "null data": '"data": null',
              "text": '"data": "{}"', "text before": '"data": {}, "before": "{}"'}
    rows = [(f"{{{metadata}, {image}}}".encode(), name) for name, image in images.items()]
    df = spark.createDataFrame([*rows, (None, "none")], "message BINARY, id STRING").withColumn("publish_ts", F.current_timestamp())
    changes = U.message_changes(df)
    no_data, no_before = "data is NULL or not an object", "before is not an object or null"
    assert {r.key: r.error for r in changes.collect()} == {
        "good": None, "null before": None, "no data": no_data, "null data": no_data, "text": no_data, "text before": no_before,
        "none": "not valid JSON, or repeated member names"}
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$['data']") == plan.count("$['before']") == 2  # whether it is null, and its text


def test_replayed_rejects(spark, tables):
    found = Counter(tuple(r) for r in replica.replay_rejects(spark, tables).collect())
    rejects = replica.replicate_rejects(spark, tables)
    notes = read_table(spark, tables, "replica_messages").select("id", F.expr(
        "try_parse_json(make_valid_utf8(cast(message as string)))").alias("v"))
    text = notes.selectExpr("id", "try_variant_get(v, '$.data', 'map<string,string>') AS data")
    expected = Counter()
    for r in rejects.join(text.dropDuplicates(["id"]), "id", "left").collect():
        if r.destination == "audit_trail" and r.data is not None:
            row = {k.lower(): v for k, v in r.data.items()}
            expected[r.id, True, int(row["id"]), row.get("note")] += 1
        else:
            expected[r.id, False, None, None] += 1
    assert found == expected
    assert any(recovered for _, recovered, *_ in found) or not tables.endswith("sf0.01")


def test_streams_write_to_one_table_at_a_time(spark):
    work = tempfile.mkdtemp(prefix="run-shared-")
    table = f"{create_database(spark, work + '/warehouse')}.t"
    create_stream_table(spark, table, "a BIGINT", work + "/t")

    def write(stream):
        own = spark.newSession()
        for batch in range(6):
            BatchLedger(own, f"{work}/{stream}").append_once(own.range(50).toDF("a").repartition(4), table, batch)

    with ThreadPoolExecutor() as pool:
        list(pool.map(write, range(3)))
    assert spark.table(table).count() == 3 * 6 * 50


def test_stopped_replay_is_repeated_without_double_rows(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-replay-")
    db = create_database(spark, work + "/warehouse")
    rejects, recovered, target = f"{db}.rejects", f"{db}.recovered", f"{db}.notes"
    create_stream_table(spark, rejects, "id STRING, `row` STRING, destination STRING, error STRING")
    create_stream_table(spark, recovered, replay.RECOVERED_DDL)
    create_stream_table(spark, target, "id BIGINT")
    text = '{"metadata": {"TableName": "notes", "OperationName": "INSERT"}, "data": {"id": 5}}'
    rows = spark.createDataFrame([("a", text), ("a", text), ("b", "{")], "id STRING, `row` STRING")
    BatchLedger(spark, work + "/first").append_once(
        rows.withColumns({"destination": F.lit("notes"), "error": F.lit("unknown")}), rejects, 0)
    spec = {"notes": TableSpec("notes", "notes", ("id",), (("id", "BIGINT"),))}

    def run():
        return replay.replay_rejects(spark, rejects, recovered, {"notes": target}, spec, work + "/replays")

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(BatchLedger, "mark", stop)
        with pytest.raises(InterruptedError):
            run()
    for _ in range(3):
        run()
        assert [r.id for r in spark.table(target).collect()] == [5, 5]
        assert [r.message_id for r in replay.open_rejects(spark, rejects, recovered).collect()] == ["b"]
