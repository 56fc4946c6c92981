"""A current-state table that takes small micro-batches without being rewritten."""

from __future__ import annotations

import json
from pathlib import Path

from tidemark.functions import envelopes as E
from tidemark.session import new_work_dir
from tidemark.spec import TableSpec
from tidemark.streaming import materialize as M


def _log(spark, *changes):
    """Change-log rows of (id, name, operation, minute)."""
    rows = [(str(i), f"2024-01-01 00:{minute:02d}:00", str(minute), "S.T", op, None if op == "D" else json.dumps({"ID": i, "NAME": name}),
             json.dumps({"ID": i, "NAME": "old"}) if op == "D" else None) for i, name, op, minute in changes]
    found = spark.createDataFrame(rows, "key STRING, at STRING, pos STRING, `table` STRING, op_type STRING, after STRING, before STRING")
    return found.selectExpr("key", "to_timestamp(at) op_ts", "to_timestamp(at) current_ts", "pos", "before", "`table`", "op_type",
                            "after").select(*E.LOG_COLUMNS)


def test_small_batches_are_merged_later_and_counted_at_once(spark, monkeypatch):
    monkeypatch.setattr(M, "MERGE_EVERY", 3)
    path = new_work_dir(spark, "maintained") + "/state"
    spec = TableSpec("t", "S.T", ["ID"], [("ID", "bigint"), ("NAME", "string")])
    table = M.MaintainedTable(spark, spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "ID BIGINT, NAME STRING"), spec, path)

    def files():
        return {p for p in Path(path.removeprefix("file:")).rglob("*.parquet")}

    first, live = files(), [table.live_rows()]
    batches = [[(3, "c", "I", 5), (1, "a", "D", 9)],
               [(1, "late", "U", 7), (3, "same minute", "U", 5), (4, "d", "I", 1), (4, "d", "D", 2)],
               [(1, "back", "I", 11), (2, "b", "D", 12)],
               [(4, "again", "I", 3)]]
    for n, batch in enumerate(batches, 1):
        table.apply(_log(spark, *batch))
        live.append(table.live_rows())
        assert (files() == first) == (n < 3)
    assert live == [2, 2, 2, 2, 3]
    assert sorted(map(tuple, table.rows().collect())) == [(1, "back"), (3, "c"), (4, "again")]
    assert table.live_rows() == 3
