"""Image merge, history and snapshot semantics on small built rows."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.functions.merge import merge_columns, register_merge_function
from tidemark.operators import history as H

AB = [("a", "BIGINT"), ("b", "BIGINT")]


def _merge_rows(spark, rows):
    df = spark.createDataFrame(rows, "case STRING, before STRING, after STRING")
    out = merge_columns(df, "before", "after", AB, keep=["case"])
    return {r["case"]: (r["ERROR"], r["a"], r["b"]) for r in out.collect()}


MERGE_CASES = [
    ("insert", None, '{"a":1,"b":2}', (None, 1, 2)),
    ("partial update", '{"a":1,"b":2}', '{"b":3}', (None, 1, 3)),
    ("set to null", '{"a":1,"b":2}', '{"b":null}', (None, 1, None)),
    ("delete", '{"a":1,"b":2}', None, (None, 1, 2)),
    ("in neither image", '{"a":1}', '{"a":1}', (None, 1, None)),
    ("undeclared key", None, '{"a":1,"z":9}', (None, 1, None)),
    ("wrong case", '{"a":1,"b":2}', '{"B":3}', (None, 1, 2)),
    ("quoted number", None, '{"a":"7","b":"x"}', (None, 7, None)),
    ("no images", None, None, (None, None, None)),
]


def test_merge_case_table(spark):
    got = _merge_rows(spark, [(c, b, a) for c, b, a, _ in MERGE_CASES])
    for case, _, _, expected in MERGE_CASES:
        assert got[case] == expected, case


def test_merge_bad_json_sets_only_error(spark):
    got = _merge_rows(spark, [("bad", '{"a":', '{"a":1}'), ("array", None, "[1,2]")])
    assert got["bad"][0] is not None and got["bad"][1:] == (None, None)
    assert got["array"][0] is not None and got["array"][1:] == (None, None)


def test_merge_keeps_long_decimals_exact(spark):
    df = spark.createDataFrame([('{"m": 12345678901234567890.123456789}', None)], "before STRING, after STRING")
    out = merge_columns(df, "before", "after", [("m", "DECIMAL(38,9)")]).collect()[0]
    assert str(out["m"]) == "12345678901234567890.123456789"


def test_merge_function_through_sql(spark):
    register_merge_function(spark, "merge_ab_test", AB)
    rows = spark.sql("""
        SELECT merge_ab_test(b, a) AS m FROM VALUES
          ('{"a":1,"b":2}', '{"b":null}'), (NULL, NULL), ('{"a":', '{"a":1}') AS t(b, a)
    """).collect()
    assert (rows[0]["m"]["a"], rows[0]["m"]["b"], rows[0]["m"]["ERROR"]) == (1, None, None)
    assert rows[1]["m"] is None
    assert rows[2]["m"]["ERROR"] is not None and rows[2]["m"]["a"] is None


def _ts(i):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=i)


# Key, time, operation, value; time 0 is the baseline (five-row case table).
CASE_ROWS = [(1, 0, "I", "a"), (1, 10, "U", "b"), (1, 20, "U", "c"),
             (2, 0, "I", "x"), (2, 10, "D", "x"), (3, 10, "I", "n")]


def _history(spark, mode, split_rows):
    df = spark.createDataFrame([(k, _ts(t), "", op, v) for k, t, op, v in CASE_ROWS],
                               "k BIGINT, ts TIMESTAMP, pos STRING, op STRING, v STRING")
    return H.build_history(df, ["k"], "ts", [F.length("pos"), F.col("pos")], F.col("op"),
                           mode=mode, split_rows=split_rows)


def test_history_intervals_both_modes(spark):
    for split in (None, 1):
        exact = {(r["k"], r["v"], r["ts"]): (r["validity_start"], r["validity_end"])
                 for r in _history(spark, "exact", split).collect()}
        lagged = {(r["k"], r["v"], r["ts"]): (r["validity_start"], r["validity_end"])
                  for r in _history(spark, "lagged", split).collect()}
        t = {i: _ts(i).replace(tzinfo=None) for i in (0, 10, 20)}
        assert exact[(1, "b", t[10])] == (t[10], t[20])
        assert lagged[(1, "b", t[10])] == (t[0], t[20])
        assert lagged[(1, "c", t[20])] == (t[10], None)
        assert exact[(2, "x", t[10])] == (t[10], None)


def test_snapshot_case_table(spark):
    expected_exact = {5: {"a", "x"}, 10: {"b", "n"}, 15: {"b", "n"}, 20: {"c", "n"}, 25: {"c", "n"}}
    expected_lagged = {5: {"a", "b", "x"}, 10: {"a", "b", "c", "x", "n"}, 15: {"b", "c", "n"},
                       20: {"b", "c", "n"}, 25: {"c", "n"}}
    hist_exact = _history(spark, "exact", None)
    hist_lagged = _history(spark, "lagged", None)
    for at in expected_exact:
        instant = F.lit(_ts(at))
        got = {r["v"] for r in H.live_at(hist_exact, instant, "exact").collect()}
        assert got == expected_exact[at], at
        got = {r["v"] for r in H.live_at(hist_lagged, instant, "lagged").collect()}
        assert got == expected_lagged[at], at
        df = spark.createDataFrame([(k, _ts(t), "", op, v) for k, t, op, v in CASE_ROWS],
                                   "k BIGINT, ts TIMESTAMP, pos STRING, op STRING, v STRING")
        fast = H.latest_versions(df, ["k"], "ts", [F.length("pos"), F.col("pos")], F.col("op"),
                                 ["k", "v"], at=instant)
        assert {r["v"] for r in fast.collect()} == expected_exact[at], at


def _random_versions(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        key = 7 if rnd.random() < 0.4 else rnd.randint(1, 30)
        t = rnd.randint(0, 500)
        pos = str(rnd.randint(1, 40))
        rows.append((key, _ts(t), pos, rnd.choice(["I", "U", "D", None]), float(rnd.randint(0, 99))))
    rows += rows[:20]
    return spark.createDataFrame(rows, "k BIGINT, ts TIMESTAMP, pos STRING, op STRING, val DOUBLE")


def test_split_hot_keys_give_same_neighbours(spark):
    df = _random_versions(spark)
    order = [F.col("ts"), F.length("pos"), F.col("pos")]

    def run(split):
        out = H.with_neighbors(df, ["k"], order, F.col("ts"),
                               prev={"p": F.col("ts")}, next={"n": F.col("ts")}, split_rows=split)
        return sorted(((r["k"], r["ts"], r["pos"], r["p"], r["n"]) for r in out.collect()), key=repr)

    assert run(None) == run(5) == run(50)


def test_split_hot_keys_give_same_suffix_min(spark):
    df = _random_versions(spark, seed=11)
    order = [F.col("ts"), F.length("pos"), F.col("pos")]

    def run(split):
        out = H.suffix_min(df, ["k"], order, F.col("ts"), F.col("val"), split_rows=split)
        return sorted(((r["k"], r["ts"], r["pos"], r["val"], r["_tm_later_min"]) for r in out.collect()), key=repr)

    plain = run(None)
    assert plain == run(5)
    rows = [(r[0], r[1], len(r[2]), r[2], r[3]) for r in plain]
    for k, t, lp, p, _ in rows[:50]:
        later = [v for k2, t2, lp2, p2, v in rows if k2 == k and (t2, lp2, p2) > (t, lp, p)]
        got = next(r[4] for r in plain if (r[0], r[1], r[2]) == (k, t, p))
        assert got == (min(later) if later else None)


def test_later_minimum_of_a_busy_key_takes_time_in_proportion(spark):
    n = 40_000
    df = spark.range(n, numPartitions=4).select(
        F.lit(7).alias("k"), F.timestamp_micros("id").alias("ts"), (F.col("id") * 7919 % n).alias("val"))
    started = time.monotonic()
    out = H.suffix_min(df, ["k"], [F.col("ts")], F.col("ts"), F.col("val"))
    got = [r["_tm_later_min"] for r in out.orderBy("ts").select("_tm_later_min").collect()]
    taken = time.monotonic() - started
    expected, least = [], None
    for i in reversed(range(n)):
        expected.append(least)
        value = i * 7919 % n
        least = value if least is None else min(least, value)
    assert got == expected[::-1]
    # Comparing every pair of these changes takes minutes.
    assert taken < 45


def test_exact_intervals_never_overlap(spark):
    df = _random_versions(spark, seed=3)
    hist = H.build_history(df, ["k"], "ts", [F.length("pos"), F.col("pos")], F.col("op"), split_rows=5)
    by_key = {}
    for r in hist.collect():
        by_key.setdefault(r["k"], []).append((r["validity_start"], r["validity_end"] or datetime.max))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 <= s2 or s1 == e1


def test_burst_inside_a_hot_key_is_split_again(spark):
    rnd = random.Random(13)
    rows = []
    for i in range(300):
        # Nine in ten changes of key 7 arrive within one second; the rest spread over a month.
        t = rnd.randint(0, 999_999) if i % 10 else rnd.randint(0, 30 * 86_400) * 1_000_000
        rows.append((7, datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=t), str(i), "U"))
    rows += [(k, _ts(k), "1", "I") for k in range(100, 120)]
    df = spark.createDataFrame(rows, "k BIGINT, ts TIMESTAMP, pos STRING, op STRING")
    buckets = H.bucketize(df, ["k"], F.col("ts"), 20)
    sizes = [r["count"] for r in buckets.filter("k = 7").groupBy("_tm_bucket").count().collect()]
    assert max(sizes) <= 3 * 20 and sum(sizes) == 300
    order = [F.col("ts"), F.length("pos"), F.col("pos")]

    def run(split):
        out = H.with_neighbors(df, ["k"], order, F.col("ts"), prev={"p": F.col("pos")},
                               next={"n": F.col("pos")}, split_rows=split)
        return sorted(((r["k"], r["pos"], r["p"], r["n"]) for r in out.collect()), key=repr)

    assert run(None) == run(20)


def test_store_sales_history_with_the_hot_key_split(spark, data_dir):
    from tidemark.operators import reconstruct as R
    from tidemark.plans import changelog

    s, _, merged = changelog._merged(spark, str(data_dir / "sf0.01"))
    hot = merged.groupBy("SS_ITEM_SK", "SS_TICKET_NUMBER").count().orderBy(F.desc("count")).first()
    assert hot["count"] > 100
    for mode in ("exact", "lagged"):
        plain = R.history(merged, s, mode=mode, split_rows=None)
        split = R.history(merged, s, mode=mode, split_rows=25)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0, mode
