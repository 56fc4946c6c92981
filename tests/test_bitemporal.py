"""Beliefs about versions, compared with the history of what had arrived."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_as_sql
from tidemark.operators.bitemporal import known_history
from tidemark.plans import changelog, reports


@pytest.mark.parametrize("split_rows", [15, 1000])
def test_every_belief_of_shuffled_arrivals(spark, split_rows):
    """Made-up versions of a few rows, with ties and repeats, arriving in any order."""
    rnd = random.Random(split_rows)
    made = [(k, rnd.randint(0, 25), rnd.randint(0, 2), rnd.randint(0, 40)) for k in (1, 2, 2, 3, 3, 3, 3) for _ in range(12)]
    made += [(4, t, 0, 50 - t) for t in range(10)] + [(5, t, 0, t) for t in range(40)] + [(6, 1, 1, 1)] * 3
    df = spark.createDataFrame(made, "k INT, op INT, pos INT, arrived INT").select(
        "k", F.timestamp_seconds("op").alias("op"), "pos", F.timestamp_seconds("arrived").alias("arrived"))
    found = known_history(df, ["k"], "op", [F.col("pos")], "arrived", split_rows).select(
        "k", "pos", *[F.unix_seconds(c).alias(c) for c in ("op", "arrived", "validity_end", "known_from", "known_to")]).collect()
    for at in range(52):
        expected = Counter()
        for k in range(1, 7):
            known = sorted((op, pos, arrived) for key, op, pos, arrived in made if key == k and arrived <= at)
            for i, (op, pos, arrived) in enumerate(known):
                expected[k, op, pos, arrived, known[i + 1][0] if i + 1 < len(known) else None] += 1
        assert expected == Counter((r.k, r.op, r.pos, r.arrived, r.validity_end) for r in found
                                   if r.known_from <= at and (r.known_to is None or at < r.known_to))
    assert all(r.known_to is None or r.known_from < r.known_to for r in found)


@pytest.mark.parametrize("split_rows", [2, 1000])
def test_versions_without_a_tiebreak_are_kept(spark, split_rows):
    """Made-up versions, the second of which arrives last."""
    df = spark.createDataFrame([(1, 10, None, 10), (1, 20, None, 40), (1, 30, 5, 30)], "k INT, op INT, pos INT, arrived INT").select(
        "k", F.timestamp_seconds("op").alias("op"), "pos", F.timestamp_seconds("arrived").alias("arrived"))
    found = known_history(df, ["k"], "op", [F.col("pos")], "arrived", split_rows).select(
        *[F.unix_seconds(c) for c in ("op", "validity_end", "known_from", "known_to")]).collect()
    assert Counter(map(tuple, found)) == Counter([
        (10, None, 10, 30), (10, 30, 30, 40), (10, 20, 40, None), (20, 30, 40, None), (30, None, 30, None)])


def test_beliefs_about_a_busy_row_take_time_in_proportion(spark):
    """Every hundredth version arrives after the next one."""
    n = 40_000
    late = F.when(F.col("id") % 100 == 50, 15).otherwise(0)
    df = spark.range(n, numPartitions=4).select(
        F.lit(7).alias("k"), F.timestamp_micros(F.col("id") * 10).alias("op"),
        F.timestamp_micros(F.col("id") * 10 + late).alias("arrived"))
    started = time.monotonic()
    beliefs = known_history(df, ["k"], "op", [], "arrived").groupBy("op").count().groupBy("count").agg(F.count("*"))
    # The end of a version is unknown first, then the next one's start.  The version before a
    # late one has both beliefs and a third; the late one and the last one have one.
    assert {tuple(r) for r in beliefs.collect()} == {(1, n // 100 + 1), (2, n - n // 50 - 1), (3, n // 100)}
    # Comparing every pair of these versions takes minutes.
    assert time.monotonic() - started < 60


def test_sales_beliefs(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    found = reports.bitemporal_sales_history(spark, tables).cache()
    now = found.filter("known_to IS NULL").drop("known_from", "known_to")
    assert_same_as_sql(now, "SELECT * FROM history", {"history": changelog.store_sales_history(spark, tables)})
    assert found.filter("known_to IS NOT NULL").count() > 0
