"""History with a second time axis: what was known, and from when until when.

A version of a row ends where the next one begins.  When a change arrives late, it
comes to stand between two known versions and shortens the earlier one, so the
belief about that version's end changes at the moment of the arrival.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.session import stored


def _neighbours_on_arrival(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], ts: Column,
                           split_rows: int) -> DataFrame:
    """For each version, its neighbours among those that had arrived before it: ``seq``,
    the time ``next_ts`` of the next one and ``previous``, the ``seq`` of the one before.

    Versions that no later version of their row overtook stand in the order of their
    arrival.  An overtaken one lies in a gap between two of them, and what it meets on
    arrival lies in that gap or at its edges.  So each round settles the versions that
    nothing in their gap overtook, and leaves the others to smaller gaps.  Late changes are
    few and mostly far apart; only they are left after the first round.
    """
    nothing = F.lit(None).cast(rows.schema["seq"].dataType)
    left = rows.select("*", F.struct(nothing.alias("seq")).alias("gap"), nothing.alias("edge"))
    group, settled = [*keys, "gap"], []
    while True:
        seen = H.checkpointed(H.suffix_min(left, group, order, ts, F.col("seq"), split_rows, materialize=False, unique=True))
        overtaken = F.coalesce(F.col("_tm_later_min") < F.col("seq"), F.lit(False))
        found = H.with_neighbors(seen.filter(~overtaken), group, order, ts, prev={"before": F.col("seq")},
                                 split_rows=split_rows, materialize=False)
        found = H.checkpointed(found.select("seq", F.col("gap.seq.ts").alias("next_ts"),
                                            F.coalesce("before", "edge").alias("previous")))
        settled.append(found)
        late = seen.filter(overtaken).drop("gap", "edge").withColumn("turn", F.col("_tm_later_min.turn"))
        if late.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        edges = found.select(F.col("seq.turn").alias("turn"), F.col("previous").alias("edge"))
        left = (late.withColumn("gap", F.struct(F.col("_tm_later_min").alias("seq")))
                .join(edges, "turn").drop("turn", "_tm_later_min"))


def known_history(versions: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[Column], arrived: str,
                  split_rows: int = H.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Versions with ``validity_end`` and the period ``known_from`` to ``known_to`` in which it was
    believed; ``known_to`` is NULL while it still is.

    A version has a row for each longest period with one belief.  At any instant, the rows of
    that instant are the exact history of the versions that had arrived by then.  Versions equal
    in ``ts`` and ``tiebreak`` are ordered by arrival; repeated ones are all kept.
    """
    # Wide rows are stored by column: all but the last step read only a few of them.
    rows = stored(versions.withColumn("_tm_turn", F.monotonically_increasing_id()), "versions")
    names = [f"_tm_t{i}" for i in range(len(tiebreak))]
    seq = F.struct(F.col(arrived).alias("at"), F.col("_tm_turn").alias("turn"), F.col(ts).alias("ts"))
    placed = rows.select(*keys, seq.alias("seq"), *[c.alias(n) for c, n in zip(tiebreak, names, strict=True)])
    order = [F.col("seq.ts"), *map(F.col, names), F.col("seq.at"), F.col("seq.turn")]
    met = _neighbours_on_arrival(placed, keys, order, F.col("seq.ts"), split_rows)

    own = met.select(F.col("seq.turn").alias("_tm_turn"), F.col("seq.at").alias("known_from"), "seq", "next_ts")
    cut = met.filter("previous IS NOT NULL").select(
        F.col("previous.turn").alias("_tm_turn"), F.col("seq.at").alias("known_from"), "seq", F.col("seq.ts").alias("next_ts"))
    beliefs = own.unionByName(cut).repartition("_tm_turn").groupBy("_tm_turn", "known_from").agg(
        F.max_by(F.struct("next_ts"), "seq")["next_ts"].alias("validity_end"))
    version = Window.partitionBy("_tm_turn").orderBy("known_from")
    before = F.lag(F.struct("validity_end")).over(version)
    changed = beliefs.withColumn("new", before.isNull() | ~before["validity_end"].eqNullSafe(F.col("validity_end"))).filter("new")
    periods = changed.select("_tm_turn", "validity_end", "known_from", F.lead("known_from").over(version).alias("known_to"))
    return rows.join(periods, "_tm_turn").drop("_tm_turn")
