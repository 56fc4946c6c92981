"""Version history and point-in-time snapshots (type-2 slowly changing dimension).

A *version* is one change row of a row key.  Versions of a key are ordered by
operation time and then by tie-breakers (change-log position).  History gives
each version a validity interval and a delete flag; a snapshot keeps the
versions live at an instant.

Two interval formulas exist:

* ``exact`` (default): a version is valid from its own time until the next
  version's time, ``[start, end)``; intervals of one key never overlap.
* ``lagged``: a version starts at the *previous* version's time and the
  interval is closed at both ends, so consecutive versions overlap.  A past
  instant can return up to three versions of one key.  Both agree at an
  instant later than every change.

Skew: one row key may own a large share of all changes.  A plain window puts
every version of a key in one task.  :func:`with_neighbors` counts versions
per key first; keys above ``split_rows`` are cut into time buckets, each
bucket is windowed on its own and bucket edges are stitched through a small
per-bucket summary.  Snapshots avoid windows entirely: the live version per
key is a ``max_by`` aggregate, which combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.timeutil import utc_instant
from tidemark.session import checkpoint_root

# Versions of one key that one window task may hold before the key is split.
DEFAULT_SPLIT_ROWS = 1_000_000
# Hot-key tables up to this many keys are broadcast; larger ones are joined
# by shuffle.  A hot key has more than ``split_rows`` rows, so the table has
# at most rows / split_rows entries.
MAX_BROADCAST_HOT_KEYS = 1_000_000
# Upper bound on the buckets one key is split into.  The edge summary of a
# key holds one small row per bucket, so even the cap fits one task.
MAX_BUCKETS = 1 << 20


def _names(prefix: str, n: int) -> list[str]:
    return [f"_tm_{prefix}{i}" for i in range(n)]


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   ts: Column, prev: dict[str, Column] | None = None,
                   next: dict[str, Column] | None = None,
                   split_rows: int | None = DEFAULT_SPLIT_ROWS,
                   materialize: bool = True) -> DataFrame:
    """Add, per row, values taken from the previous and next row of its key.

    ``order`` sorts the rows of one key, ``ts`` (a TIMESTAMP and the first
    element of ``order``) drives the split of hot keys.  ``prev`` and
    ``next`` map output column names to expressions evaluated on the
    neighbouring row; the first row of a key gets NULL for ``prev``, the last
    NULL for ``next``.  With ``split_rows`` set, keys with more rows are split
    into time buckets so that no window task holds more than about that many
    rows; ``None`` uses one window per key.

    The split reads its input three times (counts, windows, bucket edges).
    With ``materialize`` the input is computed once and checkpointed to the
    session's checkpoint folder first, so an expensive input (such as
    parsed JSON) is not recomputed per pass and lineage stays short.
    """
    prev = dict(prev or {})
    next = dict(next or {})
    keys = list(keys)
    onames = _names("o", len(order))
    pnames = {n: f"_tm_p_{n}" for n in prev}
    nnames = {n: f"_tm_n_{n}" for n in next}
    base = df.select(
        "*",
        *[c.alias(n) for c, n in zip(order, onames)],
        *[c.alias(pnames[n]) for n, c in prev.items()],
        *[c.alias(nnames[n]) for n, c in next.items()],
        ts.alias("_tm_ts"),
    )
    helper = onames + list(pnames.values()) + list(nnames.values()) + ["_tm_ts"]

    def one_window_per_key(frame: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*onames)
        out = frame.select(
            "*",
            *[F.lag(pnames[n]).over(w).alias(n) for n in prev],
            *[F.lead(nnames[n]).over(w).alias(n) for n in next],
        )
        return out.drop(*helper)

    if not split_rows:
        return one_window_per_key(base)
    if materialize:
        base = checkpointed(base)
    bucketed, any_hot = bucketize(base, keys, F.col("_tm_ts"), split_rows, with_flag=True)
    if not any_hot:
        return one_window_per_key(base)

    w = Window.partitionBy(*keys, "_tm_bucket").orderBy(*onames)
    windowed = bucketed.select(
        "*",
        F.lag(F.lit(1)).over(w).isNotNull().alias("_tm_has_prev"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("_tm_has_next"),
        *[F.lag(pnames[n]).over(w).alias("_tm_wp_" + n) for n in prev],
        *[F.lead(nnames[n]).over(w).alias("_tm_wn_" + n) for n in next],
    )

    ostruct = F.struct(*[F.col(n) for n in onames])
    aggs = [F.count(F.lit(1)).alias("_tm_rows")]
    if prev:
        aggs.append(F.max_by(F.struct(*[F.col(pnames[n]).alias(n) for n in prev]), ostruct)
                    .alias("_tm_last"))
    if next:
        aggs.append(F.min_by(F.struct(*[F.col(nnames[n]).alias(n) for n in next]), ostruct)
                    .alias("_tm_first"))
    summary = bucketed.filter("_tm_hot").groupBy(*keys, "_tm_bucket").agg(*aggs)
    w2 = Window.partitionBy(*keys).orderBy("_tm_bucket")
    edge_cols = []
    if prev:
        edge_cols.append(F.lag("_tm_last").over(w2).alias("_tm_prev_last"))
    if next:
        edge_cols.append(F.lead("_tm_first").over(w2).alias("_tm_next_first"))
    edges = summary.select(*keys, "_tm_bucket", *edge_cols)

    joined = windowed.join(edges, [*keys, "_tm_bucket"], "left")
    result_cols = [F.col(c) for c in df.columns]
    for n in prev:
        result_cols.append(
            F.when(F.col("_tm_has_prev"), F.col("_tm_wp_" + n))
            .otherwise(F.col("_tm_prev_last")[n]).alias(n))
    for n in next:
        result_cols.append(
            F.when(F.col("_tm_has_next"), F.col("_tm_wn_" + n))
            .otherwise(F.col("_tm_next_first")[n]).alias(n))
    return joined.select(*result_cols)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session checkpoint folder (a reliable
    checkpoint, so a lost executor does not lose it) and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _slices(stats: DataFrame, group: Sequence[str], split_rows: int) -> DataFrame:
    """``(group..., lo, width)`` for groups with more than ``split_rows`` rows:
    about four equal time slices per ``split_rows`` rows, at most
    :data:`MAX_BUCKETS`."""
    n = F.least(F.ceil(F.col("_tm_cnt") / F.lit(split_rows)) * 4, F.lit(MAX_BUCKETS))
    return (stats.filter(F.col("_tm_cnt") > split_rows)
            .select(*group, F.col("_tm_lo"),
                    (F.floor((F.col("_tm_hi") - F.col("_tm_lo")) / n) + 1).alias("_tm_width")))


def _time_stats(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("_tm_cnt"), F.min("_tm_bts").alias("_tm_lo"),
                                  F.max("_tm_bts").alias("_tm_hi"))


def _join_small(df: DataFrame, small: DataFrame, on: Sequence[str]) -> tuple[DataFrame, bool]:
    """Left-join a small table: no join when it is empty; otherwise it is
    checkpointed and broadcast when its row count is within
    :data:`MAX_BROADCAST_HOT_KEYS`, shuffled beyond.  Returns the frame and
    whether the table had rows."""
    n = small.count()
    if n == 0:
        return df, False
    small = checkpointed(small)
    side = F.broadcast(small) if n <= MAX_BROADCAST_HOT_KEYS else small
    return df.join(side, list(on), "left"), True


def bucketize(df: DataFrame, keys: Sequence[str], ts: Column, split_rows: int,
              with_flag: bool = False):
    """Add ``_tm_bucket`` and ``_tm_hot``: keys with more than ``split_rows``
    rows are cut into time slices; other keys get bucket 0.

    First each hot key's time range is cut into equal slices (about four per
    ``split_rows`` rows).  A slice that still holds more than ``split_rows``
    rows (a burst) is cut again inside its own time range.  Bucket numbers
    grow with time, so ordering by (bucket, time, ...) keeps the key's
    order; only rows that share one microsecond cannot be split.

    Counts per key and per slice are aggregates that combine map-side; the
    hot-key and hot-slice tables (at most ``rows / split_rows`` entries) are
    checkpointed and counted, skipped when empty, broadcast up to
    :data:`MAX_BROADCAST_HOT_KEYS` entries and shuffled beyond.  With
    ``with_flag`` returns ``(frame, any_hot)``.
    """
    keys = list(keys)
    with_ts = df.withColumn("_tm_bts", F.unix_micros(ts))
    t = F.col("_tm_bts")
    hot_keys = _slices(_time_stats(with_ts, keys), keys, split_rows)
    level1, any_hot = _join_small(with_ts, hot_keys, keys)
    if not any_hot:
        out = df.select("*", F.lit(False).alias("_tm_hot"), F.lit(0).cast("bigint").alias("_tm_bucket"))
        return (out, False) if with_flag else out
    level1 = level1.select(
        *df.columns, "_tm_bts",
        F.col("_tm_lo").isNotNull().alias("_tm_hot"),
        F.coalesce(F.floor((t - F.col("_tm_lo")) / F.col("_tm_width")), F.lit(0)).cast("bigint").alias("_tm_b1"),
    )
    hot_slices = _slices(_time_stats(level1.filter("_tm_hot"), [*keys, "_tm_b1"]), [*keys, "_tm_b1"], split_rows)
    level2, any_burst = _join_small(level1, hot_slices, [*keys, "_tm_b1"])
    if any_burst:
        sub = F.coalesce(F.floor((t - F.col("_tm_lo")) / F.col("_tm_width")), F.lit(0)).cast("bigint")
    else:
        sub = F.lit(0).cast("bigint")
    out = level2.select(*df.columns, "_tm_hot",
                        (F.col("_tm_b1") * F.lit(MAX_BUCKETS) + sub).alias("_tm_bucket"))
    return (out, True) if with_flag else out


def _later_rows(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The rows of a group that come later in ``order``.

    They are taken from the end, because a frame that grows from row to row is
    aggregated as it goes, while one that shrinks is aggregated anew for every row.
    """
    backwards = [F.col(c).desc_nulls_last() for c in order]
    return Window.partitionBy(*group).orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)


def suffix_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ts: Column, value: Column,
               split_rows: int | None = DEFAULT_SPLIT_ROWS, materialize: bool = True, unique: bool = False) -> DataFrame:
    """Per row, the smallest ``value`` among rows of its key that come
    strictly later in ``order`` (NULL when none), as ``_tm_later_min``.

    Rows equal in ``order`` are grouped first, so ties never count as later.  With
    ``unique`` a key has no such rows, and they are neither grouped nor joined again.
    Hot keys are split into time buckets; the minimum over later buckets
    comes from a small per-bucket summary.
    """
    keys = list(keys)
    onames = _names("o", len(order))
    base = df.select("*", *[c.alias(n) for c, n in zip(order, onames)], ts.alias("_tm_ts"), value.alias("_tm_val"))
    if materialize and split_rows:
        base = checkpointed(base)
    if unique:
        groups = base.withColumnRenamed("_tm_val", "_tm_gmin")
    else:
        groups = base.groupBy(*keys, *onames).agg(F.min("_tm_ts").alias("_tm_ts"), F.min("_tm_val").alias("_tm_gmin"))
    any_hot = False
    if split_rows:
        groups, any_hot = bucketize(groups, keys, F.col("_tm_ts"), split_rows, with_flag=True)
    else:
        groups = groups.withColumn("_tm_bucket", F.lit(0)).withColumn("_tm_hot", F.lit(False))
    w = _later_rows([*keys, "_tm_bucket"], onames)
    kept = df.columns if unique else [*keys, *onames]
    inner = groups.select(*kept, "_tm_bucket", F.min("_tm_gmin").over(w).alias("_tm_in"))
    if not any_hot:
        combined = inner.select(*kept, F.col("_tm_in").alias("_tm_later_min"))
        return combined if unique else base.join(combined, [*keys, *onames]).drop(*onames, "_tm_ts", "_tm_val")
    per_bucket = groups.filter("_tm_hot").groupBy(*keys, "_tm_bucket").agg(F.min("_tm_gmin").alias("_tm_bmin"))
    w2 = _later_rows(keys, ["_tm_bucket"])
    later = per_bucket.select(*keys, "_tm_bucket", F.min("_tm_bmin").over(w2).alias("_tm_later_b"))
    combined = inner.join(later, [*keys, "_tm_bucket"], "left").select(
        *kept, F.least("_tm_in", "_tm_later_b").alias("_tm_later_min"))
    return combined if unique else base.join(combined, [*keys, *onames]).drop(*onames, "_tm_ts", "_tm_val")


def flag_deleted(op: Column, delete_ops: Sequence[str] = ("D",)) -> Column:
    """True only for a delete operation; NULL operations give false."""
    return F.coalesce(op.isin(*delete_ops), F.lit(False))


def build_history(merged: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[Column],
                  op: Column, mode: str = "exact", delete_ops: Sequence[str] = ("D",),
                  split_rows: int | None = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every version with ``validity_start``, ``validity_end`` and ``deleted``.

    Rows with a NULL key column must be removed by the caller (they are
    rejects).  Identical rows are distinct versions: the earlier ends where
    the later starts.  ``mode`` is ``"exact"`` or ``"lagged"``.
    """
    if mode not in ("exact", "lagged"):
        raise ValueError(f"mode must be 'exact' or 'lagged', not {mode!r}")
    order = [F.col(ts), *tiebreak]
    prev = {"_tm_prev_ts": F.col(ts)} if mode == "lagged" else {}
    neighbors = with_neighbors(merged, keys, order, F.col(ts), prev=prev,
                               next={"validity_end": F.col(ts)}, split_rows=split_rows)
    start = F.coalesce(F.col("_tm_prev_ts"), F.col(ts)) if mode == "lagged" else F.col(ts)
    return neighbors.select(
        *[F.col(c) for c in merged.columns],
        start.alias("validity_start"),
        F.col("validity_end"),
        flag_deleted(op, delete_ops).alias("deleted"),
    )


def live_at(history: DataFrame, at: Column, mode: str = "exact") -> DataFrame:
    """History rows live at an instant under the mode's interval predicate."""
    start, end = F.col("validity_start"), F.col("validity_end")
    if mode == "exact":
        inside = (start <= at) & (end.isNull() | (at < end))
    elif mode == "lagged":
        inside = (start <= at) & (end.isNull() | (at <= end))
    else:
        raise ValueError(f"mode must be 'exact' or 'lagged', not {mode!r}")
    return history.filter(~F.col("deleted") & inside)


def latest_versions(merged: DataFrame, keys: Sequence[str], ts: str,
                    tiebreak: Sequence[Column], op: Column, columns: Sequence[str],
                    at: Column | None = None, delete_ops: Sequence[str] = ("D",)) -> DataFrame:
    """Exact snapshot: per key the last version at or before ``at`` (all
    versions when ``at`` is None), absent when that version is a delete.

    Same rows as the exact history filtered at ``at``, computed as one
    ``max_by`` aggregate that combines map-side, so a hot key costs one
    partial record per task instead of a whole window partition.
    """
    rows = merged if at is None else merged.filter(F.col(ts) <= at)
    order = F.struct(F.col(ts).alias("t"), *[c.alias(f"k{i}") for i, c in enumerate(tiebreak)])
    record = F.struct(*[F.col(c) for c in columns if c not in keys],
                      flag_deleted(op, delete_ops).alias("_tm_deleted"))
    latest = rows.groupBy(*keys).agg(F.max_by(record, order).alias("_tm_r"))
    live = latest.filter(~F.col("_tm_r._tm_deleted"))
    return live.select(*[F.col(c) if c in keys else F.col("_tm_r")[c].alias(c) for c in columns])


def stamp_baseline(df: DataFrame, ts_type: str = "timestamp") -> DataFrame:
    """Make bulk rows look like inserts at 1900-01-01 00:00:00 UTC: key NULL,
    both timestamps the sentinel, position ``''`` and operation ``I``."""
    sentinel = utc_instant("1900-01-01 00:00:00").cast(ts_type)
    return df.select(
        "*",
        F.lit(None).cast("string").alias("MD_key"),
        sentinel.alias("MD_op_ts"),
        sentinel.alias("MD_current_ts"),
        F.lit("").alias("MD_pos"),
        F.lit("I").alias("MD_op_type"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Keys that differ between two keyed snapshots.

    One row per key present only in ``new`` (``I``), only in ``old`` (``D``)
    or in both with any column different, NULL-safe (``U``), with ``before``
    and ``after`` row records (NULL on the missing side) and the number of
    differing columns.
    """
    keys = list(keys)
    values = [c for c in columns if c not in keys]
    o = old.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_tm_old"), F.lit(True).alias("_tm_in_old"))
    n = new.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_tm_new"), F.lit(True).alias("_tm_in_new"))
    return _differences(o.join(n, keys, "full_outer"), keys, values)


def changes_between(merged: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[Column], op: Column,
                    columns: Sequence[str], old_at: Column, new_at: Column, delete_ops: Sequence[str] = ("D",)) -> DataFrame:
    """:func:`snapshot_diff` of a table at two instants, from its versions.

    One aggregate finds the last version of each key at both instants, so the versions
    are read and shuffled once.
    """
    keys = list(keys)
    order = F.struct(F.col(ts).alias("t"), *[c.alias(f"k{i}") for i, c in enumerate(tiebreak)])
    # Of a delete only the fact is kept: the key is absent.
    record = F.struct(F.when(~flag_deleted(op, delete_ops), F.struct(*columns)).alias("row"))
    last = merged.filter(F.col(ts) <= F.greatest(old_at, new_at)).groupBy(*keys).agg(
        F.max_by(record, F.when(F.col(ts) <= old_at, order)).alias("old"),
        F.max_by(record, F.when(F.col(ts) <= new_at, order)).alias("new"))
    both = last.select(*keys, F.col("old.row").alias("_tm_old"), F.col("new.row").alias("_tm_new"))
    marks = [F.when(F.col(c).isNotNull(), True).alias(m) for c, m in (("_tm_old", "_tm_in_old"), ("_tm_new", "_tm_in_new"))]
    present = both.select("*", *marks).filter("_tm_in_old OR _tm_in_new")
    return _differences(present, keys, [c for c in columns if c not in keys])


def _differences(j: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    in_old = F.col("_tm_in_old").isNotNull()
    in_new = F.col("_tm_in_new").isNotNull()
    diffs = [F.when(~F.col("_tm_old")[c].eqNullSafe(F.col("_tm_new")[c]), 1).otherwise(0) for c in values]
    changed = sum(diffs[1:], diffs[0]) if diffs else F.lit(0)
    op = (F.when(in_old & in_new, F.lit("U")).when(in_new, F.lit("I")).otherwise(F.lit("D")))
    out = j.select(
        *keys, op.alias("op_type"),
        F.col("_tm_old").alias("before"), F.col("_tm_new").alias("after"),
        F.when(in_old & in_new, changed).otherwise(0).cast("int").alias("changed_columns"),
    )
    return out.filter((F.col("op_type") != "U") | (F.col("changed_columns") > 0))
