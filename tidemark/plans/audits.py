"""Monitoring, audit and business reports over the change log and history.

Inputs in ``tables_dir``: ``image_feed``, ``store_sales`` and
``table_registry``.  Counts are exact aggregates; percentiles and distinct
counts use mergeable sketches (``percentile_approx``,
``approx_count_distinct``) so that a hot group is combined map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.functions.merge import merge_columns
from tidemark.functions.timeutil import seconds_between, utc_date, utc_instant
from tidemark.operators import history as H
from tidemark.operators import reconstruct as R
from tidemark.plans import changelog as C
from tidemark.plans.replica import latency_quantiles
from tidemark.session import read_table, spread

REPORT_AT = "2024-03-01 00:00:00"
SINCE_FROM = "2024-03-01 00:00:00"
SINCE_TO = "2024-03-08 00:00:00"
SERIES_FIRST_DAY = "2024-01-01"
SERIES_LAST_DAY = "2024-03-31"
TOP_ROWS = 10


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with the message id and arrival time of each row."""
    decoded = E.decode_image_envelope(spread(read_table(spark, tables_dir, "image_feed")))
    return E.change_log_rows(decoded, extra=("feed_partition", "feed_offset", "arrival_ts"))


def replication_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture-to-landing delay percentiles per source table and UTC day."""
    log = arrivals(spark, tables_dir)
    ev = log.select("table", utc_date(F.col("op_ts")).alias("day"),
                    seconds_between(F.col("arrival_ts"), F.col("op_ts")).alias("delay"))
    return latency_quantiles(ev)


def approx_changed_rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes and approximate distinct STORE_SALES rows changed per UTC day."""
    s = C.spec(spark, tables_dir, "store_sales")
    ch = C.store_sales_changes(spark, tables_dir).filter(~R.key_missing(s.keys))
    return ch.groupBy(utc_date(F.col("MD_op_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct(F.struct(*s.keys), 0.01).alias("distinct_rows"))


def duplicate_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes delivered more than once, as the same message or under a new
    offset.  Images in the log are canonical JSON text (sorted members,
    normalized numbers), so equal text means equal JSON values."""
    log = arrivals(spark, tables_dir)
    same = ["table", "pos", "op_ts", "op_type", "before", "after"]
    g = log.groupBy(*same).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("feed_partition", "feed_offset").alias("offsets"))
    return g.filter(F.col("deliveries") > 1).select("table", "pos", "op_ts", "op_type", "deliveries", "offsets")


def out_of_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales changes that arrived after a newer change to the same row."""
    s = C.spec(spark, tables_dir, "store_sales")
    log = arrivals(spark, tables_dir)
    keyed = R.filter_table(log, s.source_name).select(
        "before", "after", F.col("key").alias("MD_key"), F.col("op_ts").alias("MD_op_ts"),
        F.col("current_ts").alias("MD_current_ts"), F.col("pos").alias("MD_pos"),
        F.col("op_type").alias("MD_op_type"), "arrival_ts")
    merged = merge_columns(keyed, "before", "after", [(k, dict(s.columns)[k]) for k in s.keys],
                           keep=["MD_op_ts", "MD_pos", "arrival_ts"])
    rows = merged.filter(~R.key_missing(s.keys))
    order = [F.col("MD_op_ts"), F.length("MD_pos"), F.col("MD_pos")]
    with_min = H.suffix_min(rows, s.keys, order, F.col("MD_op_ts"), F.col("arrival_ts"))
    late = with_min.filter(F.col("_tm_later_min") < F.col("arrival_ts"))
    return late.select(*s.keys, F.col("MD_pos").alias("pos"), F.col("MD_op_ts").alias("op_ts"),
                       "arrival_ts", seconds_between(F.col("arrival_ts"), F.col("_tm_later_min")).alias("lag_seconds"))


def orphan_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes without a live prior version, inserts over live rows."""
    s = C.spec(spark, tables_dir, "store_sales")
    merged = C.store_sales_merged(spark, tables_dir).filter(~R.key_missing(s.keys))
    order = [F.col("MD_op_ts"), *R.version_tiebreak()]
    nb = H.with_neighbors(merged.select(*s.keys, "MD_op_ts", "MD_pos", "MD_op_type"), s.keys, order,
                          F.col("MD_op_ts"),
                          prev={"_prev_op": F.col("MD_op_type"), "_prev_exists": F.lit(True)})
    op = F.col("MD_op_type")
    prev_exists = F.coalesce(F.col("_prev_exists"), F.lit(False))
    prev_deleted = prev_exists & F.coalesce(F.col("_prev_op") == "D", F.lit(False))
    reason = (F.when(op.isin("U", "D") & ~prev_exists, F.lit("no prior version"))
              .when(op.isin("U", "D") & prev_deleted, F.lit("after delete"))
              .when((op == "I") & prev_exists & ~prev_deleted, F.lit("insert over live")))
    return nb.select(*s.keys, "MD_op_ts", "MD_pos", "MD_op_type", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def sales_by_store_as_of(spark: SparkSession, tables_dir: str, at: str = REPORT_AT) -> DataFrame:
    """Net paid, line count and quantity per store at an instant."""
    snap = C.store_sales_snapshot_as_of(spark, tables_dir, at=at)
    return snap.groupBy("SS_STORE_SK").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("SS_NET_PAID").cast("decimal(38,9)").alias("net_paid"),
        F.sum("SS_QUANTITY").alias("quantity"))


def most_changed_rows(spark: SparkSession, tables_dir: str, top: int = TOP_ROWS) -> DataFrame:
    """The rows with the most captured changes (a top-k report)."""
    s = C.spec(spark, tables_dir, "store_sales")
    ch = C.store_sales_changes(spark, tables_dir).filter(~R.key_missing(s.keys))
    counts = ch.groupBy(*s.keys).agg(F.count(F.lit(1)).alias("changes"),
                                     F.count_if(F.col("MD_op_type") == "D").alias("deletes"))
    order = [F.col("changes").desc(), *[F.col(k).asc() for k in s.keys]]
    top_rows = counts.orderBy(*order).limit(top)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                           *s.keys, "changes", "deletes")


def changes_since(spark: SparkSession, tables_dir: str, start: str = SINCE_FROM, end: str = SINCE_TO) -> DataFrame:
    """Typed changes with ``start < MD_op_ts <= end`` (an incremental extract)."""
    ch = C.store_sales_changes(spark, tables_dir)
    t = F.col("MD_op_ts")
    return ch.filter(F.col("ERROR").isNull() & (t > utc_instant(start)) & (t <= utc_instant(end))).drop("ERROR")


def span_days(first: str, last: str) -> int:
    return (_dt.date.fromisoformat(last) - _dt.date.fromisoformat(first)).days + 1


def daily_live_sales(spark: SparkSession, tables_dir: str, first: str = SERIES_FIRST_DAY,
                     last: str = SERIES_LAST_DAY) -> DataFrame:
    """Live rows and net paid at the end of every UTC day of a span."""
    return live_from_history(C.store_sales_history(spark, tables_dir), first, last)


def live_from_history(history: DataFrame, first: str, last: str) -> DataFrame:
    """Live rows and net paid of an exact sales history at the end of every UTC day.

    Each exact-history version is live on a contiguous run of day-end
    instants, so it adds +1 (and its net paid) where the run starts and -1
    where it ends; a running sum over the days gives every snapshot in one
    pass instead of one snapshot per day.
    """
    n_days = span_days(first, last)
    hist = history.filter(~F.col("deleted"))
    start_i = closing_index(F.col("validity_start"), first, n_days)
    end_i = F.coalesce(closing_index(F.col("validity_end"), first, n_days), F.lit(n_days))
    return live_per_day(hist, start_i, end_i, first, n_days)


def closing_index(ts: Column, first: str, n_days: int) -> Column:
    """Index of the first day from ``first`` that ends at or after an instant, at
    most ``n_days``; NULL for NULL."""
    day_us = 86_400_000_000
    first_end = utc_instant(f"{_dt.date.fromisoformat(first) + _dt.timedelta(days=1)} 00:00:00")
    micros = F.unix_micros(ts) - F.unix_micros(first_end)
    index = F.when(micros <= 0, F.lit(0)).otherwise(F.ceil(micros / F.lit(day_us)))
    return F.when(ts.isNotNull(), F.least(index, F.lit(n_days)).cast("int"))


def live_per_day(versions: DataFrame, start_i: Column, end_i: Column, first: str, n_days: int) -> DataFrame:
    """``day``, ``live_rows`` and ``net_paid`` from versions that are live at the ends of
    the days from index ``start_i`` up to, not including, ``end_i``."""
    net = F.col("SS_NET_PAID")
    has_net = F.when(net.isNotNull(), 1).otherwise(0)
    events = versions.select(F.explode(F.array(
        F.struct(start_i.alias("i"), F.lit(1).alias("n"), net.alias("paid"), has_net.alias("k")),
        F.struct(end_i.alias("i"), F.lit(-1).alias("n"), (-net).alias("paid"), (-has_net).alias("k")),
    )).alias("e")).select("e.*").filter((F.col("i") < n_days))
    deltas = events.groupBy("i").agg(F.sum("n").alias("dn"), F.sum("paid").alias("dp"), F.sum("k").alias("dk"))
    days = versions.sparkSession.range(n_days).select(F.col("id").cast("int").alias("i"))
    w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    series = days.join(deltas, "i", "left").select(
        "i",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).alias("live_rows"),
        F.sum(F.coalesce("dp", F.lit(0))).over(w).alias("net_paid"),
        F.sum(F.coalesce("dk", F.lit(0))).over(w).alias("nn"))
    return series.select(
        F.date_add(F.lit(_dt.date.fromisoformat(first)), F.col("i")).alias("day"),
        F.col("live_rows").cast("bigint").alias("live_rows"),
        F.when(F.col("nn") > 0, F.col("net_paid")).cast("decimal(38,9)").alias("net_paid"))
