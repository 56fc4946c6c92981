"""Reports that join the rebuilt sales with other replicated or loaded tables,
or with what was known of them earlier.

Inputs in ``tables_dir``: ``image_feed``, ``store_sales``, ``replica_messages``,
``bulk_lines`` and ``table_registry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeutil import utc_instant
from tidemark.operators import history as H
from tidemark.operators import reconstruct as R
from tidemark.operators.asof import join_as_of
from tidemark.operators.bitemporal import known_history
from tidemark.plans import audits as A
from tidemark.plans import changelog as C
from tidemark.plans import replica
from tidemark.session import read_table, spread
from tidemark.sources import files as S
from tidemark.sources.tpcds import ALL_TABLES

MESSAGE = ["feed_partition", "feed_offset"]


def arrived_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STORE_SALES versions with their ``arrival_ts`` and message id, repeats kept; the
    baseline arrived at 1900-01-01, before all messages."""
    s = C.spec(spark, tables_dir, "store_sales")
    log = A.arrivals(spark, tables_dir)
    changes = R.typed_changes(log, s, extra=["arrival_ts", *MESSAGE]).filter("ERROR IS NULL").drop("ERROR")
    baseline = H.stamp_baseline(R.conform_baseline(read_table(spark, tables_dir, "store_sales"), s)).select(
        "*", F.col("MD_op_ts").alias("arrival_ts"), *[F.lit(-1).alias(c) for c in MESSAGE])
    return changes.unionByName(baseline).filter(~R.key_missing(s.keys))


def bitemporal_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version of a sales row was believed valid for which period, and when."""
    s = C.spec(spark, tables_dir, "store_sales")
    versions = arrived_versions(spark, tables_dir).drop(*MESSAGE)
    known = known_history(versions, s.keys, "MD_op_ts", R.version_tiebreak(), "arrival_ts")
    return known.select(*s.column_names, *R.MD_COLUMNS, F.col("MD_op_ts").alias("validity_start"), "validity_end",
                        H.flag_deleted(F.col("MD_op_type")).alias("deleted"), "known_from", "known_to")


def restated_daily_sales(spark: SparkSession, tables_dir: str, first: str = A.SERIES_FIRST_DAY,
                         last: str = A.SERIES_LAST_DAY) -> DataFrame:
    """Live sales at the end of each day, as known then and as known now.

    A version counts at a day's end once it has both happened and arrived, until
    a later version of its row has.  So the day from which it counts and the
    earliest such day among later versions give its run of days, and one pass
    serves all days.  Both series come from the same versions, read from the feed
    once and stored with only the columns that they need.
    """
    s = C.spec(spark, tables_dir, "store_sales")
    n_days = A.span_days(first, last)
    known = A.closing_index(F.greatest("MD_op_ts", "arrival_ts"), first, n_days)
    order = [F.col("MD_op_ts"), *R.version_tiebreak(), F.col("arrival_ts"), F.col("feed_partition"), F.col("feed_offset")]
    arrived = H.checkpointed(arrived_versions(spark, tables_dir).select(
        *s.keys, "SS_NET_PAID", "MD_op_ts", "MD_pos", "MD_op_type", "arrival_ts", *MESSAGE))
    once = arrived.dropDuplicates([*s.keys, "MD_op_ts", "MD_pos", "arrival_ts", *MESSAGE])
    versions = H.suffix_min(once.withColumn("known", known), s.keys, order, F.col("MD_op_ts"), F.col("known"))
    live = versions.filter(~H.flag_deleted(F.col("MD_op_type")))
    until = F.greatest("known", F.coalesce("_tm_later_min", F.lit(n_days)))
    then = A.live_per_day(live, F.col("known"), until, first, n_days)
    now = A.live_from_history(R.history(arrived, s), first, last)
    return then.withColumnsRenamed({"live_rows": "first_live_rows", "net_paid": "first_net_paid"}).join(
        now.withColumnsRenamed({"live_rows": "final_live_rows", "net_paid": "final_net_paid"}), "day").select(
        "day", "first_live_rows", "final_live_rows", "first_net_paid", "final_net_paid")


def sales_changes_with_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales change with the customer's address as it stood then."""
    changes = C.store_sales_changes(spark, tables_dir).filter("ERROR IS NULL").select(
        "SS_ITEM_SK", "SS_TICKET_NUMBER", "SS_ADDR_SK", "SS_NET_PAID", "MD_op_ts", "MD_pos", "MD_op_type")
    events = replica.address_events(spark, tables_dir)
    live = F.col("md.OperationName") != "DELETE"
    values = {c: F.when(live, F.col(c)) for c in ("ca_city", "ca_state", "ca_zip")}
    since = F.col("md.TimeStamp")
    return join_as_of(changes, F.col("SS_ADDR_SK"), F.col("MD_op_ts"), events, F.col("ca_address_sk"), since,
                      replica.event_tiebreak(), {**values, "address_since": F.when(live, since)})


def returned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good lines of the bulk-loaded returns files."""
    table = "store_returns"
    lines = read_table(spark, tables_dir, "bulk_lines")
    name = F.substring_index("filepath", "/", -1)
    lines = spread(lines.filter(F.col("filepath").rlike("^tpcds/[^/]*$") & name.rlike(S.shard_pattern(table))))
    lines = lines.select(F.regexp_replace("body", r"\r\z", "").alias("body"))
    return S.parse_delimited(lines, "body", S.fields_from_schema(ALL_TABLES[table])).filter("error IS NULL")


def net_sales_after_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, what live sales brought in less what was paid back.

    Returns are summed per store and ticket before they meet the live tickets, and each
    ticket is there once, so no return is counted twice.
    """
    amount = F.col("sr_return_amt").cast("string").cast("decimal(38,9)")
    returns = returned_sales(spark, tables_dir).groupBy(F.col("sr_store_sk").alias("store_sk"), "sr_ticket_number").agg(
        F.count("*").alias("returned_lines"), F.sum(amount).alias("return_amt"))
    sales = C.store_sales_current_snapshot(spark, tables_dir).groupBy("SS_STORE_SK", "SS_TICKET_NUMBER").agg(
        F.count("*").alias("sold_lines"), F.sum("SS_NET_PAID").alias("net_paid"))
    sales = H.checkpointed(sales)
    tickets = sales.select(F.col("SS_TICKET_NUMBER").alias("sr_ticket_number")).distinct().withColumn("live", F.lit(True))
    returns = returns.join(tickets, "sr_ticket_number", "left")
    none = F.lit(0).cast("decimal(38,9)")
    both = sales.select(F.col("SS_STORE_SK").alias("store_sk"), "sold_lines", "net_paid").unionByName(
        returns.select("store_sk", "returned_lines", "return_amt",
                       F.when(F.col("live").isNull(), F.col("return_amt")).alias("orphan_return_amt")), allowMissingColumns=True)

    def total(column):
        return F.coalesce(F.sum(column).cast("decimal(38,9)"), none).alias(column)

    sums = both.groupBy("store_sk").agg(
        F.coalesce(F.sum("sold_lines"), F.lit(0)).alias("sold_lines"),
        F.coalesce(F.sum("returned_lines"), F.lit(0)).alias("returned_lines"),
        total("net_paid"), total("return_amt"), total("orphan_return_amt"))
    return sums.select("store_sk", "sold_lines", "returned_lines", "net_paid", "return_amt",
                       (F.col("net_paid") - F.col("return_amt")).cast("decimal(38,9)").alias("net_sales"), "orphan_return_amt")
