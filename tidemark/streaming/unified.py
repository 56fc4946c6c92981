"""One change log for both feeds: keyed image envelopes and agent messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import envelopes as E
from tidemark.functions import jsonval as J
from tidemark.session import spread
from tidemark.sinks.tables import BatchLedger
from tidemark.streaming import jobs

LOG_DDL = "feed STRING, " + E.LOG_DDL
REJECTS_DDL = "feed STRING, error STRING, `text` STRING"
OPERATIONS = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}


def image_changes(batch: DataFrame) -> DataFrame:
    """Keyed image envelopes as change-log columns, with ``error`` and ``text``."""
    decoded = E.decode_image_envelope(batch)
    return decoded.select(*[F.col("_tm_" + c).alias(c) for c in E.LOG_COLUMNS], F.col("_tm_error").alias("error"),
                          F.col("value").alias("text"))


def message_changes(batch: DataFrame) -> DataFrame:
    """Metadata envelopes as change-log columns, with ``error`` and ``text``.

    Transaction bounds and events without a table are left out.  The row image is
    ``after`` for inserts and updates, and ``before`` for deletes.
    """
    # The images are JSON text by now: NULL for null or absent, and an object starts with a brace.
    decoded = J.bind_once(E.decode_metadata_envelope(batch), {
        "data_is_object": F.col("data").startswith("{"), "before_is_object": F.col("before").startswith("{")})
    control = F.col("table").isNull() | F.col("operation").isin(E.CONTROL_OPERATIONS)
    events = decoded.filter(F.col("decode_error").isNotNull() | ~control)
    op = F.create_map(*[F.lit(x) for pair in OPERATIONS.items() for x in pair])[F.col("operation")]
    error = (F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
             .when(op.isNull(), F.concat(F.lit("unknown operation "), "operation"))
             .when(~F.coalesce("data_is_object", F.lit(False)), F.lit("data is NULL or not an object"))
             .when((op == "U") & ~F.col("before_is_object"), F.lit("before is not an object or null"))
             .when(F.col("metadata.TimeStamp").isNull(), F.lit("TimeStamp missing or unreadable"))
             .when(F.col("metadata.idstring").isNull(), F.lit("idstring missing")))
    return events.select(
        F.col("id").alias("key"), F.col("metadata.TimeStamp").alias("op_ts"), F.col("publish_ts").alias("current_ts"),
        F.col("metadata.idstring").alias("pos"), F.when(op == "U", F.col("before")).when(op == "D", F.col("data")).alias("before"),
        "table", op.alias("op_type"), F.when(op != "D", F.col("data")).alias("after"), error.alias("error"),
        F.col("message_text").alias("text"))


def land_feed(stream: DataFrame, feed: str, decode: Callable[[DataFrame], DataFrame], log_table: str, rejects_table: str,
              checkpoint: str, interval: str = jobs.DEFAULT_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Append what ``decode`` makes of a stream to a log that several feeds share.

    Refused messages go to ``rejects_table`` with their feed, the error and their text."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger = BatchLedger(batch.sparkSession, checkpoint + "/ledger")
        changes = decode(spread(batch)).withColumn("feed", F.lit(feed)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ledger.append_once(changes.filter("error IS NULL"), log_table, batch_id)
            ledger.append_once(changes.filter("error IS NOT NULL"), rejects_table, batch_id)
        finally:
            changes.unpersist()

    return jobs.run_micro_batches(stream, sink, checkpoint, interval, available_now, f"land_{feed}")
