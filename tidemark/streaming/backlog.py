"""Work off a feed backlog day by day, in bounded micro-batches.

After an outage the feed holds more than one micro-batch should take.  Its
messages are stored by arrival day, and each day is a stream of its own with its own
checkpoint, so that days are applied in order and a day may still take
several micro-batches.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.functions.timeutil import utc_date
from tidemark.session import spread
from tidemark.sinks.tables import BatchLedger
from tidemark.streaming.jobs import await_all, run_micro_batches
from tidemark.streaming.materialize import MaintainedTable

DAY = "arrival_day"
ARRIVAL = "arrival_ts"
LOG_DDL = f"{E.LOG_DDL}, {ARRIVAL} TIMESTAMP"
REJECTS_DDL = f"key STRING, value STRING, error STRING, {ARRIVAL} TIMESTAMP"
LIVE_DDL = f"{DAY} DATE, live_rows BIGINT"
#: Messages in a file, and files in a micro-batch, at most.
FILE_ROWS = 1_000_000
BATCH_FILES = 64


def store_by_day(feed: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Store a feed's messages in a folder for each UTC day of ``arrival_ts``, which must be set.

    Ranges of day and content are even, also when one day holds most messages.
    """
    (feed.withColumn(DAY, utc_date(F.col(ARRIVAL))).repartitionByRange(DAY, F.xxhash64("key", "value", ARRIVAL))
     .write.option("maxRecordsPerFile", file_rows).partitionBy(DAY).parquet(path))


def catch_up(spark: SparkSession, backlog: str, log_table: str, rejects_table: str, live_table: str,
             state: MaintainedTable, folder: str, batch_files: int = BATCH_FILES) -> None:
    """Land every day of a backlog, earliest first, and keep ``state`` up to date.

    ``backlog`` is a folder of :func:`store_by_day`.  The tables are stream tables of
    this module's columns; ``live_table`` gets the number of live rows after each
    day.  ``folder`` keeps the checkpoints.

    A run that stopped is continued by calling this again with the same tables
    and folder and a ``state`` made anew from its baseline: what was landed is
    applied first, finished days are skipped, and a micro-batch that was under
    way replaces what it had written.
    """
    _see_replaced_files(spark, log_table, rejects_table, live_table)
    state.apply(spark.table(log_table))
    stored = spark.read.parquet(backlog)
    schema = stored.drop(DAY).schema
    finished = spark.table(live_table).select(DAY)
    days = [day for (day,) in stored.select(DAY).distinct().join(finished, DAY, "left_anti").sort(DAY).collect()]

    def store_live(day: dt.date, ledger: BatchLedger) -> None:
        live = spark.range(1).select(F.lit(day).alias(DAY), F.lit(state.live_rows()).alias("live_rows"))
        ledger.append_once(live, live_table, "live")

    # One thread keeps the state, in order, while this one starts streams and lands messages.
    with ThreadPoolExecutor(1) as keeper:
        counted = keeper.submit(lambda: None)
        for day in days:
            checkpoint = f"{folder}/{DAY}={day}"
            ledger = BatchLedger(spark, checkpoint)

            def sink(batch: DataFrame, batch_id: int, ledger: BatchLedger = ledger, counted: Future = counted) -> None:
                decoded = E.decode_image_envelope(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    counted.result()  # a day lands nothing before the figure of the day before it is stored
                    applied = keeper.submit(state.apply, E.change_log_rows(decoded))
                    try:
                        ledger.append_once(E.change_log_rows(decoded, [ARRIVAL]), log_table, batch_id)
                        ledger.append_once(E.change_log_rejects(decoded, extra=[ARRIVAL]), rejects_table, batch_id)
                    finally:
                        applied.result()
                finally:
                    decoded.unpersist()

            stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", batch_files)
                      .parquet(f"{backlog}/{DAY}={day}"))
            await_all([run_micro_batches(stream, sink, checkpoint, available_now=True)])
            counted = keeper.submit(store_live, day, ledger)
        counted.result()
    state.merge()


def _see_replaced_files(spark: SparkSession, *tables: str) -> None:
    """Streams write in sessions of their own; this one may remember files that a replay replaced."""
    for table in tables:
        spark.catalog.refreshTable(f"{table}_rows")
        spark.catalog.refreshTable(table)


def report(spark: SparkSession, log_table: str, rejects_table: str, live_table: str) -> DataFrame:
    """One row for each arrival day that :func:`catch_up` finished: its messages,
    accepted, rejected, and late (changed on an earlier UTC day than they
    arrived), and the rows live after it."""
    _see_replaced_files(spark, log_table, rejects_table, live_table)
    day = utc_date(F.col(ARRIVAL)).alias(DAY)
    late = F.coalesce(utc_date(F.col("op_ts")) < utc_date(F.col(ARRIVAL)), F.lit(False))
    landed = spark.table(log_table).select(day, F.lit(True).alias("ok"), late.alias("late"))
    refused = spark.table(rejects_table).select(day, F.lit(False).alias("ok"), F.lit(False).alias("late"))
    counts = landed.unionByName(refused).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("ok").alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"), F.count_if("late").alias("late_changes"))
    return counts.join(spark.table(live_table), DAY)
