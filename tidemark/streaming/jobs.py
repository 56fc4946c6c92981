"""Checkpointed micro-batch jobs.

The landing paths are stateless and append-only: no watermark is set, so a
late change is never dropped; history orders it at read time.  Jobs with
several outputs use ``foreachBatch``: the batch is persisted, decoded once,
and each output is appended through a :class:`BatchLedger` so that a
replayed batch adds no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import envelopes as E
from tidemark.session import spread
from tidemark.sinks.tables import BatchLedger

DEFAULT_INTERVAL = "10 seconds"


def table_pattern(folder: str, name: str) -> str:
    """The path of a table for a stream to read.  A plain path must be a folder; a
    pattern may match a file as well."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table_stream(spark: SparkSession, folder: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, one file or a folder of
    part files, and any files that are added to it.  A limit on files delays
    the rest to later batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_pattern(folder, name))


def read_keyed_stream(spark: SparkSession, fmt: str, options: dict[str, str],
                      path: str | None = None, schema=None) -> DataFrame:
    """A keyed stream as ``(key STRING, value STRING)``; broker metadata dropped.

    With ``fmt="kafka"`` the usual ``kafka.*`` and ``subscribe`` options
    apply; any file format with ``key`` and ``value`` columns works the same
    offline.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path else reader.load()
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                     *[c for c in df.columns if c not in ("key", "value") and fmt != "kafka"])


def read_message_stream(spark: SparkSession, fmt: str, options: dict[str, str],
                        path: str | None = None, schema=None) -> DataFrame:
    """A message stream as ``(message BINARY, id, publish_ts, attributes)``.

    Kafka records map ``value`` to ``message``, the offset to ``id``, the
    record timestamp to ``publish_ts`` and headers to ``attributes``; other
    sources must already carry those columns.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        headers = F.map_from_entries(F.transform(F.col("headers"), lambda h: F.struct(h["key"], h["value"].cast("string"))))
        return df.select(F.col("value").alias("message"),
                         F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("id"),
                         F.col("timestamp").alias("publish_ts"), headers.alias("attributes"))
    return df.select("message", "id", "publish_ts", "attributes")


def run_micro_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None] | str,
                      checkpoint: str, interval: str = DEFAULT_INTERVAL,
                      available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start a checkpointed, restartable micro-batch query.

    ``sink`` is a ``foreachBatch`` function or the name of an existing table
    to append to.  ``interval`` sets the processing-time trigger;
    ``available_now`` processes what is there in capped batches and stops.
    Source-side caps (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) give
    back-pressure.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    if isinstance(sink, str):
        table = sink

        def sink(batch: DataFrame, batch_id: int) -> None:
            ledger = BatchLedger(batch.sparkSession, checkpoint + "/ledger")
            ledger.append_once(batch, table, batch_id)

    return writer.foreachBatch(sink).start()


def land_change_log(stream: DataFrame, log_table: str, rejects_table: str, checkpoint: str,
                    interval: str = DEFAULT_INTERVAL, available_now: bool = False,
                    extra: tuple[str, ...] = ()) -> StreamingQuery:
    """Keyed stream of image envelopes to the generic change log.

    Accepted messages append to ``log_table`` (which must exist, it is never
    created or truncated); refused ones append to ``rejects_table`` with the
    error and the raw key and value.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = BatchLedger(spark, checkpoint + "/ledger")
        decoded = E.decode_image_envelope(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ledger.append_once(E.change_log_rows(decoded, extra), log_table, batch_id)
            ledger.append_once(E.change_log_rejects(decoded, extra=extra), rejects_table, batch_id)
        finally:
            decoded.unpersist()

    return run_micro_batches(stream, sink, checkpoint, interval, available_now, "land_change_log")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` and surface failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def dedupe_change_log(stream: DataFrame, log_table: str, checkpoint: str,
                      interval: str = DEFAULT_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Land each (feed_partition, feed_offset) once into ``log_table``.

    The seen message ids live in the checkpointed state store, so a
    redelivery in a later micro-batch, or after a restart, is dropped.
    """
    decoded = E.decode_image_envelope(stream)
    accepted = E.change_log_rows(decoded, extra=("feed_partition", "feed_offset"))
    unique = accepted.dropDuplicates(["feed_partition", "feed_offset"])
    return run_micro_batches(unique, log_table, checkpoint, interval, available_now, "dedupe_change_log")


def hourly_change_counts(stream: DataFrame, out_path: str, checkpoint: str,
                         interval: str = DEFAULT_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Landed changes per source table, operation and UTC hour of ``op_ts``.

    No watermark: a change counts in its hour however late it arrives.  The
    state holds one counter per (table, op_type, hour); each micro-batch
    rewrites the small result at ``out_path``.
    """
    log = E.change_log_rows(E.decode_image_envelope(stream))
    counts = (log.groupBy("table", "op_type", F.window("op_ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("changes"))
              .select("table", "op_type", F.col("w.start").alias("window_start"), "changes"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .queryName("hourly_change_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.foreachBatch(sink).start()
