"""Second processing of refused messages, once what they lacked is there."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.operators import replicate as RP
from tidemark.session import stored
from tidemark.sinks.tables import BatchLedger
from tidemark.spec import TableSpec

RECOVERED_DDL = "message_id STRING, replay INT"


def open_rejects(spark: SparkSession, rejects_table: str, recovered_table: str, before: int | None = None) -> DataFrame:
    """Stored rejects that no replay has recovered, or none before a given one."""
    recovered = spark.table(recovered_table)
    if before is not None:
        recovered = recovered.filter(F.col("replay") < before)
    rejects = spark.table(rejects_table).withColumnRenamed("id", "message_id")
    return rejects.join(recovered.select("message_id").distinct(), "message_id", "left_anti")


def replay_rejects(spark: SparkSession, rejects_table: str, recovered_table: str, tables: dict[str, str],
                   specs: dict[str, TableSpec], folder: str, strip_prefix: str | None = None) -> DataFrame:
    """Process the stored rejects again by the rules of replication.

    Messages that are valid now are appended to their tables and noted as recovered,
    which takes them out of :func:`open_rejects`; the others stay.  Nothing stored is
    rewritten.  Each replay has a number, kept in ``folder`` when it is complete.  One
    that stopped is repeated under its number and replaces what it had written, so rows
    are never doubled.  Returns the processed rejects with ``message_id``, ``status`` and what
    :func:`tidemark.operators.replicate.rows_for` needs.
    """
    ledger = BatchLedger(spark, folder)
    replay = next(n for n in count() if not ledger.done("replay", n))
    refused = open_rejects(spark, rejects_table, recovered_table, before=replay)
    decoded = E.decode_metadata_envelope(refused.select("message_id", F.col("row").cast("binary").alias("message")))
    found = RP.classify_events(decoded, specs, strip_prefix)
    found = stored(found.select("message_id", "status", "destination", "metadata", "_tm_lkeys", "_tm_vals"), "replayed")
    for name, s in specs.items():
        ledger.append_once(RP.rows_for(found, s), tables[name], replay)
    ledger.append_once(found.filter("status = 'written'").select("message_id", F.lit(replay).alias("replay")),
                       recovered_table, replay)
    ledger.mark("replay", replay)
    return found
