"""Reconstruct a table from any keyed change feed plus a baseline.

The feed's change rows carry ``key``, ``table``, ``op_type``, ``op_ts``,
``pos`` and ``before``/``after`` row images as JSON object text.  They are encoded as image
envelopes, landed through the same decoder as a live stream, merged and
typed by the table's spec, and turned into history and snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.operators import reconstruct as R
from tidemark.spec import TableSpec


def encode_feed(changes: DataFrame) -> DataFrame:
    """``(key, value)`` image envelopes; absent images are left out."""
    def image(c):
        return F.when(F.col(c).isNotNull(), F.parse_json(F.col(c)))

    value = E.encode_image_envelope(F.col("table"), F.col("op_type"), F.col("op_ts"), F.col("pos"),
                                    image("before"), image("after"))
    return changes.select(F.col("key").cast("string").alias("key"), value.alias("value"))


def land_and_merge(messages: DataFrame, baseline: DataFrame, spec: TableSpec) -> DataFrame:
    """Land ``(key, value)`` messages, overlay images, add the baseline."""
    log = E.change_log_rows(E.decode_image_envelope(messages))
    return R.union_baseline(R.typed_changes(log, spec), baseline, spec)


def history(merged: DataFrame, spec: TableSpec, mode: str = "exact") -> DataFrame:
    """Every version in the merged layer; those without a key count as one row's."""
    return R.history(merged, spec, mode=mode, null_keys=True)


def snapshot(merged: DataFrame, spec: TableSpec, at: Column) -> DataFrame:
    return R.snapshot(merged, spec, at=at)
