"""From a generic change log to typed changes, merged layers and history.

The change log holds every source table's changes with row images as JSON
text (schema on read).  For one declared table:

1. :func:`typed_changes` selects its rows by exact table name and overlays
   the after image on the before image, typed by the declared columns, plus
   the five ``MD_`` change columns.
2. :func:`union_baseline` adds bulk-loaded rows stamped as inserts at
   1900-01-01 so that history starts from the baseline.
3. :func:`split_placeable` separates rows that history can place from rows
   with a merge error or a NULL key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.merge import merge_columns, merge_with_before
from tidemark.operators import history as H
from tidemark.spec import TableSpec

MD_COLUMNS = ["MD_key", "MD_op_ts", "MD_current_ts", "MD_pos", "MD_op_type"]


def filter_table(log: DataFrame, table: str, col: str = "table") -> DataFrame:
    """Rows of one source table, by exact, case-sensitive name."""
    return log.filter(F.col(col) == F.lit(table))


def table_images(log: DataFrame, spec: TableSpec, extra: Sequence[str] = ()) -> DataFrame:
    """The images, ``MD_*`` and ``extra`` columns of the spec's log rows."""
    return filter_table(log, spec.source_name).select(
        "before", "after", *extra,
        F.col("key").alias("MD_key"),
        F.col("op_ts").alias("MD_op_ts"),
        F.col("current_ts").alias("MD_current_ts"),
        F.col("pos").alias("MD_pos"),
        F.col("op_type").alias("MD_op_type"),
    )


def typed_changes(log: DataFrame, spec: TableSpec, extra: Sequence[str] = ()) -> DataFrame:
    """``ERROR``, the declared columns, ``MD_*`` and ``extra`` for the spec's log rows.

    One row per log row, repeats kept.  ``ERROR`` is set only when an image
    is not a JSON object; the record of a row with neither image is all NULL.
    """
    return merge_columns(table_images(log, spec, extra), "before", "after", spec.columns, keep=[*MD_COLUMNS, *extra])


def changes_with_before(log: DataFrame, spec: TableSpec, extra: Sequence[str] = ()) -> DataFrame:
    """Readable typed changes with ``before_row`` and ``before_has``, what their
    before image holds, repeats kept."""
    return merge_with_before(table_images(log, spec, extra), "before", "after", spec.columns, keep=[*MD_COLUMNS, *extra])


def expand_struct(df: DataFrame, col: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift struct fields to top-level columns next to the kept columns."""
    return df.select(*[F.col(col)[f].alias(f) for f in fields], *keep)


def conform_baseline(baseline: DataFrame, spec: TableSpec) -> DataFrame:
    """Bulk rows projected onto the declared columns, names matched ignoring
    case, values cast to the declared types (DOUBLE money to exact decimals
    through its shortest decimal text)."""
    by_lower = {c.lower(): c for c in baseline.columns}
    cols = []
    for name, dtype in spec.columns:
        src = by_lower.get(name.lower())
        value = F.col(f"`{src}`").cast(dtype) if src is not None else F.lit(None).cast(dtype)
        cols.append(value.alias(name))
    return baseline.select(*cols)


def union_baseline(changes: DataFrame, baseline: DataFrame, spec: TableSpec) -> DataFrame:
    """Bag union of error-free typed changes and stamped baseline rows."""
    good = changes.filter(F.col("ERROR").isNull()).drop("ERROR")
    stamped = H.stamp_baseline(conform_baseline(baseline, spec))
    return good.unionByName(stamped)


def key_missing(keys: Sequence[str]) -> Column:
    """True when any key column is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def version_tiebreak(pos: str = "MD_pos") -> list[Column]:
    """Order of versions with one timestamp: shorter position first, then the
    position text, so that unpadded numeric positions sort numerically."""
    return [F.length(F.col(pos)), F.col(pos)]


def history(merged: DataFrame, spec: TableSpec, mode: str = "exact",
            split_rows: int | None = H.DEFAULT_SPLIT_ROWS, null_keys: bool = False) -> DataFrame:
    """History of the merged layer; rows with a NULL key are left out, or with
    ``null_keys`` count as versions of one row."""
    placeable = merged if null_keys else merged.filter(~key_missing(spec.keys))
    return H.build_history(placeable, spec.keys, "MD_op_ts", version_tiebreak(),
                           F.col("MD_op_type"), mode=mode, split_rows=split_rows)


def history_rejects(changes: DataFrame, baseline: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes with a merge error or NULL key, plus baseline rows with a NULL
    key (with the stamped ``MD_`` values and ``ERROR`` NULL)."""
    bad_changes = changes.filter(F.col("ERROR").isNotNull() | key_missing(spec.keys))
    stamped = H.stamp_baseline(conform_baseline(baseline, spec))
    bad_base = stamped.filter(key_missing(spec.keys)).select(
        F.lit(None).cast("string").alias("ERROR"), *stamped.columns)
    return bad_changes.unionByName(bad_base)


def snapshot(merged: DataFrame, spec: TableSpec, at: Column | None = None) -> DataFrame:
    """Exact snapshot of the declared columns at ``at`` (None: every change)."""
    placeable = merged.filter(~key_missing(spec.keys))
    return H.latest_versions(placeable, spec.keys, "MD_op_ts", version_tiebreak(),
                             F.col("MD_op_type"), spec.column_names, at=at)
