"""Overlay of an after image on a before image, typed by a declared schema.

For every declared column the after image wins when it has the member, even
with a null value (an explicit null clears the column); otherwise the before
image's value is kept; a column in neither image is NULL.  Members match
case-sensitively and undeclared members are ignored.  Values convert from
their JSON text to the declared type, so quoted numbers convert and decimals
never pass through a binary float; a value that does not convert is NULL.

If an image is present but is not a JSON object the result carries only an
``ERROR`` text.  With neither image every column is NULL.

Each image is parsed once, in a projection of its own, and the columns are
read from the parsed values; the SQL function form binds the parsed values
once through a lambda so that the body does not repeat the parse per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonval as J

_ERROR_SQL = (
    "CASE WHEN {b} AND {a} THEN 'before and after images are not JSON objects' "
    "WHEN {b} THEN 'before image is not a JSON object' "
    "WHEN {a} THEN 'after image is not a JSON object' END"
)


def _bad_sql(text_sql: str, variant_sql: str) -> str:
    return f"({text_sql} IS NOT NULL AND ({variant_sql} IS NULL OR NOT {J.is_object_text(text_sql)}))"


def _value_sql(bv: str, av: str, name: str, dtype: str) -> str:
    value = (f"CASE WHEN {J.member_present(av, name)} THEN {J.member_text(av, name)} "
             f"ELSE {J.member_text(bv, name)} END")
    return f"try_cast({value} AS {dtype})"


def record_type(columns: Sequence[tuple[str, str]]) -> str:
    """SQL type of the merge record: ``ERROR`` then the declared columns."""
    fields = ", ".join(f"{J.quote_ident(n)}: {t}" for n, t in columns)
    return f"STRUCT<ERROR: STRING, {fields}>"


def _parsed(df: DataFrame, before: str, after: str, keep: Sequence[str]) -> DataFrame:
    """Both images as VARIANT, parsed once, and whether each is unreadable."""
    kept = [F.col(J.quote_ident(c)) for c in keep]
    return J.bind_once(df.select(
        *kept,
        F.col(J.quote_ident(before)).alias("_tm_bt"),
        F.col(J.quote_ident(after)).alias("_tm_at"),
    ), {"_tm_bv": F.expr(J.parse("_tm_bt")), "_tm_av": F.expr(J.parse("_tm_at"))}).select(
        *kept, "_tm_bv", "_tm_av",
        F.expr(_bad_sql("_tm_bt", "_tm_bv")).alias("_tm_bbad"),
        F.expr(_bad_sql("_tm_at", "_tm_av")).alias("_tm_abad"),
    )


def merge_columns(df: DataFrame, before: str, after: str,
                  columns: Sequence[tuple[str, str]], keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``ERROR`` and one typed column per declared column.

    ``keep`` lists the input columns carried through (default: all).
    """
    keep = list(df.columns) if keep is None else list(keep)
    parsed = _parsed(df, before, after, keep)
    bad = "(_tm_bbad OR _tm_abad)"
    values = [
        F.expr(f"CASE WHEN {bad} THEN NULL ELSE {_value_sql('_tm_bv', '_tm_av', n, t)} END").alias(n)
        for n, t in columns
    ]
    return parsed.select(
        F.expr(_ERROR_SQL.format(b="_tm_bbad", a="_tm_abad")).alias("ERROR"),
        *values,
        *[F.col(J.quote_ident(c)) for c in keep],
    )


def merge_with_before(df: DataFrame, before: str, after: str,
                      columns: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """The merge next to what it started from, for readable images.

    Returns the merged columns, ``before_row`` (a record of the same columns, from the
    before image alone), ``before_has`` (whether the before image has each
    column's member, in order) and the kept columns.
    """
    parsed = _parsed(df, before, after, keep).filter("NOT (_tm_bbad OR _tm_abad)")
    old = [F.expr(f"try_cast({J.member_text('_tm_bv', n)} AS {t})").alias(n) for n, t in columns]
    held = [F.coalesce(F.expr(J.member_present("_tm_bv", n)), F.lit(False)) for n, _ in columns]
    return parsed.select(*[F.expr(_value_sql("_tm_bv", "_tm_av", n, t)).alias(n) for n, t in columns],
                         F.struct(*old).alias("before_row"), F.array(*held).alias("before_has"),
                         *[F.col(J.quote_ident(c)) for c in keep])


def merge_images_sql(before_sql: str, after_sql: str, columns: Sequence[tuple[str, str]]) -> str:
    """SQL expression of the merge record (a struct) for JSON text inputs."""
    fields = ", ".join(
        f"{J.sql_string(n)}, CASE WHEN x.bbad OR x.abad THEN NULL ELSE {_value_sql('x.bv', 'x.av', n, t)} END"
        for n, t in columns)
    body = (f"named_struct('ERROR', {_ERROR_SQL.format(b='x.bbad', a='x.abad')}, {fields})")
    bound = (f"named_struct('bv', {J.parse(before_sql)}, 'av', {J.parse(after_sql)}, "
             f"'bt', {before_sql}, 'at', {after_sql})")
    flags = (f"named_struct('bv', y.bv, 'av', y.av, "
             f"'bbad', {_bad_sql('y.bt', 'y.bv')}, 'abad', {_bad_sql('y.at', 'y.av')})")
    return (
        f"CASE WHEN {before_sql} IS NULL AND {after_sql} IS NULL "
        f"THEN CAST(NULL AS {record_type(columns)}) ELSE "
        f"transform(transform(array({bound}), y -> {flags}), x -> {body})[0] END"
    )


def register_merge_function(spark: SparkSession, name: str,
                            columns: Sequence[tuple[str, str]]) -> str:
    """Register ``name(before STRING, after STRING)`` returning the merge record
    as a temporary SQL function; registering again replaces it."""
    body = merge_images_sql("before", "after", columns)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(before STRING, after STRING) "
        f"RETURNS {record_type(columns)} RETURN {body}"
    )
    return name
