"""Typing text values against a declared schema, with reasons for refusals.

A declared column is ``Field(name, type, required, max_length)``.  Text
converts with ``try_cast`` (ANSI-safe); a non-NULL value that does not
convert, a NULL required value or text longer than its limit makes the row
a reject with a reason.  Empty text counts as NULL where the format says so.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonval as J


@dataclass(frozen=True)
class Field:
    """One declared column: Spark SQL type, NOT NULL flag and text limit."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


_CHAR = re.compile(r"^\s*(var)?char\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)


def field_from_sql(name: str, sql_type: str, required: bool = False) -> Field:
    """Field from a relational type: ``CHAR(n)``/``VARCHAR(n)`` become STRING
    with a length limit, ``TIMESTAMP``, ``DECIMAL(p,s)`` and others pass."""
    m = _CHAR.match(sql_type)
    if m:
        return Field(name, "string", required, int(m.group(2)))
    return Field(name, sql_type, required)


def typed_value(text: Column, field: Field) -> Column:
    """The text converted to the field's type (NULL when it does not convert)."""
    if field.type.lower() == "string":
        return text
    return text.try_cast(field.type)


def field_error(text: Column, field: Field) -> Column:
    """Reason text when the value breaks the field's rules, else NULL."""
    value = typed_value(text, field)
    checks = []
    if field.required:
        checks.append((text.isNull(), f"{field.name} is required"))
    checks.append((text.isNotNull() & value.isNull(), f"{field.name} does not convert to {field.type}"))
    if field.max_length is not None:
        checks.append((F.length(text) > field.max_length,
                       f"{field.name} is longer than {field.max_length}"))
    out = None
    for cond, msg in checks:
        out = F.when(cond, F.lit(msg)) if out is None else out.when(cond, F.lit(msg))
    return out


def first_error(errors: Sequence[Column]) -> Column:
    """The first non-NULL reason of several."""
    return F.coalesce(*errors) if errors else F.lit(None).cast("string")


def conform_to_schema(df: DataFrame, text_columns: dict[str, Column], fields: Sequence[Field],
                      keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns for ``fields`` from their text plus ``error`` (NULL when
    the row conforms).  ``text_columns`` maps field names to text columns."""
    bound = J.bind_once(df, {f"_tm_txt_{f.name}": text_columns[f.name] for f in fields})
    texts = {f.name: F.col(f"_tm_txt_{f.name}") for f in fields}
    errors = [field_error(texts[f.name], f) for f in fields]
    return bound.select(
        *keep,
        *[typed_value(texts[f.name], f).alias(f.name) for f in fields],
        first_error(errors).alias("error"),
    )


def object_as_text_map(variant_sql: str) -> Column:
    """A JSON object's members as ``map<string,string>`` of their text
    (strings unquoted, other values as JSON text, nulls NULL); NULL when the
    value is not an object."""
    return F.expr(f"try_variant_get({variant_sql}, '$', 'map<string,string>')")


def folded_members(text_map: Column) -> dict[str, Column]:
    """Member names lower-cased and member values, as two aligned arrays, for
    :func:`lookup_ignoring_case`.  Bind them once per row."""
    return {"_tm_lkeys": F.transform(F.map_keys(text_map), lambda k: F.lower(k)),
            "_tm_vals": F.map_values(text_map)}


def lookup_ignoring_case(lkeys: Column, vals: Column, name: str) -> Column:
    """Value of the member whose name equals ``name`` ignoring case (the
    first such member), from the arrays of :func:`folded_members`."""
    pos = F.array_position(lkeys, F.lit(name.lower()))
    return F.when(pos > 0, F.element_at(vals, pos.cast("int")))
