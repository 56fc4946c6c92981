"""JSON access through Spark's VARIANT type.

``try_parse_json`` keeps decimals exact, tells an absent member from an
explicit ``null`` and rejects repeated member names, which ``from_json`` and
``get_json_object`` do not.  Each helper returns SQL text so that the same
expression can back both DataFrame code and SQL functions; ``col`` wraps it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_ident(name: str) -> str:
    """Back-quote a column or field name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def member_path(name: str) -> str:
    """Variant path of a top-level member, case-sensitive."""
    return "$[" + "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" + "]"


def parse(text_sql: str) -> str:
    """VARIANT of a JSON text; NULL for invalid JSON or repeated member names."""
    return f"try_parse_json({text_sql})"


def is_object_text(text_sql: str) -> str:
    """True when JSON text is an object (it starts with ``{``)."""
    return f"({text_sql} rlike '^\\\\s*\\\\{{')"


def member(variant_sql: str, name: str) -> str:
    """The member as VARIANT: SQL NULL when absent, variant null when null."""
    return f"variant_get({variant_sql}, {sql_string(member_path(name))})"


def member_present(variant_sql: str, name: str) -> str:
    """True when the member exists, even with a null value."""
    return f"({member(variant_sql, name)} IS NOT NULL)"


def member_text(variant_sql: str, name: str) -> str:
    """Member as text: strings unquoted, numbers and booleans as JSON text,
    objects and arrays as JSON text, null or absent as NULL."""
    return f"try_variant_get({variant_sql}, {sql_string(member_path(name))}, 'string')"


def member_object_json(variant_sql: str, name: str) -> str:
    """Member as JSON text when it is an object, else NULL."""
    as_json = f"to_json({member(variant_sql, name)})"
    return f"CASE WHEN {as_json} LIKE '{{%' THEN {as_json} END"


def member_kind(variant_sql: str, name: str) -> str:
    """``'absent'``, ``'null'``, ``'object'`` or ``'other'`` for one member."""
    m = member(variant_sql, name)
    return (
        f"CASE WHEN {m} IS NULL THEN 'absent' "
        f"WHEN is_variant_null({m}) THEN 'null' "
        f"WHEN to_json({m}) LIKE '{{%' THEN 'object' ELSE 'other' END"
    )


def col(sql: str) -> Column:
    """Column from SQL text built by these helpers."""
    return F.expr(sql)


def bind_once(df, exprs: dict[str, Column]):
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst substitutes a projected expression into every filter or
    projection that references it, so one JSON parse read by ten conditions
    is parsed ten times.  A one-row generator is opaque to that rewrite: its
    output is an attribute, computed once, that later expressions read.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in exprs.items()]))))
