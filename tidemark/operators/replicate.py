"""Replication of metadata-envelope events into typed per-table rows.

Every decoded message gets a ``status``:

* ``rejected`` - not JSON or not an object, ``metadata`` missing or not an
  object, ``OperationName`` missing, unknown destination, ``data`` NULL or
  not an object, or a value that does not convert to its column type;
* ``dropped`` - transaction boundaries (``BEGIN``/``COMMIT``) and events
  without a table name, silently;
* ``written`` - everything else, whatever the operation: the change tables
  are append-only, so updates and deletes land as new rows.

The destination is the source table name with a leading ``<schema>.``
removed (prefix only, once, case-sensitive), matched exactly against the
declared tables.  Data members match columns ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import convert as CV
from tidemark.functions import envelopes as E
from tidemark.functions import jsonval as J
from tidemark.spec import TableSpec


def resolve_destination(table: Column, strip_prefix: str | None = None,
                        namespace: str | None = None) -> Column:
    """Source table name to destination: leading ``<strip_prefix>.`` removed
    once (prefix only), then qualified with ``namespace`` when given."""
    name = table
    if strip_prefix:
        prefix = strip_prefix + "."
        name = F.when(table.startswith(prefix), F.substring(table, len(prefix) + 1, 1 << 30)).otherwise(table)
    if namespace:
        name = F.concat(F.lit(namespace + "."), name)
    return name


def drop_control_events(df: DataFrame, table: str = "table", operation: str = "operation") -> DataFrame:
    """Drop events without a table name and transaction boundaries."""
    return df.filter(F.col(table).isNotNull() & ~F.col(operation).isin(*E.CONTROL_OPERATIONS))


def data_text(spec: TableSpec) -> dict[str, Column]:
    """Text of each declared column from the bound data map, ignoring case."""
    return {n: CV.lookup_ignoring_case(F.col("_tm_lkeys"), F.col("_tm_vals"), n) for n, _ in spec.columns}


def _conversion_error(spec: TableSpec) -> Column:
    texts = data_text(spec)
    return CV.first_error([CV.field_error(texts[n], CV.Field(n, t)) for n, t in spec.columns])


def classify_events(decoded: DataFrame, specs: dict[str, TableSpec],
                    strip_prefix: str | None = None) -> DataFrame:
    """Add ``destination``, ``status`` and ``error`` to decoded envelopes."""
    dest = resolve_destination(F.col("table"), strip_prefix)
    with_map = J.bind_once(decoded, {
        "_tm_dest": dest,
        "_tm_dkind": J.col(J.member_kind("_tm_v", "data")),
        "_tm_dmap": CV.object_as_text_map("variant_get(_tm_v, '$.data')"),
    })
    with_map = J.bind_once(with_map, CV.folded_members(F.col("_tm_dmap")))
    conv = None
    for name, s in specs.items():
        cond = F.col("_tm_dest") == F.lit(name)
        conv = F.when(cond, _conversion_error(s)) if conv is None else conv.when(cond, _conversion_error(s))
    conv = conv if conv is not None else F.lit(None).cast("string")
    with_map = J.bind_once(with_map, {"_tm_conv": conv})
    conv = F.col("_tm_conv")
    dropped = F.col("table").isNull() | F.col("operation").isin(*E.CONTROL_OPERATIONS)
    known = F.col("_tm_dest").isin(*specs.keys()) if specs else F.lit(False)
    error = (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(dropped, F.lit(None).cast("string"))
        .when(~known, F.concat(F.lit("unknown destination table "), F.col("_tm_dest")))
        .when(F.col("_tm_dkind") != "object", F.lit("data is NULL or not an object"))
        .otherwise(conv)
    )
    status = (F.when(F.col("decode_error").isNotNull(), F.lit("rejected"))
              .when(dropped, F.lit("dropped"))
              .when(error.isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("written")))
    destination = F.when(F.col("decode_error").isNull() & ~dropped, F.col("_tm_dest"))
    return with_map.select("*", status.alias("status"), destination.alias("destination"),
                           error.alias("error"))


def json_to_columns(df: DataFrame, col: str, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Turn a JSON object text column into the declared columns of a table.

    Members match column names ignoring case; values convert to the declared
    types (quoted numbers too); undeclared members are ignored, missing ones
    NULL.  ``error`` names the first value that does not convert, or says the
    text is not an object.
    """
    bound = J.bind_once(df, {"_tm_dmap": CV.object_as_text_map(f"try_parse_json({J.quote_ident(col)})")})
    bound = J.bind_once(bound, CV.folded_members(F.col("_tm_dmap")))
    texts = data_text(spec)
    error = F.when(F.col("_tm_dmap").isNull(), F.lit("not a JSON object")).otherwise(_conversion_error(spec))
    return bound.select(*keep, *[CV.typed_value(texts[n], CV.Field(n, t)).alias(n) for n, t in spec.columns],
                        error.alias("error"))


def rows_for(classified: DataFrame, spec: TableSpec, metadata_field: str | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """Written rows of one destination in its declared columns; with
    ``metadata_field`` the event's metadata record rides along under that name
    (replacing a same-named column), and so do the columns in ``keep``."""
    rows = classified.filter((F.col("status") == "written") & (F.col("destination") == spec.name))
    texts = data_text(spec)
    cols = [CV.typed_value(texts[n], CV.Field(n, t)).alias(n) for n, t in spec.columns
            if metadata_field is None or n != metadata_field]
    if metadata_field:
        cols.append(F.col("metadata").alias(metadata_field))
    return rows.select(*cols, *keep)


def changes_with_given_up_keys(classified: DataFrame, spec: TableSpec, metadata_field: str) -> DataFrame:
    """Written events of a table with one key column, and a ``deleted`` row for every key
    that an update gave up.

    An update whose before image has another key than its data moves the row.  The old
    key ends at the event's own place in the order of versions.
    """
    key, = spec.keys
    rows = rows_for(classified, spec, metadata_field, keep=["before"]).filter(
        F.col(key).isNotNull() & F.col(metadata_field)["TimeStamp"].isNotNull())
    old = J.member_text("try_parse_json(before)", key.upper())
    rows = J.bind_once(rows, {"_tm_old": F.expr(f"try_cast({old} AS {dict(spec.columns)[key]})")})
    operation = F.col(metadata_field)["OperationName"]
    own = F.struct(metadata_field, *spec.column_names, F.coalesce(operation == "DELETE", F.lit(False)).alias("deleted"))
    ended = F.struct(metadata_field, *[(F.col("_tm_old") if n == key else F.lit(None).cast(t)).alias(n) for n, t in spec.columns],
                     F.lit(True).alias("deleted"))
    moved = (operation == "UPDATE") & (F.col("_tm_old") != F.col(key))
    return rows.select(F.inline(F.array_compact(F.array(own, F.when(moved, ended)))))


def flatten_envelope(df: DataFrame, metadata_names: Sequence[str], data_names: Sequence[str],
                     prefix: str = "message_") -> DataFrame:
    """One level of each envelope object as prefixed text columns.

    Keeps rows whose message is a JSON object; ``<prefix>metadata_<K>`` and
    ``<prefix>data_<K>`` for the listed member names (case-sensitive), then
    ``<prefix>before`` and ``<prefix>userdata``.
    """
    objects = df.filter(F.col("_tm_v").isNotNull() & J.col(J.is_object_text("message_text")))
    return objects.select(
        "id",
        *E.flatten_members("_tm_v", f"{prefix}metadata_", metadata_names, parent="metadata"),
        *E.flatten_members("_tm_v", f"{prefix}data_", data_names, parent="data"),
        *E.flatten_members("_tm_v", prefix, ["before", "userdata"]),
    )
