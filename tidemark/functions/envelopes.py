"""Change-event envelopes: decoding and encoding.

Two envelope shapes travel on the streams:

* the **image envelope** ``{table, op_type, op_ts, current_ts, pos, before?,
  after?}`` with the row images as nested objects, keyed by the row key;
* the **metadata envelope** ``{metadata{TableName, OperationName, TimeStamp,
  ...}, data, before, userdata}`` as sent by a replication agent.

Decoders add typed columns plus an ``error`` column that is NULL for accepted
rows, so one pass yields both the good rows and the rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonval as J
from tidemark.functions.timeutil import format_utc, parse_utc

LOG_COLUMNS = ["key", "op_ts", "current_ts", "pos", "before", "table", "op_type", "after"]
LOG_DDL = ("key STRING, op_ts TIMESTAMP, current_ts TIMESTAMP, pos STRING, before STRING, "
           "`table` STRING, op_type STRING, after STRING")

OP_TS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CURRENT_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

IMAGE_REQUIRED = ["table", "op_type", "op_ts", "current_ts", "pos"]

# Metadata members of a replication event, in the declared record order.
METADATA_FIELDS = ["TableName", "TxnID", "OperationName", "TimeStamp", "PK_UPDATE",
                   "dataPresenceBitMap", "beforePresenceBitMap", "typeUUID", "idstring"]
METADATA_DDL = ("STRUCT<TableName: STRING, TxnID: STRING, OperationName: STRING, "
                "TimeStamp: TIMESTAMP, PK_UPDATE: BOOLEAN, dataPresenceBitMap: STRING, "
                "beforePresenceBitMap: STRING, typeUUID: STRING, idstring: STRING>")
METADATA_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
CONTROL_OPERATIONS = ["BEGIN", "COMMIT"]


def decode_image_envelope(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add the eight change-log columns (prefixed ``_tm_``) and ``_tm_error``.

    A message is accepted when ``value`` is a JSON object without repeated
    member names whose ``table``, ``op_type``, ``op_ts``, ``current_ts`` and
    ``pos`` are present and non-null, whose timestamps parse, and whose
    ``before`` and ``after`` are each an object, null or absent.  Images stay
    JSON text; other members are dropped.  The value is parsed once per row.
    """
    v = "_tm_v"
    parsed = J.bind_once(df, {v: J.col(J.parse(J.quote_ident(value)))})
    fields = {f"_tm_t_{m}": J.col(J.member_text(v, m)) for m in IMAGE_REQUIRED}
    for m in ("before", "after"):
        fields[f"_tm_m_{m}"] = J.col(J.member(v, m))
    with_members = J.bind_once(parsed, fields)
    images = {}
    for m in ("before", "after"):
        images[f"_tm_j_{m}"] = F.to_json(F.col(f"_tm_m_{m}"))
    members = J.bind_once(with_members, images)
    for m in ("before", "after"):
        member = F.col(f"_tm_m_{m}")
        members = members.withColumn(
            f"_tm_k_{m}",
            F.when(member.isNull(), F.lit("absent"))
            .when(F.expr(f"is_variant_null(_tm_m_{m})"), F.lit("null"))
            .when(F.col(f"_tm_j_{m}").startswith("{"), F.lit("object"))
            .otherwise(F.lit("other")))
    text = {m: F.col(f"_tm_t_{m}") for m in IMAGE_REQUIRED}
    op_ts = parse_utc(text["op_ts"], OP_TS_PATTERN)
    current_ts = parse_utc(text["current_ts"], CURRENT_TS_PATTERN)
    raw = F.col(value)
    missing = [F.when(text[m].isNull(), F.lit(m)) for m in IMAGE_REQUIRED]
    error = (
        F.when(raw.isNull(), F.lit("value is NULL"))
        .when(F.col(v).isNull(), F.lit("not valid JSON, or repeated member names"))
        .when(~J.col(J.is_object_text(J.quote_ident(value))), F.lit("not a JSON object"))
        .when(F.concat_ws(",", *missing) != "",
              F.concat(F.lit("missing or null member: "), F.concat_ws(",", *missing)))
        .when(op_ts.isNull(), F.lit("op_ts does not parse as " + OP_TS_PATTERN))
        .when(current_ts.isNull(), F.lit("current_ts does not parse as " + CURRENT_TS_PATTERN))
        .when(F.col("_tm_k_before") == "other", F.lit("before is not an object or null"))
        .when(F.col("_tm_k_after") == "other", F.lit("after is not an object or null"))
    )

    def image(m: str) -> Column:
        return F.when(F.col(f"_tm_k_{m}") == "object", F.col(f"_tm_j_{m}"))

    helper = [v, *fields, *images, "_tm_k_before", "_tm_k_after"]
    return members.select(
        "*",
        F.col(key).alias("_tm_key"),
        op_ts.alias("_tm_op_ts"),
        current_ts.alias("_tm_current_ts"),
        text["pos"].alias("_tm_pos"),
        image("before").alias("_tm_before"),
        text["table"].alias("_tm_table"),
        text["op_type"].alias("_tm_op_type"),
        image("after").alias("_tm_after"),
        error.alias("_tm_error"),
    ).drop(*helper)


def change_log_rows(decoded: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Accepted rows of :func:`decode_image_envelope` as change-log columns."""
    cols = [F.col("_tm_" + c).alias(c) for c in LOG_COLUMNS] + [F.col(c) for c in extra]
    return decoded.filter(F.col("_tm_error").isNull()).select(*cols)


def change_log_rejects(decoded: DataFrame, key: str = "key", value: str = "value",
                       extra: Sequence[str] = ()) -> DataFrame:
    """Refused rows of :func:`decode_image_envelope`: raw key, value and error."""
    return decoded.filter(F.col("_tm_error").isNotNull()).select(
        F.col(key).alias("key"), F.col(value).alias("value"),
        F.col("_tm_error").alias("error"), *extra)


def image_json(columns: Sequence[str] | dict[str, Column]) -> Column:
    """A row image as a JSON object column (VARIANT), nulls written."""
    if isinstance(columns, dict):
        fields = [c.alias(n) for n, c in columns.items()]
    else:
        fields = [F.col(c) for c in columns]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.parse_json(text)


def encode_image_envelope(table: Column, op_type: Column, op_ts: Column, pos: Column,
                          before: Column, after: Column,
                          current_ts: Column | None = None) -> Column:
    """JSON text of one image envelope.  ``before``/``after`` are VARIANT
    objects (see :func:`image_json`) or NULL, in which case the member is left
    out.  Timestamps are written as UTC text."""
    current_ts = op_ts if current_ts is None else current_ts
    envelope = F.struct(
        table.alias("table"),
        op_type.alias("op_type"),
        format_utc(op_ts, OP_TS_PATTERN).alias("op_ts"),
        format_utc(current_ts, CURRENT_TS_PATTERN).alias("current_ts"),
        pos.alias("pos"),
        before.alias("before"),
        after.alias("after"),
    )
    return F.to_json(envelope)


def encode_metadata_envelope(table: Column, operation: Column, ts: Column,
                             data: Column, before: Column,
                             userdata: Column | None = None) -> Column:
    """JSON text of one metadata envelope; null members are written."""
    userdata = F.lit(None).cast("variant") if userdata is None else userdata
    envelope = F.struct(
        F.struct(
            table.alias("TableName"),
            operation.alias("OperationName"),
            F.concat(format_utc(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")).alias("TimeStamp"),
        ).alias("metadata"),
        data.alias("data"),
        before.alias("before"),
        userdata.alias("userdata"),
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def message_text(message: Column) -> Column:
    """Binary message as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(message.cast("string"))


def metadata_record(variant_col: str) -> Column:
    """The metadata object of a metadata envelope as a typed record.

    Text members stay text, ``PK_UPDATE`` converts to boolean, ``TimeStamp``
    parses from ``yyyy-MM-ddTHH:mm:ss.SSS`` with an optional zone (UTC when
    none); missing members and unparsable values give NULL fields.
    """
    md = f"variant_get({variant_col}, '$.metadata')"
    fields = []
    for name in METADATA_FIELDS:
        text = J.col(J.member_text(md, name))
        if name == "TimeStamp":
            value = parse_utc(text, METADATA_TS_PATTERN, zone="optional")
        elif name == "PK_UPDATE":
            value = F.expr(f"try_cast({J.member_text(md, name)} AS BOOLEAN)")
        else:
            value = text
        fields.append(value.alias(name))
    return F.struct(*fields)


def decode_metadata_envelope(df: DataFrame, message: str = "message") -> DataFrame:
    """Add decoded columns of a metadata envelope to a transport frame.

    Adds ``message_text`` (valid UTF-8), ``table`` (``metadata.TableName``),
    ``operation``, ``data``/``before``/``userdata`` as JSON text (NULL when null
    or absent), the typed ``metadata`` record, the parsed ``_tm_v`` VARIANT and
    ``decode_error``, NULL when the message is a JSON object whose object
    ``metadata`` has a non-null ``OperationName``.
    """
    v = "_tm_v"
    with_text = J.bind_once(df, {"message_text": message_text(F.col(message))})
    parsed = J.bind_once(with_text, {v: J.col(J.parse("message_text"))})
    md = f"variant_get({v}, '$.metadata')"
    md_kind = J.col(J.member_kind(v, "metadata"))
    operation = J.col(J.member_text(md, "OperationName"))
    error = (
        F.when(F.col(v).isNull(), F.lit("not valid JSON, or repeated member names"))
        .when(~J.col(J.is_object_text("message_text")), F.lit("not a JSON object"))
        .when(md_kind != "object", F.lit("metadata missing or not an object"))
        .when(operation.isNull(), F.lit("metadata.OperationName missing"))
    )

    def as_json(name: str) -> Column:
        m = J.member(v, name)
        return F.expr(f"CASE WHEN NOT is_variant_null({m}) THEN to_json({m}) END")

    return parsed.select(
        "*",
        J.col(J.member_text(md, "TableName")).alias("table"),
        operation.alias("operation"),
        as_json("data").alias("data"),
        metadata_record(v).alias("metadata"),
        as_json("before").alias("before"),
        as_json("userdata").alias("userdata"),
        error.alias("decode_error"),
    )


def flatten_members(variant_col: str, prefix: str, member_names: Sequence[str],
                    parent: str | None = None) -> list[Column]:
    """One text column ``<prefix><name>`` per listed member of an object.

    Strings come unquoted, numbers and booleans as JSON text, objects and
    arrays as JSON text, null or absent as NULL.
    """
    base = variant_col if parent is None else f"variant_get({variant_col}, {J.sql_string(J.member_path(parent))})"
    return [J.col(J.member_text(base, n)).alias(prefix + n) for n in member_names]
