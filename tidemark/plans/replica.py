"""Flow C over the replica message stream (metadata envelopes).

Inputs in ``tables_dir``: ``replica_messages`` (message BINARY, id,
publish_ts, attributes) and ``table_registry``.  Source tables live in the
``retail`` schema; destinations are the registry's table names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.functions import jsonval as J
from tidemark.functions.timeutil import seconds_between, utc_date, utc_instant
from tidemark.operators.components import connected_components
from tidemark.operators import history as H
from tidemark.operators.capture import record_json
from tidemark.operators import replicate as RP
from tidemark.operators import shaping as SH
from tidemark.session import new_work_dir, read_table, spread
from tidemark.sinks.tables import create_database, create_stream_table
from tidemark.spec import TableSpec, specs_from_registry
from tidemark.streaming import jobs
from tidemark.streaming import materialize as M
from tidemark.streaming import replay as RY
from tidemark.streaming import replicate as RS

SOURCE_SCHEMA = "retail"
NAMESPACE = "replica"
ADDRESS = "customer_address"
ADDRESS_SOURCE = "retail.customer_address"
METADATA_FIELD = "md"
SNAPSHOT_AT = "2024-03-01 00:00:00"
# When the first two full copies of the source table were taken.
SEED_AT = "2024-01-31 23:00:00"
DIFF_NEW_AT = "2024-02-29 23:00:00"


def _specs(spark: SparkSession, tables_dir: str) -> dict[str, TableSpec]:
    return specs_from_registry(read_table(spark, tables_dir, "table_registry"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "replica_messages"))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.decode_metadata_envelope(_messages(spark, tables_dir))


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport rows with the binary message as valid UTF-8 text."""
    m = _messages(spark, tables_dir)
    return m.select(E.message_text(F.col("message")).alias("message_text"), "id", "publish_ts", "attributes")


def decode_replica_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable metadata envelope, control events included."""
    d = decoded_messages(spark, tables_dir).filter(F.col("decode_error").isNull())
    return d.select("id", "publish_ts", "table", "operation", "data", "metadata", "before", "userdata")


def flatten_replica_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON level of each envelope as prefixed text columns."""
    address = _specs(spark, tables_dir)[ADDRESS]
    data_names = [c.upper() for c in address.column_names]
    return RP.flatten_envelope(decoded_messages(spark, tables_dir), E.METADATA_FIELDS, data_names)


def resolve_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source table name on the stream and its destination name."""
    names = decode_replica_envelopes(spark, tables_dir).filter(F.col("table").isNotNull())
    names = names.select(F.col("table").alias("source_name")).distinct()
    return names.select("source_name",
                        RP.resolve_destination(F.col("source_name"), SOURCE_SCHEMA, NAMESPACE).alias("destination"))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.classify_events(decoded_messages(spark, tables_dir), _specs(spark, tables_dir), SOURCE_SCHEMA)


def replicate_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages refused by replication, with reason and raw text."""
    c = classified(spark, tables_dir).filter(F.col("status") == "rejected")
    return c.select("id", F.col("message_text").alias("row"), "destination", "error")


def replica_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (status, destination): written, dropped or rejected."""
    c = classified(spark, tables_dir)
    return c.groupBy("status", "destination").agg(F.count(F.lit(1)).alias("messages"))


def replicate_with_metadata_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicated address rows carrying the event metadata record as ``md``."""
    s = _specs(spark, tables_dir)[ADDRESS]
    return RP.rows_for(classified(spark, tables_dir), s, metadata_field=METADATA_FIELD)


def replicate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the messages into one append-only table per destination.

    Destination tables are created first (as a deployment would); the stream
    only appends.  Rejects go to their own table.  Returns the address table.
    """
    return spark.table(_replicated(spark, tables_dir, new_work_dir(spark, "replicate_tables"))[0][ADDRESS])


def _replicated(spark: SparkSession, tables_dir: str, work: str) -> tuple[dict[str, str], str]:
    """Run the replication below ``work``; its tables by destination, and its rejects."""
    specs = _specs(spark, tables_dir)
    db = create_database(spark, work + "/warehouse")
    tables = {name: f"{db}.{name}" for name in specs}
    for name, s in specs.items():
        create_stream_table(spark, tables[name], s.ddl(), f"{work}/{name}")
    rejects = f"{db}.replicate_rejects"
    create_stream_table(spark, rejects, RS.REJECTS_DDL, work + "/rejects")
    stream = jobs.read_table_stream(spark, tables_dir, "replica_messages", _messages(spark, tables_dir).schema)
    q = RS.replicate_stream(stream, tables, specs, rejects, work + "/checkpoint", SOURCE_SCHEMA,
                            available_now=True)
    jobs.await_all([q])
    return tables, rejects


AUDIT_TRAIL = TableSpec("audit_trail", "retail.audit_trail", ("id",), (("id", "BIGINT"), ("note", "STRING")))


def replay_rejects(spark: SparkSession, tables_dir: str, added: TableSpec = AUDIT_TRAIL) -> DataFrame:
    """Replicate, register a table that was missing, and replay the stored rejects.

    One row per reject with its ``message_id``, whether it was ``recovered``, and its
    values in the new table."""
    work = new_work_dir(spark, "replay_rejects")
    tables, rejects = _replicated(spark, tables_dir, work)
    db = rejects.split(".")[0]
    tables[added.name], recovered = f"{db}.{added.name}", f"{db}.recovered_messages"
    create_stream_table(spark, tables[added.name], added.ddl(), f"{work}/{added.name}")
    create_stream_table(spark, recovered, RY.RECOVERED_DDL, work + "/recovered")
    specs = _specs(spark, tables_dir) | {added.name: added}
    found = RY.replay_rejects(spark, rejects, recovered, tables, specs, work + "/replays", SOURCE_SCHEMA)
    values = RP.rows_for(found, added, keep=["message_id"]).withColumn("recovered", F.lit(True))
    rest = found.filter((F.col("status") != "written") | (F.col("destination") != added.name)).select(
        "message_id", F.lit(False).alias("recovered"))
    return values.unionByName(rest, allowMissingColumns=True).select("message_id", "recovered", *added.column_names)


def shape_address_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-table streaming replica of the address table.

    Keeps events of exactly ``retail.customer_address``; their data members
    (matched ignoring case) are typed into the declared columns, and the
    metadata, before image and user data are nested next to them.  Rows
    whose data is NULL or does not convert, and unreadable messages, go to an
    error table.  All operations append.
    """
    s = _specs(spark, tables_dir)[ADDRESS]
    work = new_work_dir(spark, "shape_address_stream")
    db = create_database(spark, work + "/warehouse")
    table, errors = f"{db}.{ADDRESS}", f"{db}.{ADDRESS}_errors"
    create_stream_table(spark, table, s.ddl() + ", metadata_before STRING, metadata_userdata STRING, metadata "
                 + E.METADATA_DDL, work + "/table")
    create_stream_table(spark, errors, RS.REJECTS_DDL, work + "/errors")
    stream = jobs.read_table_stream(spark, tables_dir, "replica_messages", _messages(spark, tables_dir).schema)
    q = RS.shape_table_stream(stream, s, table, errors, work + "/checkpoint", available_now=True)
    jobs.await_all([q])
    return spark.table(table)


def shape_rows(messages: DataFrame, s: TableSpec) -> DataFrame:
    """Typed address rows, or an error, for the address events of a batch."""
    return RS.shape_rows(messages, s)


def address_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicated address rows that have a key and an event time, with ``md``."""
    rows = replicate_with_metadata_field(spark, tables_dir)
    return rows.filter(F.col("ca_address_sk").isNotNull() & F.col("md.TimeStamp").isNotNull())


def replicated_history(spark: SparkSession, tables_dir: str, destination: str) -> DataFrame:
    """Versions of one replicated destination table with exact validity
    intervals: its written rows with a key and an event time, ordered by
    event time and then the event's id string; deletes flag the version."""
    s = _specs(spark, tables_dir)[destination]
    rows = RP.rows_for(classified(spark, tables_dir), s, metadata_field=METADATA_FIELD)
    keep = F.col("md.TimeStamp").isNotNull()
    for k in s.keys:
        keep = keep & F.col(k).isNotNull()
    ev = rows.filter(keep).withColumn("op_time", F.col("md.TimeStamp")) \
        .withColumn("operation", F.col("md.OperationName"))
    hist = H.build_history(ev, list(s.keys), "op_time", event_tiebreak(), F.col("operation"),
                           delete_ops=("DELETE",))
    return hist.select(*s.column_names, "op_time", "operation", "validity_start", "validity_end", "deleted")


def warehouse_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of the replicated warehouse table."""
    return replicated_history(spark, tables_dir, "warehouse")


def event_tiebreak():
    """Order of events with one time: by their id string, as a number if it is one."""
    return [F.length(F.col("md.idstring")), F.col("md.idstring")]


def replica_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of replicated addresses with exact validity intervals."""
    return replicated_history(spark, tables_dir, ADDRESS)


def replica_address_snapshot_as_of(spark: SparkSession, tables_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """Replicated address table at an instant."""
    s = _specs(spark, tables_dir)[ADDRESS]
    ev = address_events(spark, tables_dir).withColumn("op_time", F.col("md.TimeStamp"))
    return H.latest_versions(ev, ["ca_address_sk"], "op_time", event_tiebreak(),
                             F.col("md.OperationName"), s.column_names, at=utc_instant(at),
                             delete_ops=("DELETE",))


def _maintain_addresses(spark: SparkSession, tables_dir: str, name: str, start: DataFrame, start_at: Column,
                        changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store ``start`` as the current addresses as of ``start_at``, and apply to it what
    ``changes`` makes of each batch of classified messages: rows with ``md`` and ``deleted``."""
    specs = _specs(spark, tables_dir)
    s = specs[ADDRESS]
    keys, cols = list(s.keys), s.column_names
    work = new_work_dir(spark, name)
    state = work + "/state"
    schema = M.write_state(M.initial_state(start.select(cols), keys, cols, [start_at, F.lit(0), F.lit("")]), state)
    stream = jobs.read_table_stream(spark, tables_dir, "replica_messages", _messages(spark, tables_dir).schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = changes(RP.classify_events(E.decode_metadata_envelope(spread(batch)), specs, SOURCE_SCHEMA))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            M.apply_changes(spark, rows, state, schema, keys, cols, [F.col("md.TimeStamp"), *event_tiebreak()], F.col("deleted"))
        finally:
            rows.unpersist()

    jobs.await_all([jobs.run_micro_batches(stream, sink, work + "/checkpoint", available_now=True)])
    return M.current_rows(spark, state, schema, cols)


def materialize_replica_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply address events from the stream to a stored current-state table."""
    s = _specs(spark, tables_dir)[ADDRESS]

    def changes(classified: DataFrame) -> DataFrame:
        rows = RP.rows_for(classified, s, metadata_field=METADATA_FIELD).filter(F.col("md.TimeStamp").isNotNull())
        return rows.withColumn("deleted", F.coalesce(F.col("md.OperationName") == "DELETE", F.lit(False)))

    return _maintain_addresses(spark, tables_dir, "materialize_replica_addresses", spark.createDataFrame([], s.ddl()),
                               F.lit(None).cast("timestamp"), changes)


def apply_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current addresses, none of them under a key that an update gave up."""
    s = _specs(spark, tables_dir)[ADDRESS]
    changes = RP.changes_with_given_up_keys(classified(spark, tables_dir), s, METADATA_FIELD)
    return H.latest_versions(changes.withColumn("op_time", F.col("md.TimeStamp")), s.keys, "op_time", event_tiebreak(),
                             F.when(F.col("deleted"), F.lit("D")), s.column_names)


def source_copy(spark: SparkSession, tables_dir: str, at: str) -> DataFrame:
    """The full copy of the source table taken at an instant, in the replica's types."""
    s = _specs(spark, tables_dir)[ADDRESS]
    copy = read_table(spark, tables_dir, "address_snapshots").filter(F.col("taken_at") == utc_instant(at))
    return copy.select(*[F.col(n).cast(t).alias(n) for n, t in s.columns])


def seed_address_replica(spark: SparkSession, tables_dir: str, at: str = SEED_AT) -> DataFrame:
    """Start the current addresses from a full copy of the source table and apply the
    later events to it, key changes included.

    The copy holds the effect of every event up to its instant, so those are skipped; what
    the stream delivers late or again is put in order by event time.
    """
    s = _specs(spark, tables_dir)[ADDRESS]

    def changes(classified: DataFrame) -> DataFrame:
        rows = RP.changes_with_given_up_keys(classified, s, METADATA_FIELD)
        return rows.filter(F.col("md.TimeStamp") > utc_instant(at))

    return _maintain_addresses(spark, tables_dir, "seed_address_replica", source_copy(spark, tables_dir, at),
                               utc_instant(at), changes)


def replica_address_snapshot_diff(spark: SparkSession, tables_dir: str, old_at: str = SEED_AT,
                                  new_at: str = DIFF_NEW_AT) -> DataFrame:
    """Addresses that differ between two instants of the replica, in the form of
    captured changes."""
    s = _specs(spark, tables_dir)[ADDRESS]
    events = address_events(spark, tables_dir).withColumn("op_time", F.col("md.TimeStamp"))
    diff = H.changes_between(events, s.keys, "op_time", event_tiebreak(), F.col("md.OperationName"), s.column_names,
                             utc_instant(old_at), utc_instant(new_at), delete_ops=("DELETE",))
    return diff.select(F.lit(s.source_name).alias("table"), "op_type", utc_instant(new_at).alias("op_ts"), *s.keys,
                       record_json(F.col("before")).alias("before"), record_json(F.col("after")).alias("after"))


def key_change_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address key in a key-changing update, mapped to the smallest key
    of its identity (connected component) and the identity's size."""
    d = decode_replica_envelopes(spark, tables_dir)
    d = J.bind_once(d.filter((F.col("table") == ADDRESS_SOURCE) & (F.col("operation") == "UPDATE")), {
        "_tm_old": F.expr("try_cast(try_variant_get(try_parse_json(before), '$.CA_ADDRESS_SK', 'string') AS BIGINT)"),
        "_tm_new": F.expr("try_cast(try_variant_get(try_parse_json(data), '$.CA_ADDRESS_SK', 'string') AS BIGINT)"),
    })
    edges = d.filter(F.col("_tm_old").isNotNull() & F.col("_tm_new").isNotNull()
                     & (F.col("_tm_old") != F.col("_tm_new"))).select(
        F.col("_tm_old").alias("src"), F.col("_tm_new").alias("dst"))
    comp = connected_components(edges, "src", "dst")
    sizes = comp.groupBy("root").agg(F.count(F.lit(1)).alias("chain_size"))
    return comp.join(sizes, "root").select(F.col("node").alias("address_key"),
                                           F.col("root").alias("root_key"), "chain_size")


def replica_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication delay percentiles per source table and UTC day."""
    d = decode_replica_envelopes(spark, tables_dir)
    ev = d.filter(F.col("table").isNotNull() & ~F.col("operation").isin(*E.CONTROL_OPERATIONS)
                  & F.col("metadata.TimeStamp").isNotNull())
    ev = ev.select("table", utc_date(F.col("metadata.TimeStamp")).alias("day"),
                   seconds_between(F.col("publish_ts"), F.col("metadata.TimeStamp")).alias("delay"))
    return latency_quantiles(ev)


def latency_quantiles(ev: DataFrame) -> DataFrame:
    """n and approximate p50/p95/p99 of ``delay`` per (table, day)."""
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10000)
    out = ev.groupBy("table", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("table", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def transform_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User row logic emitting zero or more rows, or an error, per message.

    The logic here emits one ``(id, member, value)`` row per member of the
    event's data image; messages that cannot be read give an error row.
    """
    d = decoded_messages(spark, tables_dir)
    members = F.expr("try_variant_get(_tm_v, '$.data', 'map<string,string>')")
    emit = F.transform(F.map_entries(F.coalesce(members, F.create_map().cast("map<string,string>"))),
                       lambda e: F.struct(e["key"].alias("member"), e["value"].alias("value")))
    rows, errors = SH.transform_rows(d, emit, F.col("decode_error"), keep=["id"])
    return rows.select("id", "member", "value", F.lit(None).cast("string").alias("error")).unionByName(
        errors.select("id", F.lit(None).cast("string").alias("member"),
                      F.lit(None).cast("string").alias("value"), "error"))


DRIFT_AT = "2024-03-31 23:00:00"


def replica_drift(spark: SparkSession, tables_dir: str, at: str = DRIFT_AT) -> DataFrame:
    """Replication drift: addresses whose replicated state at an instant
    differs from the source table's own full copy taken then.

    One row per differing key: ``missing`` (in the source copy, not in the
    replica), ``extra`` (in the replica only) or ``differs`` (any column,
    NULL-safe), with both images as JSON text.  Nothing is expected to be
    empty: late publication and refused events both show up here.
    """
    s = _specs(spark, tables_dir)[ADDRESS]
    cols = s.column_names
    replicated = replica_address_snapshot_as_of(spark, tables_dir, at=at)
    diff = H.snapshot_diff(source_copy(spark, tables_dir, at), replicated, ["ca_address_sk"], cols)
    status = F.when(F.col("op_type") == "I", F.lit("extra")).when(F.col("op_type") == "D", F.lit("missing")) \
        .otherwise(F.lit("differs"))

    def as_json(c):
        return F.when(F.col(c).isNotNull(), F.to_json(F.col(c), {"ignoreNullFields": "false"}))

    return diff.select("ca_address_sk", status.alias("status"), "changed_columns",
                       as_json("before").alias("source"), as_json("after").alias("replica"))
