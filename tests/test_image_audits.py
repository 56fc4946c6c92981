"""Jobs on top of the change log, compared with SQL over the layers they build on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_as_sql
from tidemark.functions import envelopes as E
from tidemark.operators import reconstruct as R
from tidemark.operators.asof import join_as_of
from tidemark.plans import audits, changelog, quality, replica, reports
from tidemark.session import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_dir):
    folder = data_dir / request.param
    return str(folder if folder.is_dir() else data_dir.parent / request.param)


def test_schema_drift(spark, tables):
    sql = """
    WITH images AS (SELECT "table", op_ts, unnest([before, after]) AS image FROM log),
    members AS (SELECT "table", op_ts, image::JSON AS image, unnest(json_keys(image::JSON)) AS member FROM images WHERE image IS NOT NULL),
    used AS (SELECT "table", member, count(*) AS images,
                    count(*) FILTER (json_type(image, '$."' || member || '"') = 'NULL') AS null_values,
                    count(*) FILTER (json_type(image, '$."' || member || '"') = 'VARCHAR') AS text_values,
                    min(op_ts) AS first_op_ts, max(op_ts) AS last_op_ts FROM members GROUP BY ALL),
    declared AS (SELECT DISTINCT source_name AS "table", unnest(columns).name AS member FROM registry
                 WHERE source_name IN (SELECT "table" FROM log))
    SELECT "table", member, d.member IS NOT NULL AS declared, coalesce(images, 0) AS images, coalesce(null_values, 0) AS null_values,
           coalesce(text_values, 0) AS text_values, first_op_ts, last_op_ts
    FROM used u FULL JOIN declared d USING ("table", member)"""
    assert_same_as_sql(quality.schema_drift_report(spark, tables), sql, {
        "log": changelog.change_log(spark, tables), "registry": read_table(spark, tables, "table_registry")})


def _values(columns, image, row):
    """Each column as (name, value in the before image, value in the merged row)."""
    return " UNION ALL ".join(
        f"SELECT *, '{n}' AS column_name, TRY_CAST(TRY_CAST(json_extract_string({image}, '$.{n}') AS {t}) AS DECIMAL(38,9)) AS b, "
        f"json_exists({image}, '$.{n}') AS has, {row.format(n)}::DECIMAL(38,9) AS m FROM rows" for n, t in columns)


def _with_images(spark, tables):
    """Verified typed changes with the images they come from."""
    s = changelog.spec(spark, tables, "store_sales")
    log = changelog.change_log(spark, tables).withColumnRenamed("before", "b0").withColumnRenamed("after", "a0")
    log = log.withColumns({"before": F.col("b0"), "after": F.col("a0")})
    return s, R.typed_changes(log, s, extra=["b0", "a0"]).filter("ERROR IS NULL")


def test_field_changes(spark, tables):
    s, changes = _with_images(spark, tables)
    sql = f"""
    WITH rows AS (SELECT * FROM changes WHERE MD_op_type = 'U'), fields AS ({_values(s.columns, 'b0', '{}')})
    SELECT SS_ITEM_SK, SS_TICKET_NUMBER, MD_op_ts, MD_pos, column_name, b AS old_value, m AS new_value
    FROM fields WHERE b IS DISTINCT FROM m"""
    assert_same_as_sql(quality.sales_field_changes(spark, tables), sql, {"changes": changes})


def test_lost_changes(spark, tables):
    s, changes = _with_images(spark, tables)
    previous = ", ".join(f"lag({n}) OVER k AS p_{n}" for n in s.column_names)
    sql = f"""
    WITH once AS (SELECT DISTINCT ON (MD_pos, MD_op_ts, MD_op_type, b0, a0) * FROM changes),
    versions AS (SELECT * EXCLUDE ("ERROR") FROM once UNION ALL BY NAME
                 SELECT * FROM merged WHERE MD_op_ts < TIMESTAMPTZ '1901-01-01 00:00:00Z'),
    rows AS (SELECT *, {previous}, lag(MD_op_type) OVER k AS p_op FROM versions
             WHERE SS_ITEM_SK IS NOT NULL AND SS_TICKET_NUMBER IS NOT NULL
             WINDOW k AS (PARTITION BY SS_ITEM_SK, SS_TICKET_NUMBER ORDER BY MD_op_ts, length(MD_pos), MD_pos)),
    fields AS ({_values(s.columns, 'b0', 'p_{}')})
    SELECT SS_ITEM_SK, SS_TICKET_NUMBER, MD_op_ts, MD_pos, MD_op_type, column_name, m AS rebuilt_value, b AS before_value
    FROM fields WHERE MD_op_type IN ('U', 'D') AND p_op != 'D' AND has AND b IS DISTINCT FROM m"""
    assert_same_as_sql(quality.lost_change_audit(spark, tables), sql,
                       {"changes": changes, "merged": changelog.store_sales_merged(spark, tables)})


def test_restated_days(spark, tables):
    """Every day's snapshot from only those changes that had arrived."""
    sql = """
    WITH days AS (SELECT day::DATE AS day, day + INTERVAL 1 DAY AS closing
                  FROM generate_series(TIMESTAMPTZ '2024-01-01 00:00:00Z', TIMESTAMPTZ '2024-03-31 00:00:00Z', INTERVAL 1 DAY) t(day)),
    last AS (SELECT day, arg_max(struct_pack(op := MD_op_type, paid := SS_NET_PAID),
                    row(MD_op_ts, length(MD_pos), MD_pos, arrival_ts, feed_partition, feed_offset)) AS v
             FROM days JOIN versions ON MD_op_ts <= closing AND arrival_ts <= closing
             GROUP BY day, SS_ITEM_SK, SS_TICKET_NUMBER),
    first AS (SELECT day, count(*) AS n, sum(v.paid) AS paid FROM last WHERE v.op != 'D' GROUP BY day)
    SELECT day, coalesce(n, 0) AS first_live_rows, live_rows AS final_live_rows,
           paid::DECIMAL(38,9) AS first_net_paid, net_paid AS final_net_paid
    FROM final LEFT JOIN first USING (day)"""
    assert_same_as_sql(reports.restated_daily_sales(spark, tables), sql, {
        "versions": reports.arrived_versions(spark, tables), "final": audits.daily_live_sales(spark, tables)})


def test_restated_days_decode_the_feed_once(spark, data_dir, monkeypatch):
    decoded, decode = [], E.decode_image_envelope
    monkeypatch.setattr(E, "decode_image_envelope", lambda df, *names: decoded.append(df) or decode(df, *names))
    reports.restated_daily_sales(spark, str(data_dir / "sf0.001"))
    assert len(decoded) == 1


def test_changes_with_address(spark, tables):
    sql = """
    SELECT c.SS_ITEM_SK, c.SS_TICKET_NUMBER, c.SS_ADDR_SK, c.SS_NET_PAID, c.MD_op_ts, c.MD_pos, c.MD_op_type,
           ca_city, ca_state, ca_zip, validity_start AS address_since
    FROM changes c LEFT JOIN history h ON ca_address_sk = SS_ADDR_SK AND NOT deleted AND validity_start <= MD_op_ts
         AND (validity_end IS NULL OR validity_end > MD_op_ts)
    WHERE c."ERROR" IS NULL"""
    assert_same_as_sql(reports.sales_changes_with_address(spark, tables), sql, {
        "changes": changelog.store_sales_changes(spark, tables), "history": replica.replica_address_history(spark, tables)})


def test_as_of_join_with_a_hot_key(spark):
    versions = spark.range(300).selectExpr("id % 3 k", "timestamp_seconds(id * 10) since", "id n", "id % 7 = 0 gone")
    rows = spark.range(900).selectExpr("if(id % 5 = 0, null, id % 4) k", "timestamp_seconds(id * 4 - 50) asked", "id")
    values = {"n": F.when(~F.col("gone"), F.col("n"))}
    for split in (20, 1000):
        got = join_as_of(rows, F.col("k"), F.col("asked"), versions, F.col("k"), F.col("since"), [F.col("n")], values, split)
        assert_same_as_sql(got, """
        SELECT r.*, struct_extract((SELECT arg_max(struct_pack(n := if(gone, NULL, v.n)), since) FROM versions v
                                    WHERE v.k = r.k AND since <= asked), 'n') AS n
        FROM rows r""", {"rows": rows, "versions": versions})


def test_net_sales(spark, tables):
    sql = """
    WITH r AS (SELECT *, sr_ticket_number IS NULL OR sr_ticket_number NOT IN (SELECT SS_TICKET_NUMBER FROM sales) AS orphan FROM returned),
    paid AS (SELECT SS_STORE_SK AS s, count(*) AS n, sum(SS_NET_PAID) AS a FROM sales GROUP BY 1),
    back AS (SELECT sr_store_sk AS s, count(*) AS n, sum(amt) AS a, sum(amt) FILTER (orphan) AS o FROM r GROUP BY 1)
    SELECT coalesce(p.s, b.s) AS store_sk, coalesce(p.n, 0) AS sold_lines, coalesce(b.n, 0) AS returned_lines,
           coalesce(p.a, 0) AS net_paid, coalesce(b.a, 0) AS return_amt, coalesce(p.a, 0) - coalesce(b.a, 0) AS net_sales,
           coalesce(o, 0) AS orphan_return_amt
    FROM paid p FULL JOIN back b ON p.s IS NOT DISTINCT FROM b.s"""
    returned = reports.returned_sales(spark, tables).withColumn("amt", F.col("sr_return_amt").cast("string").cast("decimal(38,9)"))
    assert_same_as_sql(reports.net_sales_after_returns(spark, tables), sql, {
        "sales": changelog.store_sales_current_snapshot(spark, tables), "returned": returned})
