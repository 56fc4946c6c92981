"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

JSON_COLUMNS = {"before", "after", "value", "data", "userdata", "metadata_before", "metadata_userdata"}


def _canon_json(text):
    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError):
        return text

    def norm(o):
        if isinstance(o, dict):
            return {k: norm(v) for k, v in o.items()}
        if isinstance(o, list):
            return [norm(v) for v in o]
        if isinstance(o, Decimal):
            v = o.normalize()
            return str(v + 0) if v == v.to_integral_value() else str(v)
        return o

    return json.dumps(norm(obj), sort_keys=True)


def normalize(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        return _canon_json(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, Decimal):
        v = value.normalize()
        return str(v + 0) if v == v.to_integral_value() else str(v)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.6f}"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (dict, list, tuple)):
        return json.dumps(value, sort_keys=True, default=str)
    return str(value)


def duckdb_rows(sql: str, tables_dir: Path, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_as_sql(spark_df, sql: str, frames: dict) -> None:
    """Compare with DuckDB SQL over the results of other jobs, given by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, frame in frames.items():
        con.register(name, frame.toArrow())
    cur = con.execute(sql)
    expected = bag([d[0] for d in cur.description], cur.fetchall(), spark_df.columns)
    found = bag(spark_df.columns, [tuple(r) for r in spark_df.collect()], spark_df.columns)
    assert found == expected, f"only found: {list(found - expected)[:2]}; missing: {list(expected - found)[:2]}"
    assert found


def bag(columns, rows, keep):
    index = {c: i for i, c in enumerate(columns)}
    return Counter(tuple(normalize(r[index[c]], c) for c in keep) for r in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: Path, tables: list[str], ignore=("error",)):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, tables_dir, tables)
    keep = [c for c in s_cols if c not in ignore]
    missing = [c for c in keep if c not in d_cols]
    assert not missing, f"reference lacks columns {missing}"
    a, b = bag(s_cols, s_rows, keep), bag(d_cols, d_rows, keep)
    only_spark = a - b
    only_ref = b - a
    assert not only_spark and not only_ref, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:2]}; "
        f"{sum(only_ref.values())} rows only in reference, e.g. {list(only_ref)[:2]}")
