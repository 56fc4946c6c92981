"""A feed backlog worked off day by day, with a stop in the middle."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions import envelopes as E
from tidemark.functions.timeutil import utc_date, utc_instant
from tidemark.operators import reconstruct as R
from tidemark.plans.changelog import spec
from tidemark.session import new_work_dir, read_table
from tidemark.sinks.tables import create_database, create_stream_table
from tidemark.streaming import backlog as B
from tidemark.streaming.materialize import MaintainedTable


def _expected(feed, sales, s):
    """Figures of each arrival day, and the rows live after it, in plain Python."""
    days, changes = {}, []
    decoded = E.decode_image_envelope(feed).withColumn("day", utc_date(F.col("arrival_ts")))
    for r in decoded.select("day", F.col("_tm_error").isNull().alias("ok"), utc_date(F.col("_tm_op_ts")).alias("op")).collect():
        days.setdefault(r.day, Counter()).update(messages=1, accepted=r.ok, rejected=not r.ok, late=bool(r.ok and r.op < r.day))
    for r in R.typed_changes(E.change_log_rows(decoded, ["day"]), s, ["day"]).filter("ERROR IS NULL").collect():
        if None not in (key := tuple(r[k] for k in s.keys)):
            changes.append((r.day, key, (r.MD_op_ts, len(r.MD_pos), r.MD_pos), r.MD_op_type != "D"))
    latest = {tuple(r): ((dt.datetime(1900, 1, 1), 0, ""), True) for r in sales.select(*s.keys).collect()}
    for day in sorted(days):
        for _, key, version, live in (c for c in changes if c[0] == day):
            if key not in latest or version > latest[key][0]:
                latest[key] = version, live
        days[day]["live"] = sum(live for _, live in latest.values())
    return {(day, n["messages"], n["accepted"], n["rejected"], n["late"], n["live"]) for day, n in days.items()}


def test_a_stopped_run_goes_on_without_changing_figures(spark, data_dir, monkeypatch):
    tables = str(data_dir / "sf0.01")
    feed = read_table(spark, tables, "image_feed").filter(F.col("arrival_ts") < utc_instant("2024-01-04 00:00:00"))
    sales, s = read_table(spark, tables, "store_sales"), spec(spark, tables, "store_sales")
    work = new_work_dir(spark, "backlog")
    db = create_database(spark, work + "/warehouse")
    names = [f"{db}.{n}" for n in ("log", "rejects", "live")]
    for name, ddl in zip(names, (B.LOG_DDL, B.REJECTS_DDL, B.LIVE_DDL), strict=True):
        create_stream_table(spark, name, ddl, f"{work}/{name}")
    B.store_by_day(feed, work + "/backlog", file_rows=12)

    applied, apply = [], MaintainedTable.apply

    def stops(self, log):
        applied.append(log.count())
        if len(applied) == 4:
            raise RuntimeError("stopped")
        apply(self, log)

    monkeypatch.setattr(MaintainedTable, "apply", stops)
    with pytest.raises(Exception, match="stopped"):
        B.catch_up(spark, work + "/backlog", *names, MaintainedTable(spark, sales, s, work + "/first"), work + "/run", batch_files=1)
    B.catch_up(spark, work + "/backlog", *names, MaintainedTable(spark, sales, s, work + "/second"), work + "/run", batch_files=1)

    assert max(applied[:4]) <= 12  # no micro-batch took more than its one file
    found = {tuple(r) for r in B.report(spark, *names).collect()}
    assert found == _expected(feed, sales, s)
    assert sum(r[1] for r in found) == feed.count()
