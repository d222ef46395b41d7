"""Writers round-trip their results and are safe to rerun."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from tests.compare import assert_same_rows
from tradeloom.plans import audit_jobs, log_jobs, writers


def fresh():
    return tempfile.mkdtemp(prefix="writer-")


def test_backfill_rerun_leaves_the_table_unchanged(spark, small_dir):
    target = fresh()
    first = writers.backfill_trades_to(spark, small_dir, target, datetime(2026, 3, 5)).toPandas()
    again = writers.backfill_trades_to(spark, small_dir, target, datetime(2026, 3, 6)).toPandas()
    assert_same_rows(again, first)
    assert len(first) == log_jobs.backfill_trades(spark, small_dir).count()
    assert spark.read.parquet(os.path.join(target, "quarantine")).count() == log_jobs.log_quarantine(
        spark, small_dir).count()


def test_backfill_that_stopped_half_way_is_done_again(spark, small_dir):
    target = fresh()
    whole = writers.backfill_trades_to(spark, small_dir, target, datetime(2026, 3, 5)).count()
    spark.read.parquet(f"{target}/trades").limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/half/trades")
    assert writers.backfill_trades_to(spark, small_dir, f"{target}/half", datetime(2026, 3, 5)).count() == whole


def test_keyed_table_round_trips(spark, small_dir):
    target = fresh()
    got = writers.write_log_table_state(spark, small_dir, target)
    assert_same_rows(got.toPandas(), log_jobs.log_table_state(spark, small_dir).toPandas())


def test_running_averages_append_one_version_per_run(spark, small_dir):
    target = fresh()
    writers.append_running_averages(spark, small_dir, target, datetime(2026, 3, 5, 1))
    writers.append_running_averages(spark, small_dir, target, datetime(2026, 3, 5, 1))
    table = writers.append_running_averages(spark, small_dir, target, datetime(2026, 3, 5, 2))
    per_window = table.groupBy("uuid").count().collect()
    assert {r["count"] for r in per_window} == {2}


def test_upsert_keeps_history(spark, small_dir):
    target = fresh()
    merged = writers.upsert_trades_to(spark, small_dir, target, datetime(2026, 3, 5))
    assert merged.count() == log_jobs.upsert_trades(spark, small_dir).count()
    history = spark.read.parquet(os.path.join(target, "history"))
    counts = {r.source: r.rows for r in writers.rows_per_source(history).collect()}
    assert counts["log"] == log_jobs.backfill_trades(spark, small_dir).count()


def test_lines_are_text(spark, small_dir):
    target = fresh()
    lines = writers.write_trade_lines(spark, small_dir, target)
    assert lines.count() == audit_jobs.audit_trades(spark, small_dir).count()
