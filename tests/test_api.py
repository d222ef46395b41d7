"""Entry points for users: sources, lookups and writers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradeloom.operators import lookups
from tradeloom.plans import log_jobs, table_jobs, writers
from tradeloom.sources import log as log_source_module
from tradeloom.sources import tables


def test_frame_source_batch_and_stream(spark, small_dir):
    path = os.path.join(small_dir, "ws_frames.parquet")
    batch = tables.frame_source(spark, path)
    assert batch.columns == ["frame_id", "received_at", "raw"]
    folder = tempfile.mkdtemp(prefix="frames-")
    batch.write.mode("append").parquet(folder)
    stream = tables.frame_source(spark, folder, stream=True)
    assert stream.isStreaming
    out = tempfile.mkdtemp(prefix="frames-out-")
    query = stream.writeStream.format("parquet").option("path", f"{out}/rows").option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(f"{out}/rows").toPandas(), batch.toPandas())


def test_log_source_reads_the_fixed_columns(spark, small_dir):
    df = log_source_module.log_source(spark, "parquet", path=os.path.join(small_dir, "trade_log.parquet"),
                                      stream=False)
    assert df.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert df.count() == tables.log(spark, small_dir).count()


def test_averages_lookup(spark, small_dir):
    avg = tables.averages(spark, small_dir)
    by_symbol = lookups.averages_lookup(avg, symbol="KRAVEX:ZORBUSDT")
    assert by_symbol.count() == avg.where(F.col("symbol") == "KRAVEX:ZORBUSDT").count()
    some = avg.select("uuid").first()[0]
    assert lookups.averages_lookup(avg, window_id=some.upper()).count() == avg.where(F.col("uuid") == some).count()


def test_averages_and_quarantine_writers(spark, small_dir):
    target = tempfile.mkdtemp(prefix="writers-")
    got = writers.backfill_averages_to(spark, small_dir, os.path.join(target, "averages"))
    assert_same_rows(got.toPandas(), log_jobs.backfill_averages(spark, small_dir).toPandas())
    q = writers.write_quarantine(spark, small_dir, os.path.join(target, "quarantine"))
    assert_same_rows(q.toPandas(), log_jobs.log_quarantine(spark, small_dir).toPandas())
    assert table_jobs.quarantine_summary(spark, small_dir).agg(F.sum("records")).first()[0] == q.count()
