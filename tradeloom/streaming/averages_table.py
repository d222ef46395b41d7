"""The stored averages table, kept up to date from the stream of trade writes.

Every write that adds trades to a 15-second window appends a row with the window's new mean, so
the newest row of a window is its current value and earlier rows are its history. Sums and counts
are held by Spark's state store in the query's checkpoint, one entry per symbol and hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tradeloom.functions.columns import price_volume
from tradeloom.operators.windows import window_uuid
from tradeloom.session import ship_package
from tradeloom.sources import sinks

WINDOW_US = 15_000_000
HOUR_US = 3_600_000_000
ROWS = "symbol string, start_us long, write_us long, mean double"
STATE = "starts array<long>, sums array<double>, counts array<long>"


def recompute(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Means of one symbol's windows within one hour after each write, continuing from ``state``."""
    by = ["start_us", "write_us"]
    # Only sums per window and write are held, however many trades a write brings.
    sums = pd.DataFrame({"start_us": [], "write_us": [], "total": [], "trades": []}).astype({"start_us": "int64", "write_us": "int64"})
    for rows in batches:
        part = rows.groupby(by, as_index=False).agg(total=("value", lambda v: v.sum(skipna=False)), trades=("value", "size"))
        sums = pd.concat([sums, part]).groupby(by, as_index=False).agg(
            total=("total", lambda v: v.sum(skipna=False)), trades=("trades", "sum"))
    starts, totals, counts = map(list, state.get) if state.exists else ([], [], [])
    known = {start: (total, count) for start, total, count in zip(starts, totals, counts)}
    means = []
    for start, total, trades in zip(sums["start_us"], sums["total"], sums["trades"]):
        before = known.get(start, (0.0, 0))
        known[start] = (before[0] + total, before[1] + int(trades))
        means.append(known[start][0] / known[start][1])
    state.update(([*map(int, known)], [float(t) for t, _ in known.values()], [int(n) for _, n in known.values()]))
    yield pd.DataFrame({"symbol": key[0], "start_us": sums["start_us"], "write_us": sums["write_us"], "mean": means})


def averages_table_stream(writes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                          name: str | None = None) -> StreamingQuery:
    """Append a row to the averages table for each window that a write adds trades to.

    No trade is dropped, however late, and repeated trades count. Within a micro-batch
    writes are taken in order of ``ingest_timestamp``, so it does not matter how many are read at a time; a
    write must not be divided between micro-batches. A retried micro-batch replaces its own rows.
    """
    ship_package()
    micros = F.unix_micros("trade_timestamp")
    rows = writes.select("symbol", (micros - F.pmod(micros, F.lit(WINDOW_US))).alias("start_us"),
                         F.unix_micros("ingest_timestamp").alias("write_us"), price_volume().alias("value"),
                         F.floor(micros / HOUR_US).alias("hour"))
    means = rows.groupBy("symbol", "hour").applyInPandasWithState(
        recompute, ROWS, STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = batch.withColumn("window_start", F.timestamp_micros("start_us")).select(
            window_uuid().alias("uuid"), "symbol", "window_start", F.col("mean").alias("price_volume_multiply"),
            F.timestamp_micros("write_us").alias("ingest_timestamp"))
        sinks.write_batch(stored, f"{out_dir}/averages", batch_id)

    query = means.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    query = query.trigger(**trigger) if trigger else query
    return (query.queryName(name) if name else query).start()


def averages_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All rows of the averages table so far, or None before the first."""
    rows = sinks.read_batches(spark, f"{out_dir}/averages")
    return None if rows is None else rows.drop("batch_id")
