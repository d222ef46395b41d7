"""Row numbers over a global order without moving all rows into one task.

Rows are range-partitioned on the order (Spark samples the keys to cut
ranges of similar size), sorted within each range and numbered there by a
streaming pass; each range then adds the number of rows in all earlier
ranges, taken from a per-range count (one small row per range).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.session import ship_package
from tradeloom.sources.sinks import materialize


def _number_rows(batches):
    seen = 0
    for batch in batches:
        n = batch.num_rows
        local = pa.array(range(seen + 1, seen + n + 1), pa.int64())
        seen += n
        yield pa.RecordBatch.from_arrays(list(batch.columns) + [local], names=batch.schema.names + ["_local"])


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (ties in arbitrary but fixed order)."""
    ship_package()
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_part", F.spark_partition_id()
    )
    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType(), True)])
    numbered = materialize(ranged.mapInArrow(_number_rows, out_schema), "row-number")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    return numbered.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_before") + F.col("_local")
    ).drop("_part", "_local", "_before")
