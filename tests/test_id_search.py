"""Tables with Bloom filters on their ids return single rows without reading the rest."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tradeloom.operators.lookups import rows_with_ids
from tradeloom.plans import writers


@pytest.fixture(scope="module")
def table(spark):
    """40,000 made-up trades; every id is random, and a few are written in upper case or missing."""
    digest = F.md5(F.col("id").cast("string"))
    uuid = F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 1000 == 7, F.upper(uuid)).when(F.col("id") % 1000 != 8, uuid).alias("uuid"),
        F.concat(F.lit("S"), F.col("id") % 50).alias("symbol"),
        F.timestamp_seconds(F.col("id")).alias("trade_timestamp"), F.col("id").alias("number"),
    )
    path = tempfile.mkdtemp(prefix="searchable-")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 4000)
    writers.write_searchable(rows, path)
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    return spark.read.parquet(path)


def uuid_of(table, number: int) -> str:
    return table.where(F.col("number") == number).first()["uuid"]


def rows_read(found) -> int:
    """Rows that the scan below ``found`` passed on when it ran."""
    plan = found._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_ids_are_found_in_any_spelling(table):
    upper = uuid_of(table, 7)
    assert upper == upper.upper()
    found = rows_with_ids(table, [upper.lower(), uuid_of(table, 12).upper(), "no id"])
    assert sorted(r["number"] for r in found.collect()) == [7, 12]
    assert found.columns == ["uuid", "symbol", "trade_timestamp", "number"]


def test_nothing_is_found_without_a_known_id(table):
    assert rows_with_ids(table, []).count() == 0
    assert rows_with_ids(table, ["", "00000000-0000-0000-0000-000000000000"]).count() == 0


def test_one_id_reads_few_row_groups(table):
    assert len(table.inputFiles()) >= 10
    assert rows_read(table.where(F.col("uuid") == uuid_of(table, 20_000)).drop("uuid_key")) > 20_000
    # One file has the id; a second may be read by a false hit.
    assert 0 < rows_read(rows_with_ids(table, [uuid_of(table, 20_000)])) <= 8000
