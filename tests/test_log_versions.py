"""Versioned messages, publishing stored trades again, and comparing two tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.operators import keyed, payloads, trades, versioned
from tradeloom.plans import log_jobs, table_jobs
from tradeloom.session import new_run_dir
from tradeloom.sources import sinks


def with_fields(*fields):
    schema = json.loads(schemas.TRADE_MESSAGE_AVSC)
    schema["fields"][0]["type"]["items"]["fields"] += fields
    return json.dumps(schema)


KIND = {"name": "kind", "type": ["null", "string"], "default": None}
FLAG = {"name": "flag", "type": "boolean"}
VERSIONS = {1: schemas.TRADE_MESSAGE_AVSC, 2: with_fields(KIND), 3: with_fields(FLAG)}


def test_messages_of_all_versions_become_the_newest(spark):
    # Made-up messages; version 3 has a field that the newest schema dropped.
    trade = {"c": [None, "1"], "p": 1.5, "s": "S", "t": 1_000, "v": 2.0}
    kind = ("struct<data:array<struct<c:array<string>,p:double,s:string,t:long,v:double,kind:string,flag:boolean>>,type:string>")
    rows = [(0, 10, 1, {"data": [trade], "type": "trade"}), (0, 11, 2, {"data": [trade | {"kind": "trade"}, trade | {"c": None}], "type": "trade"}),
            (0, 12, 3, {"data": [trade | {"flag": True}], "type": "trade"}), (0, 13, 2, {"data": [], "type": "trade"})]
    sent = versioned.encode_versioned(spark.createDataFrame(rows, f"partition int, offset long, schema_id long, message {kind}"), VERSIONS)
    odd = spark.createDataFrame([(1, 0, None), (1, 1, b"{}"), (1, 2, bytearray(b"\0\0\0\0\x09\0")), (1, 3, bytearray(b"\0\0\0\0\x01\x7f"))],
                                "partition int, offset long, value binary")
    quarantine = new_run_dir(spark, "quarantine")
    found = log_jobs.ingest_versioned(sent.unionByName(odd), VERSIONS, 2, quarantine)
    got = [(r.offset, r.pos, r.schema_id, r.symbol, r.trade_conditions, r.price, r.kind) for r in found.orderBy("offset", "pos").collect()]
    assert got == [(10, 0, 1, "S", '[null,"1"]', 1.5, None), (11, 0, 2, "S", '[null,"1"]', 1.5, "trade"),
                   (11, 1, 2, "S", None, 1.5, None), (12, 0, 3, "S", '[null,"1"]', 1.5, None)]
    aside = {(r.partition, r.offset): r.reason for r in spark.read.parquet(quarantine).collect()}
    assert aside == {(1, 0): "null_value", (1, 1): "no_schema_id", (1, 2): "unknown_schema_id", (1, 3): "undecodable"}


def test_the_unversioned_schema_gives_the_same_datum(spark, small_dir):
    decoded = log_jobs.decode_log_avro(spark, small_dir)
    plain = payloads.encode_avro(decoded)
    message = decoded.select("partition", "offset", F.lit(1).cast("long").alias("schema_id"), F.struct("data", "type").alias("message"))
    framed = versioned.encode_versioned(message, VERSIONS).select("partition", "offset", F.expr("substring(value, 6)").alias("datum"))
    both = plain.join(framed, ["partition", "offset"])
    assert both.count() == decoded.count() and both.where("value != datum").count() == 0


@pytest.mark.parametrize("text, typed", [
    (None, None), ("null", None), ("[]", []), (' [ "1" , null ]\n', ["1", None]), ('["a\\"]\\u00e9"]', ['a"]é']), ("[1]", "bad"), ('["1"] x', "bad"),
    ('["1",]', "bad"), ("", "bad"), ('[["1"]]', "bad"), ("[NULL]", "bad"), ('["a\tb"]', "bad"), ("{}", "bad"),
])
def test_stored_conditions_are_read_strictly(spark, text, typed):
    row = spark.createDataFrame([("u", "S", text, 1.0, 2.0)], "uuid string, symbol string, trade_conditions string, price double, volume double")
    row = row.withColumn("trade_timestamp", F.timestamp_micros(F.lit(-1500)))
    sent = trades.trade_messages(row).collect()
    assert len(sent) + trades.unpublishable_trades(row).count() == 1
    assert (sent[0].data[0].c if sent else "bad") == typed
    assert not sent or sent[0].data[0].t == -2


def test_republished_trades_come_back_through_the_ingest(spark, small_dir):
    published = table_jobs.republish_trades(spark, small_dir)
    records = published.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                               F.current_timestamp().alias("timestamp"), "value")
    columns = ["symbol", "trade_timestamp", "trade_conditions", "price", "volume"]
    again = trades.ingest_rows(payloads.decoded_messages(records)).select(*columns)
    stored = table_jobs.latest_per_key(spark, small_dir).select(*columns)
    assert again.count() == stored.count()
    assert again.exceptAll(stored).count() == 0


def test_differences_are_null_and_nan_safe(spark):
    nan = float("nan")
    types = "symbol string, trade_timestamp long, price double, volume double"
    expected = spark.createDataFrame([("a", 1, nan, 1.0), ("a", 2, 1.0, None), ("a", None, 1.0, 1.0), ("b", 1, 1.0, 1.0), ("c", 1, 0.0, 1.0), (None, 1, 1.0, 1.0)], types)
    stored = spark.createDataFrame([("a", 1, nan, 1.0), ("a", 2, 1.0, None), ("a", None, 1.0, 1.0), ("b", 1, nan, 1.0), ("c", 1, -0.0, 1.0), ("d", 1, 1.0, 1.0)], types)
    got = {(r.symbol, r.status) for r in keyed.differences(expected, stored, ["price", "volume"]).collect()}
    assert got == {("b", "different"), (None, "missing")}


def test_reconciliation_finds_the_trades_of_an_outage(spark, small_dir):
    # Made-up outage: the ingest saw no record of one partition.
    records = log_jobs.trade_records(spark, small_dir)
    writes = table_jobs.writes(spark, small_dir)
    whole = log_jobs.upsert_records(writes, records)
    assert log_jobs.reconcile_trades(spark, small_dir, whole).count() == 0
    part = sinks.materialize(log_jobs.upsert_records(writes, records.where("partition != 0")), "outage")
    held = {(r.symbol, r.trade_timestamp): (r.price, r.volume) for r in part.collect()}
    want = {}
    for r in log_jobs.log_table_state(spark, small_dir).collect():
        found = held.get((r.symbol, r.trade_timestamp))
        if str(found) != str((r.price, r.volume)):
            want[r.symbol, r.trade_timestamp] = "different" if found else "missing"
    got = {(r.symbol, r.trade_timestamp): r.status for r in log_jobs.reconcile_trades(spark, small_dir, part).collect()}
    assert got == want and "missing" in got.values()
