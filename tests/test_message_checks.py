"""The publisher's strict gate and the consumer's checks on hand-made messages."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tradeloom.operators import envelopes, payloads, quality

G = {"c": None, "p": 1.5, "s": "A", "t": 1704067200123, "v": 2.0}


def g(**changes):
    trade = dict(G)
    for key, value in changes.items():
        if value is KeyError:
            trade.pop(key)
        else:
            trade[key] = value
    return trade


def env(*trades, kind="trade"):
    return {"data": list(trades), "type": kind}


# (id, message text, published, outcome, n_valid, n_invalid)
MESSAGES = [
    ("M1", json.dumps(env(G)), True, "ok", 1, 0),
    ("M2", json.dumps(env()), True, "ok", 0, 0),
    ("M3", '{"type":"ping"}', False, "bad_envelope", None, None),
    ("M4", "not json", False, "undecodable", None, None),
    ("M5", "[1,2]", False, "bad_envelope", None, None),
    ("M6", json.dumps({"data": [G]}), False, "ok", 1, 0),
    ("M7", json.dumps({"data": [G], "type": "news", "x": 1}), True, "ok", 1, 0),
    ("M8", '{"data":null,"type":"trade"}', False, "aborted", None, None),
    ("M9", json.dumps(env(G, g(p=KeyError))), False, "trade_error", 1, 1),
    ("M10", json.dumps(env(g(p="1.5"))), False, "ok", 1, 0),
    ("M11", json.dumps(env(g(p="abc"))), False, "trade_error", 0, 1),
    ("M12", json.dumps(env(g(t=1.9))), False, "ok", 1, 0),
    ("M13", json.dumps(env(g(t="1.9"))), False, "trade_error", 0, 1),
    ("M14", json.dumps(env(g(s=None))), False, "ok", 1, 0),
    ("M15", json.dumps(env(g(p=-1.0, v=0))), True, "ok", 1, 0),
    ("M16", json.dumps(env(g(c=["1", None]))), True, "ok", 1, 0),
    ("M17", json.dumps(env(G, None, G)), False, "aborted", None, None),
    ("M18", json.dumps(env(g(c=KeyError))), True, "ok", 1, 0),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(i, datetime(2026, 3, 2, 0, 0, i), text) for i, (_, text, *_rest) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "frame_id bigint, received_at timestamp, raw string")


@pytest.fixture(scope="module")
def records(spark):
    rows = [("ticks.trades", 0, i, datetime(2026, 3, 2, 0, 0, i), bytearray(text.encode()))
            for i, (_, text, *_rest) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


@pytest.fixture(scope="module")
def analyzed(spark, records):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return quality.analyze_messages(payloads.decode_with_fallback(records)).cache()


def test_strict_gate_publishes_exactly_the_conforming_envelopes(spark, frames):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    published = {r.frame_id for r in envelopes.conform_envelopes(frames).collect()}
    expected = {i for i, m in enumerate(MESSAGES) if m[2]}
    assert published == expected


def test_quarantine_names_the_first_failing_stage(spark, frames):
    stages = {r.frame_id: r.stage for r in envelopes.frame_quarantine(frames).collect()}
    assert stages[2] == "no_envelope" and stages[4] == "no_envelope" and stages[5] == "no_envelope"
    assert stages[3] == "not_json"
    assert stages[7] == "schema" and stages[16] == "schema"
    assert len(stages) == len(MESSAGES) - 6


def test_outcomes_and_counts(analyzed):
    got = {r.offset: (r.outcome, r.n_valid, r.n_invalid) for r in quality.message_outcome(analyzed).collect()}
    for i, (name, _text, _pub, outcome, n_valid, n_invalid) in enumerate(MESSAGES):
        assert got[i] == (outcome, n_valid, n_invalid), name


def test_consumer_counters(analyzed):
    row = quality.consumer_metrics(quality.message_outcome(analyzed)).collect()[0]
    assert (row.messages_processed, row.errors) == (13, 3)


def test_valid_trades_are_typed_like_the_consumer(analyzed):
    rows = quality.valid_trades(quality.message_elements(analyzed)).collect()
    by_msg = {}
    for r in rows:
        by_msg.setdefault(r.offset, []).append(r)
    assert by_msg[9][0].price == 1.5
    assert by_msg[11][0].timestamp == 1
    assert by_msg[13][0].symbol is None
    assert by_msg[15][0].conditions == ["1", None]
    assert by_msg[17][0].conditions is None
    # The aborted message keeps the valid trade before the null element only.
    assert [r.pos for r in by_msg[16]] == [0]
    assert 7 not in by_msg


def test_rejects_and_reasons(analyzed):
    elements = quality.message_elements(analyzed)
    rejects = {(r.offset, r.pos): r.reason for r in quality.trade_rejects(elements).collect()}
    assert rejects == {(8, 1): "missing_key", (10, 0): "bad_value", (12, 0): "bad_value"}
    checks = {(r.offset, r.pos): (r.is_valid, r.reason) for r in quality.validate_trades(elements).collect()}
    assert checks[(16, 1)] == (False, "not_object")
    assert checks[(16, 2)] == (True, None)


def test_trade_line_format(analyzed):
    lines = {(r.offset, r.pos): r.line for r in
             quality.trade_lines(quality.valid_trades(quality.message_elements(analyzed))).collect()}
    assert lines[(0, 0)] == "Trade(symbol='A', price=1.5, volume=2.0, timestamp=1704067200123, conditions=None)"
    assert lines[(15, 0)] == "Trade(symbol='A', price=1.5, volume=2.0, timestamp=1704067200123, conditions=1)"
    assert lines[(13, 0)].startswith("Trade(symbol='None', ")


def test_text_and_object_data_count_one_error_per_character_or_key(spark):
    texts = ['{"data":"abc"}', '{"data":{"x":1,"y":2}}', '{"data":""}', '{"data":[true]}', '{"data":[G]}']
    rows = [("ticks.trades", 0, i, datetime(2026, 3, 2), bytearray(t.encode())) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.offset: (r.outcome, r.n_valid, r.n_invalid) for r in
           quality.message_outcome(quality.analyze_messages(payloads.decode_with_fallback(df))).collect()}
    assert got[0] == ("trade_error", 0, 3)
    assert got[1] == ("trade_error", 0, 2)
    assert got[2] == ("ok", 0, 0)
    assert got[3][0] == "aborted"
    # Not JSON: an unquoted name.
    assert got[4][0] == "undecodable"


def test_repeated_keys_keep_the_last_value(spark):
    text = '{"data":[{"c":null,"p":"bad","s":"A","t":1,"v":2.0,"p":3.5}],"type":"trade"}'
    df = spark.createDataFrame([("ticks.trades", 0, 0, datetime(2026, 3, 2), bytearray(text.encode()))],
                               "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = quality.valid_trades(quality.message_elements(
        quality.analyze_messages(payloads.decode_with_fallback(df)))).collect()
    assert [r.price for r in rows] == [3.5]
    assert F is not None


def test_text_after_the_document_is_not_json(spark):
    # Made-up texts: a valid envelope followed by extra characters.
    texts = ['{"data":[],"type":"trade"} x', '{"data":[],"type":"trade"}{"data":[]}', '{"data":[],"type":"trade"}\n']
    frames = spark.createDataFrame([(i, datetime(2026, 3, 2), t) for i, t in enumerate(texts)],
                                   "frame_id bigint, received_at timestamp, raw string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stages = {r.frame_id: r.stage for r in envelopes.frame_quarantine(frames).collect()}
    assert stages == {0: "not_json", 1: "not_json"}
    rows = [("ticks.trades", 0, i, datetime(2026, 3, 2), bytearray(t.encode())) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    formats = {r.offset: r.format for r in payloads.decode_with_fallback(df).collect()}
    assert formats == {0: "none", 1: "none", 2: "json"}


def test_non_finite_numbers_are_numbers(spark):
    # Made-up messages using the NaN and Infinity literals.
    texts = [
        '{"data":[{"c":null,"p":NaN,"s":"A","t":1,"v":Infinity}],"type":"trade"}',
        '{"data":[{"c":null,"p":1.5,"s":"A","t":NaN,"v":2.0}],"type":"trade"}',
        '{"data":[{"c":["NaN"],"p":-Infinity,"s":NaN,"t":5,"v":1}],"type":"trade"}',
    ]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    frames = spark.createDataFrame([(i, datetime(2026, 3, 2), t) for i, t in enumerate(texts)],
                                   "frame_id bigint, received_at timestamp, raw string")
    published = {r.frame_id for r in envelopes.conform_envelopes(frames).collect()}
    assert published == {0}
    rows = [("ticks.trades", 0, i, datetime(2026, 3, 2), bytearray(t.encode())) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    decoded = payloads.decode_with_fallback(df)
    docs = {r.offset: json.loads(r.doc) for r in decoded.collect()}
    assert math.isnan(docs[0]["data"][0]["p"]) and docs[0]["data"][0]["v"] == math.inf
    analyzed = quality.analyze_messages(decoded)
    outcomes = {r.offset: r.outcome for r in quality.message_outcome(analyzed).collect()}
    assert outcomes == {0: "ok", 1: "trade_error", 2: "ok"}
    valid = {r.offset: r for r in quality.valid_trades(quality.message_elements(analyzed)).collect()}
    assert math.isnan(valid[0].price) and valid[0].volume == math.inf
    assert valid[2].symbol == "NaN" and valid[2].price == -math.inf and valid[2].conditions == ["NaN"]


def test_envelope_helpers(spark, frames, records, analyzed):
    projected = {r.frame_id for r in envelopes.project_envelope(frames).collect()}
    assert projected == {0, 1, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17}
    checked = {r.offset: r.envelope_ok for r in quality.check_envelope(payloads.decode_with_fallback(records)).collect()}
    assert checked[2] is False and checked[3] is False and checked[4] is False and checked[5] is True
    valid, rejects = quality.split_rejects(quality.message_elements(analyzed))
    assert valid.count() + rejects.count() >= valid.count()
    assert {r.offset for r in rejects.collect()} == {8, 10, 12}


def test_coercion_defaults_for_absent_keys(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([('{"p":"2.5"}',), ('{"s":"A","t":"7","c":["1",null]}',)], "t string")
    rows = quality.coerce_trades(df.select(F.parse_json("t").alias("element_v"))).collect()
    assert (rows[0].symbol, rows[0].price, rows[0].volume, rows[0].timestamp, rows[0].conditions) == ("", 2.5, 0.0, 0, None)
    assert (rows[1].symbol, rows[1].timestamp, rows[1].conditions) == ("A", 7, ["1", None])


def test_deeply_nested_text_is_not_a_message():
    from tradeloom.functions.json_check import inspect

    assert inspect("[" * 60_000) == (False, None)
    assert inspect("[" * 60_000 + "]" * 60_000) == (False, None)


def test_times_beyond_a_timestamp_are_null(spark):
    from tradeloom.functions.columns import epoch_ms_to_timestamp

    df = spark.createDataFrame([(1 << 62,), (0,), (-(1 << 62),)], "t long")
    assert [r[0] for r in df.select(epoch_ms_to_timestamp("t").isNull()).collect()] == [True, False, True]


def test_text_that_spells_a_number_after_nul_stays_text():
    # Made-up message whose symbol starts with a NUL character.
    from tradeloom.functions.json_check import inspect
    assert inspect('{"data": [{"s": "\\u0000NaN", "p": 1}], "type": "trade"}') == (True, None)
    assert inspect('{"data": [{"s": "\\u0000NaN", "p": NaN}], "type": "trade"}')[1].count('"\\u0000NaN"') == 1


def test_deep_members_that_are_not_read_do_not_refuse_a_message(spark):
    from pyspark.sql import functions as F

    from tradeloom.operators import envelopes
    deep = "[" * 1500 + "]" * 1500
    good = '"data":[{"c":null,"p":1.5,"s":"\\u0000NaN","t":1,"v":2.0}],"type":"trade"'
    frames = spark.createDataFrame([(1, "{" + good + ',"note":' + deep + "}"), (2, "{" + good + "}")], "frame_id long, raw string")
    frames = frames.withColumn("received_at", F.current_timestamp())
    kept = envelopes.conform_envelopes(envelopes.parse_frames(frames)).collect()
    assert len(kept) == 2 and {r.data[0].s for r in kept} == {"\0NaN"}
