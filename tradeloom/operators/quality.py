"""The consumer's checks on log messages: envelope, trades and outcomes.

A message (decoded as Avro, else parsed as JSON) must be an object holding
``data``. Each element of ``data`` is valid when it is an object holding
``s``, ``p``, ``v`` and ``t``, with ``p`` and ``v`` convertible to double
and ``t`` to a 64-bit integer. There are no range checks.

Outcome classes per message:

* ``ok``: every element valid, or none at all;
* ``trade_error``: at least one invalid element (text ``data`` counts one
  per character, object ``data`` one per key);
* ``bad_envelope``: not an object, or no ``data`` key;
* ``undecodable``: neither Avro nor JSON;
* ``aborted``: ``data``, or one of its elements, is null, a number or a
  boolean; trades before that element are still emitted.

Only ``ok`` and ``trade_error`` messages reach the consumer's counters.
Message-level classes are computed on the arrays before exploding, so the
whole audit is one narrow stage after the decode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions import json_values as J
from tradeloom.functions.columns import format_trade_line

OK = "ok"
TRADE_ERROR = "trade_error"
BAD_ENVELOPE = "bad_envelope"
UNDECODABLE = "undecodable"
ABORTED = "aborted"

MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
NOT_OBJECT = "not_object"

REQUIRED = ("s", "p", "v", "t")


def container_kind(v: Column) -> Column:
    """OBJECT, ARRAY, or the scalar kind of a parsed value, without rendering
    the nested schema of a container."""
    return F.when(J.members(v).isNotNull(), F.lit("OBJECT")).when(
        J.elements(v).isNotNull(), F.lit("ARRAY")
    ).otherwise(J.value_kind(v))


def element_reason(e: Column, k: Column | None = None) -> Column:
    """Why a JSON element is not a valid trade; null when it is valid.

    ``k`` is the element's ``container_kind`` when already known.
    """
    k = container_kind(e) if k is None else k
    present = F.lit(True)
    for name in REQUIRED:
        present = present & J.has_field(e, name)
    converts = (
        J.as_double(J.field(e, "p")).isNotNull()
        & J.as_double(J.field(e, "v")).isNotNull()
        & J.as_long(J.field(e, "t")).isNotNull()
    )
    return (
        F.when(k != "OBJECT", F.lit(NOT_OBJECT))
        .when(~present, F.lit(MISSING_KEY))
        .when(~F.coalesce(converts, F.lit(False)), F.lit(BAD_VALUE))
    )


def coerce_trade(e: Column) -> Column:
    """Type one JSON trade as the consumer does: ``symbol``, ``price``,
    ``volume``, ``timestamp`` and ``conditions``.

    Absent keys default to ``''``, 0.0, 0.0, 0 and null; present values are
    converted like ``float()`` / ``int()`` (null when they do not convert).
    After validation no default is ever needed; they matter only when this
    is used on its own.
    """
    def present(name):
        return J.has_field(e, name)

    c = J.field(e, "c")
    return F.struct(
        F.when(present("s"), J.as_text(J.field(e, "s"))).otherwise(F.lit("")).alias("symbol"),
        F.when(present("p"), J.as_double(J.field(e, "p"))).otherwise(F.lit(0.0)).alias("price"),
        F.when(present("v"), J.as_double(J.field(e, "v"))).otherwise(F.lit(0.0)).alias("volume"),
        F.when(present("t"), J.as_long(J.field(e, "t"))).otherwise(F.lit(0).cast("long")).alias("timestamp"),
        F.when(J.kind(c) == "ARRAY", J.as_text_array(c)).alias("conditions"),
    )


def check_envelope(decoded: DataFrame) -> DataFrame:
    """Add ``envelope_ok``: the document is an object holding ``data``
    (``type`` is not required). Avro messages always pass."""
    ok = (F.col("format") == "avro") | ((F.col("format") == "json") & J.has_field("doc_v", "data"))
    return decoded.withColumn("envelope_ok", F.coalesce(ok, F.lit(False)))


def coerce_trades(elements: DataFrame, element: str = "element_v") -> DataFrame:
    """Type a column of JSON trades (VARIANT) as the consumer does, with
    defaults for absent keys; see ``coerce_trade``."""
    typed = coerce_trade(F.col(element))
    return elements.select(*[c for c in elements.columns if c != element],
                           *[typed[name].alias(name) for name in ("symbol", "price", "volume", "timestamp",
                                                                  "conditions")])


def analyze_messages(decoded: DataFrame) -> DataFrame:
    """Per message: ``outcome``, ``n_valid``, ``n_invalid``, ``abort_pos`` and
    ``elements`` (one struct per element of array ``data``, with its reason).

    ``decoded`` is the output of ``payloads.decode_with_fallback``. Every
    intermediate array is its own projection, so each element is classified
    once.
    """
    fmt = F.col("format")
    staged = decoded.withColumn("_data", J.field("doc_v", "data")).withColumn("_els", J.elements("_data"))
    staged = staged.withColumn("_kinds", F.transform("_els", container_kind)).withColumn(
        "_kd",
        F.when(F.col("_els").isNotNull(), F.lit("ARRAY"))
        .when(J.members("_data").isNotNull(), F.lit("OBJECT"))
        .otherwise(J.value_kind("_data")),
    )
    staged = staged.withColumn(
        "_reasons",
        F.transform(F.arrays_zip("_els", "_kinds"), lambda z: element_reason(z["_els"], z["_kinds"])),
    )
    kd = F.col("_kd")

    typed_type = schemas.WIRE_TRADE.simpleString()
    avro_items = F.transform(
        F.col("data"),
        lambda t: F.struct(t.alias("typed"), F.lit(None).cast("variant").alias("json"),
                           F.lit(None).cast("string").alias("reason")),
    )
    json_items = F.transform(
        F.arrays_zip("_els", "_reasons"),
        lambda z: F.struct(F.lit(None).cast(typed_type).alias("typed"), z["_els"].alias("json"),
                           z["_reasons"].alias("reason")),
    )
    items = F.when(fmt == "avro", avro_items).when((fmt == "json") & (kd == "ARRAY"), json_items)

    abort_at = F.array_position(F.transform("_kinds", J.is_scalar_abort), True)
    n_invalid_array = F.size(F.filter("_reasons", lambda r: r.isNotNull()))
    n_chars = F.length(F.try_variant_get("_data", "$", "string"))
    n_keys = F.size(J.members("_data"))

    outcome = (
        F.when(fmt == "avro", F.lit(OK))
        .when(fmt != "json", F.lit(UNDECODABLE))
        .when(F.col("_data").isNull(), F.lit(BAD_ENVELOPE))
        .when(J.is_scalar_abort(kd), F.lit(ABORTED))
        .when((kd == "ARRAY") & (abort_at > 0), F.lit(ABORTED))
    )
    json_invalid = (
        F.when(kd == "ARRAY", n_invalid_array)
        .when(kd == "STRING", n_chars)
        .when(kd == "OBJECT", n_keys)
    )
    json_total = F.when(kd == "ARRAY", F.size("_els")).otherwise(json_invalid)
    n_invalid = F.when(fmt == "avro", F.lit(0)).otherwise(json_invalid)
    n_total = F.when(fmt == "avro", F.size("data")).otherwise(json_total)

    staged = staged.select(
        "partition", "offset", "timestamp", "format",
        outcome.alias("outcome"), n_invalid.alias("_n_invalid"), n_total.alias("_n_total"),
        F.when(abort_at > 0, abort_at - 1).cast("int").alias("abort_pos"),
        items.alias("elements"),
    )
    final_outcome = F.coalesce(
        F.col("outcome"), F.when(F.col("_n_invalid") > 0, F.lit(TRADE_ERROR)).otherwise(F.lit(OK))
    )
    counted = F.col("outcome").isNull() | F.col("outcome").isin(OK, TRADE_ERROR)
    return staged.select(
        "partition", "offset", "timestamp", "format",
        final_outcome.alias("outcome"),
        F.when(counted, F.col("_n_total") - F.col("_n_invalid")).cast("int").alias("n_valid"),
        F.when(counted, F.col("_n_invalid")).cast("int").alias("n_invalid"),
        "abort_pos",
        "elements",
    )


def message_elements(analyzed: DataFrame) -> DataFrame:
    """One row per element of array ``data``, checked and converted.

    ``before_abort`` is false from an aborting element onwards.
    """
    exploded = analyzed.select(
        "partition", "offset", "outcome", "abort_pos",
        F.posexplode("elements").alias("pos", "item"),
    )
    typed = F.col("item.typed")
    e = F.col("item.json")
    is_typed = typed.isNotNull()
    reason = F.col("item.reason")
    coerced = coerce_trade(e)
    return exploded.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "outcome",
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        (F.col("abort_pos").isNull() | (F.col("pos") < F.col("abort_pos"))).alias("before_abort"),
        F.when(is_typed, typed.s).otherwise(coerced.symbol).alias("symbol"),
        F.when(is_typed, typed.p).otherwise(coerced.price).alias("price"),
        F.when(is_typed, typed.v).otherwise(coerced.volume).alias("volume"),
        F.when(is_typed, typed.t).otherwise(coerced.timestamp).alias("timestamp"),
        F.when(is_typed, typed.c).otherwise(coerced.conditions).alias("conditions"),
        F.when(is_typed, F.to_json(typed, {"ignoreNullFields": "false"})).otherwise(
            J.restore_nonfinite(F.to_json(e))).alias("element"),
    )


VALIDATION_COLUMNS = ["partition", "offset", "pos", "is_valid", "reason"]
AUDIT_COLUMNS = ["partition", "offset", "pos", "symbol", "price", "volume", "timestamp", "conditions"]


def validate_trades(elements: DataFrame) -> DataFrame:
    return elements.select(*VALIDATION_COLUMNS)


def valid_trades(elements: DataFrame) -> DataFrame:
    """The trades the consumer emits, including those before an aborting element."""
    return elements.where(F.col("is_valid") & F.col("before_abort")).select(*AUDIT_COLUMNS)


def trade_rejects(elements: DataFrame) -> DataFrame:
    """Invalid trades of handled messages (and of aborted ones, before the abort)."""
    return elements.where(
        ~F.col("is_valid") & F.col("before_abort") & F.col("outcome").isin(TRADE_ERROR, ABORTED)
    ).select("partition", "offset", "pos", "element", "reason")


def split_rejects(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trades, rejects): complementary outputs, so an invalid trade is
    reported while its valid siblings go on."""
    return valid_trades(elements), trade_rejects(elements)


def message_outcome(analyzed: DataFrame) -> DataFrame:
    return analyzed.select("partition", "offset", "outcome", "n_valid", "n_invalid")


def consumer_metrics(outcomes: DataFrame, processing_seconds: Column | None = None) -> DataFrame:
    """The consumer's counters: handled messages, failed messages, last
    processing time and mean processing seconds per handled message."""
    handled = F.count_if(F.col("outcome").isin(OK, TRADE_ERROR))
    total = processing_seconds if processing_seconds is not None else F.lit(None).cast("double")
    return outcomes.agg(
        handled.alias("messages_processed"),
        F.count_if(F.col("outcome") == TRADE_ERROR).alias("errors"),
    ).select(
        "messages_processed", "errors",
        F.current_timestamp().alias("last_processed"),
        (total / F.greatest(F.col("messages_processed"), F.lit(1))).alias("processing_time"),
    )


def trade_lines(audit: DataFrame) -> DataFrame:
    """The consumer's readable line per valid trade."""
    return audit.select("partition", "offset", "pos", format_trade_line().alias("line"))
