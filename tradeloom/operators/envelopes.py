"""Feed frames to publishable envelopes: parse, keep complete envelopes and
apply the strict schema gate of the encoder.

The gate is strict: one ill-typed or incomplete trade rejects its whole
envelope. It is evaluated on the parsed JSON (VARIANT) with higher-order
array functions, one pass per frame and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tradeloom.functions import json_values as J
from tradeloom.functions.json_check import flag_batches
from tradeloom.session import ship_package

STAGE_NOT_JSON = "not_json"
STAGE_NO_ENVELOPE = "no_envelope"
STAGE_SCHEMA = "schema"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``doc``, the parsed frame; null when the text is not one JSON document.

    A repeated key keeps its last value (``spark.sql.variant.allowDuplicateKeys``).
    Text after the first JSON value makes the frame not JSON.
    """
    ship_package()
    schema = T.StructType(frames.schema.fields + [
        T.StructField("_one_doc", T.BooleanType(), True), T.StructField("_marked", T.StringType(), True),
    ])
    flagged = frames.mapInArrow(flag_batches("raw", "_one_doc", "_marked"), schema)
    text = F.coalesce(F.col("_marked"), F.col("raw"))
    return flagged.withColumn("doc", F.when(F.col("_one_doc"), J.parse(text))).drop("_one_doc", "_marked")


FIELDS = ("c", "p", "s", "t", "v")


def _fields(e: Column) -> Column:
    """Each trade field of one element as a variant, fetched once."""
    return F.struct(*[J.field(e, name).alias(name) for name in FIELDS])


def _kinds(f: Column) -> Column:
    """The kind of each fetched field, computed once."""
    return F.struct(*[J.kind(f[name]).alias(name) for name in FIELDS])


def _marker(v: Column, k: Column) -> Column:
    """The non-finite number a string field stands for (see json_check), or null."""
    s = F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
    out = F.lit(None).cast("double")
    for marker, number in J.NONFINITE.items():
        out = F.when(s == F.lit(marker), F.lit(number)).otherwise(out)
    return out


def _number_like(v: Column, k: Column) -> Column:
    return J.is_number(k) | (k == "BOOLEAN") | _marker(v, k).isNotNull()


def _conforming_trade(z: Column) -> Column:
    """An object whose p and v are numbers, s a string, t a whole number and c
    absent, null or an array of strings and nulls (only objects have fields,
    so the field tests also check that the element is an object)."""
    f, k = z["f"], z["k"]
    c_items = J.elements(f["c"])
    c_ok = f["c"].isNull() | (k["c"] == "VOID") | (
        c_items.isNotNull() & F.forall(c_items, lambda x: J.is_text(x) | (J.kind(x) == "VOID"))
    )
    return (
        F.coalesce(_number_like(f["p"], k["p"]), F.lit(False))
        & F.coalesce((k["s"] == "STRING") & _marker(f["s"], k["s"]).isNull(), F.lit(False))
        & F.coalesce(k["t"].isin(*J.INTEGER_KINDS) | (k["t"] == "BOOLEAN"), F.lit(False))
        & F.coalesce(_number_like(f["v"], k["v"]), F.lit(False))
        & c_ok
    )


def _typed_number(v: Column, k: Column) -> Column:
    return F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double")).when(
        k == "STRING", _marker(v, k)
    ).otherwise(F.try_variant_get(v, "$", "double"))


def _typed_long(v: Column, k: Column) -> Column:
    return F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("long")).otherwise(
        F.try_variant_get(v, "$", "bigint")
    )


def _typed_trade(z: Column) -> Column:
    f, k = z["f"], z["k"]
    return F.struct(
        F.when(k["c"] == "ARRAY", F.try_variant_get(f["c"], "$", "array<string>")).alias("c"),
        _typed_number(f["p"], k["p"]).alias("p"),
        F.try_variant_get(f["s"], "$", "string").alias("s"),
        _typed_long(f["t"], k["t"]).alias("t"),
        _typed_number(f["v"], k["v"]).alias("v"),
    )


def staged_frames(frames: DataFrame) -> DataFrame:
    """Frames with ``doc``, ``stage`` (null for frames that get published) and
    the envelope parts ``_data``, ``_type`` and ``_trades`` (each element's
    fields ``f`` and their kinds ``k``).

    Each part is its own projection, so every field of every element is
    fetched and classified once.
    """
    parsed = parse_frames(frames)
    parts = parsed.withColumn("_data", J.field("doc", "data")).withColumn("_type", J.field("doc", "type"))
    parts = parts.withColumn("_items", J.elements("_data"))
    parts = parts.withColumn("_f", F.transform("_items", _fields))
    parts = parts.withColumn("_trades", F.transform(
        "_f", lambda f: F.struct(f.alias("f"), _kinds(f).alias("k"))))
    conforming = F.coalesce(
        F.col("_items").isNotNull()
        & J.is_text("_type")
        & F.forall("_trades", _conforming_trade),
        F.lit(False),
    )
    stage = (
        F.when(F.col("doc").isNull(), F.lit(STAGE_NOT_JSON))
        .when(F.col("_data").isNull() | F.col("_type").isNull(), F.lit(STAGE_NO_ENVELOPE))
        .when(~conforming, F.lit(STAGE_SCHEMA))
    )
    return parts.drop("_f").withColumn("stage", stage)


def envelope_columns() -> list[Column]:
    """``data`` and ``type`` of a conforming staged frame, typed for the encoder."""
    return [
        F.transform("_trades", _typed_trade).alias("data"),
        F.try_variant_get("_type", "$", "string").alias("type"),
    ]


def project_envelope(frames: DataFrame) -> DataFrame:
    """Parsed frames that are envelopes (an object holding ``data`` and
    ``type``), keeping just those two parts; pings and notices drop out."""
    parsed = parse_frames(frames)
    keep = [c for c in frames.columns]
    return parsed.where(J.has_field("doc", "data") & J.has_field("doc", "type")).select(
        *keep, J.field("doc", "data").alias("data"), J.field("doc", "type").alias("type")
    )


def conform_envelopes(frames: DataFrame) -> DataFrame:
    """Published frames as typed envelopes: frame columns plus ``data`` and ``type``."""
    staged = staged_frames(frames)
    keep = [c for c in frames.columns]
    return staged.where(F.col("stage").isNull()).select(*keep, *envelope_columns())


def frame_quarantine(frames: DataFrame) -> DataFrame:
    """Frames that are not published, with the stage that stopped each."""
    staged = staged_frames(frames)
    return staged.where(F.col("stage").isNotNull()).select("frame_id", "stage")
