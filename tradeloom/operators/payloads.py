"""Decode and encode the binary payloads of the message log.

Spark's ``from_avro`` / ``to_avro`` are used when the Avro data source is
loaded; otherwise payloads are converted by the fixed-schema codec in
``tradeloom.functions.avro_codec`` inside Arrow-batched tasks
(``mapInArrow``), one pass over the column, with no shuffle and no row
through the driver.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom import schemas
from tradeloom.functions import json_values as J
from tradeloom.functions.avro_codec import decode_column, encode_column
from tradeloom.functions.columns import epoch_ms_to_timestamp
from tradeloom.functions.json_check import inspect
from tradeloom.session import ship_package

STATUS_OK = "ok"


class UndecodablePayload(ValueError):
    """Raised in fail-fast mode for the first payload that does not decode."""


def distinct_records(log: DataFrame, topic: str | None = schemas.TRADE_TOPIC) -> DataFrame:
    """One row per log record ``(topic, partition, offset)``.

    A landed log may hold a record more than once as identical rows; the
    topic filter reaches the Parquet scan before the de-duplicating shuffle.
    """
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    return log.dropDuplicates(["topic", "partition", "offset"])


def _decode_batches(fail_fast: bool):
    def run(batches):
        for batch in batches:
            values = batch.column("value").to_pylist()
            status, data, kind = decode_column(values)
            if fail_fast and "undecodable" in status:
                raise UndecodablePayload("payload is not a trade message datum")
            checks = [inspect(v) if s != STATUS_OK else (False, None) for s, v in zip(status, values)]
            columns = list(batch.columns) + [
                pa.array(status, pa.string()), data, pa.array(kind, pa.string()),
                pa.array([c[0] for c in checks], pa.bool_()), pa.array([c[1] for c in checks], pa.string()),
            ]
            names = list(batch.schema.names) + ["avro_status", "data", "type", "json_text", "json_marked"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def decode_avro(records: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Add ``avro_status`` (ok / null_value / undecodable), ``data`` and ``type``,
    ``json_text`` (the payload is not Avro but exactly one JSON document) and
    ``json_marked`` (that document with its non-finite numbers marked, if any).

    In ``FAILFAST`` mode the job fails on the first undecodable payload.
    Only the needed columns should be selected before this step: column
    pruning does not pass through a Python stage.
    """
    ship_package()
    if native_avro(records.sparkSession):
        return _decode_native(records, mode)
    out_schema = T.StructType(
        list(records.schema.fields)
        + [
            T.StructField("avro_status", T.StringType(), True),
            T.StructField("data", schemas.TRADE_DATA, True),
            T.StructField("type", T.StringType(), True),
            T.StructField("json_text", T.BooleanType(), True),
            T.StructField("json_marked", T.StringType(), True),
        ]
    )
    return records.mapInArrow(_decode_batches(mode.upper() == "FAILFAST"), out_schema)


_NATIVE: dict = {}


def native_avro(spark) -> bool:
    """Whether Spark's own Avro functions are loaded (probed once per session)."""
    key = id(spark)
    if key not in _NATIVE:
        try:
            from pyspark.sql.avro.functions import from_avro

            spark.range(1).select(from_avro(F.lit(None).cast("binary"), schemas.TRADE_MESSAGE_AVSC)).collect()
            _NATIVE[key] = True
        except Exception:
            _NATIVE[key] = False
    return _NATIVE[key]


def _decode_native(records: DataFrame, mode: str) -> DataFrame:
    """The same columns with ``from_avro``; the JSON check still runs in Arrow batches."""
    from pyspark.sql.avro.functions import from_avro

    from tradeloom.functions.json_check import flag_batches

    # A corrupt record decodes to null or to a struct of nulls; every message has a type.
    msg = from_avro(F.col("value"), schemas.TRADE_MESSAGE_AVSC, {"mode": mode.upper()})
    decoded = records.withColumn("_msg", msg)
    status = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("_msg.type").isNull(), F.lit("undecodable")).otherwise(F.lit(STATUS_OK)))
    decoded = decoded.select(*records.columns, status.alias("avro_status"),
                             F.col("_msg.data").alias("data"), F.col("_msg.type").alias("type"))
    schema = T.StructType(decoded.schema.fields + [
        T.StructField("json_text", T.BooleanType(), True), T.StructField("json_marked", T.StringType(), True),
    ])
    flagged = decoded.mapInArrow(flag_batches("value", "json_text", "json_marked"), schema)
    is_avro = F.col("avro_status") == STATUS_OK
    return flagged.withColumn("json_text", ~is_avro & F.col("json_text")).withColumn(
        "json_marked", F.when(~is_avro, F.col("json_marked")))


def decoded_messages(records: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Records whose payload is a trade message datum, with ``data`` and ``type``."""
    decoded = decode_avro(records.select("partition", "offset", "timestamp", "value"), mode)
    return decoded.where(F.col("avro_status") == STATUS_OK).drop("avro_status", "value", "json_text", "json_marked")


def set_aside(decoded: DataFrame) -> DataFrame:
    """The records of ``decode_avro`` that need attention, kept whole, with the ``reason``:
    no payload, not a trade message datum, or a trade whose time no timestamp can hold."""
    bad_time = F.exists("data", lambda trade: epoch_ms_to_timestamp(trade["t"]).isNull())
    reason = F.when(F.col("avro_status") != STATUS_OK, F.col("avro_status")).when(bad_time, F.lit("time_out_of_range"))
    return decoded.select("partition", "offset", "timestamp", "value", reason.alias("reason")).where("reason is not null")


def log_quarantine(records: DataFrame) -> DataFrame:
    """Records of the log that the ingest sets aside, with the reason."""
    return set_aside(decode_avro(records.select("partition", "offset", "timestamp", "value")))


def envelope_json(data="data", kind="type") -> F.Column:
    """A decoded message as JSON text, null fields written out and NaN and Infinity as numbers."""
    text = F.to_json(
        F.struct(F.col(data).alias("data"), F.col(kind).alias("type")) if isinstance(data, str)
        else F.struct(data.alias("data"), kind.alias("type")),
        {"ignoreNullFields": "false"},
    )
    return F.regexp_replace(text, r'"([pv])":"(NaN|-?Infinity)"', r'"$1":$2')


def avro_to_json(records: DataFrame) -> DataFrame:
    """JSON text of every decodable payload, keeping null fields."""
    return decoded_messages(records).select("partition", "offset", envelope_json().alias("json"))


def decode_with_fallback(records: DataFrame) -> DataFrame:
    """Classify payloads as avro, json or none and keep the parsed document.

    Adds ``format``, ``doc`` (JSON text) and, for JSON payloads, ``doc_v``
    (the parsed VARIANT); Avro payloads keep their typed ``data`` and ``type``.
    A payload that is valid UTF-8 text holding one JSON document is json.
    """
    decoded = decode_avro(records.select("partition", "offset", "timestamp", "value"))
    text = F.try_validate_utf8(F.col("value").cast("string"))
    is_avro = F.col("avro_status") == STATUS_OK
    text = F.coalesce(F.col("json_marked"), text)
    with_json = decoded.withColumn("doc_v", F.when(~is_avro & F.col("json_text"), J.parse(text)))
    fmt = F.when(is_avro, "avro").when(F.col("doc_v").isNotNull(), "json").otherwise("none")
    return with_json.select(
        "partition",
        "offset",
        "timestamp",
        fmt.alias("format"),
        F.when(is_avro, envelope_json()).otherwise(J.restore_nonfinite(F.to_json("doc_v"))).alias("doc"),
        "doc_v",
        "data",
        "type",
    )


def _encode_batches(batches):
    for batch in batches:
        values = encode_column(batch.column("data"), batch.column("type").to_pylist())
        keep = [batch.column(i) for i, n in enumerate(batch.schema.names) if n not in ("data", "type")]
        names = [n for n in batch.schema.names if n not in ("data", "type")]
        yield pa.RecordBatch.from_arrays(keep + [pa.array(values, pa.binary())], names=names + ["value"])


def encode_avro(envelopes: DataFrame) -> DataFrame:
    """Replace ``data`` and ``type`` by ``value``, the bare Avro datum."""
    ship_package()
    keep = [f for f in envelopes.schema.fields if f.name not in ("data", "type")]
    if native_avro(envelopes.sparkSession):
        from pyspark.sql.avro.functions import to_avro

        datum = to_avro(F.struct("data", "type"), schemas.TRADE_MESSAGE_AVSC)
        return envelopes.select(*[f.name for f in keep], datum.alias("value"))
    out_schema = T.StructType(keep + [T.StructField("value", T.BinaryType(), True)])
    return envelopes.mapInArrow(_encode_batches, out_schema)
