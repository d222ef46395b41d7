"""Messages that name the version of their schema.

Such a payload is a zero byte, the schema's id in four bytes, and an Avro datum written under that schema. Readers
bring every message to the newest schema, so old and new writers can share a topic.
"""

from __future__ import annotations

import json
import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tradeloom.functions.avro_codec import AvroDecodeError
from tradeloom.functions.avro_schema import read_value, resolve, spark_type, write_value
from tradeloom.operators.trades import rename_trade_columns
from tradeloom.session import ship_package

HEADER_BYTES = 5


def read_message(value: bytes | None, schemas: dict[int, dict], newest: dict) -> tuple[str, int | None, dict | None]:
    """(status, schema id, message) of one payload."""
    if value is None:
        return "null_value", None, None
    if len(value) < HEADER_BYTES or value[0]:
        return "no_schema_id", None, None
    version = struct.unpack_from(">I", value, 1)[0]
    if version not in schemas:
        return "unknown_schema_id", version, None
    try:
        return "ok", version, resolve(read_value(schemas[version], value, HEADER_BYTES)[0], newest)
    except (AvroDecodeError, RecursionError):
        return "undecodable", version, None


def decode_versioned(records: DataFrame, schemas: dict[int, str], newest: int) -> DataFrame:
    """``records`` with ``status``, ``schema_id`` and ``message``, each payload read with the schema that its id names.

    ``schemas`` maps ids to Avro schemas as JSON text; ``newest`` is the id of the schema that messages are brought to.
    Status is ``ok``, or why there is no message: ``null_value``, ``no_schema_id``, ``unknown_schema_id``, ``undecodable``.
    """
    ship_package()
    parsed = {version: json.loads(text) for version, text in schemas.items()}
    kind = spark_type(parsed[newest])
    arrow = to_arrow_type(kind)

    def run(batches):
        for batch in batches:
            read = [read_message(value, parsed, parsed[newest]) for value in batch.column("value").to_pylist()]
            status, version, message = zip(*read) if read else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(status, pa.string()), pa.array(version, pa.int64()), pa.array(message, arrow)],
                [*batch.schema.names, "status", "schema_id", "message"])

    added = [T.StructField("status", T.StringType()), T.StructField("schema_id", T.LongType()), T.StructField("message", kind)]
    return records.mapInArrow(run, T.StructType([*records.schema.fields, *added]))


def encode_versioned(messages: DataFrame, schemas: dict[int, str]) -> DataFrame:
    """Replace ``schema_id`` and ``message`` by ``value``, the payload under that schema."""
    ship_package()
    parsed = {version: json.loads(text) for version, text in schemas.items()}
    kept = [f for f in messages.schema.fields if f.name not in ("schema_id", "message")]

    def run(batches):
        for batch in batches:
            values = []
            for version, message in zip(batch.column("schema_id").to_pylist(), batch.column("message").to_pylist()):
                out = bytearray(struct.pack(">bI", 0, version))
                write_value(parsed[version], message, out)
                values.append(bytes(out))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(values, pa.binary())],
                                             [*[f.name for f in kept], "value"])

    return messages.mapInArrow(run, T.StructType([*kept, T.StructField("value", T.BinaryType())]))


def versioned_trades(decoded: DataFrame) -> DataFrame:
    """One row per trade of the readable messages; fields that newer schemas add follow the usual ones."""
    trades = decoded.where("status = 'ok'").select(
        "partition", "offset", F.posexplode("message.data").alias("pos", "trade"), F.col("schema_id").cast("int").alias("schema_id"))
    renamed = rename_trade_columns(trades.select("partition", "offset", "pos", "schema_id", "trade.*"))
    usual = ["partition", "offset", "pos", "schema_id", "symbol", "trade_conditions", "price", "volume", "trade_timestamp"]
    return renamed.select(*usual, *[c for c in renamed.columns if c not in usual])


def versioned_quarantine(decoded: DataFrame) -> DataFrame:
    """Records without a readable message, with the reason."""
    return decoded.where("status != 'ok'").select("partition", "offset", "schema_id", F.col("status").alias("reason"), "value")
