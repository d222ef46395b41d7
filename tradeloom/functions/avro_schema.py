"""Read and write Avro datums under a schema given as JSON, and bring them to a newer schema.

Per-record helpers for Arrow-batched tasks. They cover what message schemas here are made of: records, arrays,
unions, and null, boolean, long, double and string values.
"""

from __future__ import annotations

import struct

from pyspark.sql import types as T

from tradeloom.functions import avro_codec as codec

SPARK_TYPES = {"boolean": T.BooleanType(), "long": T.LongType(), "int": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def read_value(schema, buf: bytes, at: int) -> tuple:
    """The value that starts at ``at``, and where it ends."""
    end = len(buf)
    if isinstance(schema, list):
        branch, at = codec._read_long(buf, at, end)
        if not 0 <= branch < len(schema):
            raise codec.AvroDecodeError("bad union branch")
        return read_value(schema[branch], buf, at)
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        out = {}
        for field in schema["fields"]:
            out[field["name"]], at = read_value(field["type"], buf, at)
        return out, at
    if kind == "array":
        items: list = []
        while True:
            # A null takes no bytes, so only other items bound the count.
            count, at = codec._block_count(buf, at, end, 0 if schema["items"] == "null" else 1)
            if not count:
                return items, at
            for _ in range(count):
                item, at = read_value(schema["items"], buf, at)
                items.append(item)
    if kind == "null":
        return None, at
    if kind == "boolean":
        if at >= end or buf[at] > 1:
            raise codec.AvroDecodeError("bad boolean")
        return bool(buf[at]), at + 1
    readers = {"long": codec._read_long, "int": codec._read_long, "double": codec._read_double, "string": codec._read_string}
    if kind not in readers:
        return read_value(kind, buf, at)
    return readers[kind](buf, at, end)


def fits(schema, value) -> bool:
    """Whether ``value`` belongs to this branch of a union."""
    kind = schema["type"] if isinstance(schema, dict) else schema
    types = {"null": type(None), "array": list, "record": dict, "string": str, "boolean": bool, "double": float, "long": int, "int": int}
    return isinstance(value, types[kind])


def write_value(schema, value, out: bytearray) -> None:
    """Append ``value`` to ``out``; records take their fields by name."""
    if isinstance(schema, list):
        branch = next(i for i, s in enumerate(schema) if fits(s, value))
        codec._write_long(out, branch)
        return write_value(schema[branch], value, out)
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        for field in schema["fields"]:
            write_value(field["type"], value[field["name"]], out)
    elif kind == "array":
        if value:
            codec._write_long(out, len(value))
            for item in value:
                write_value(schema["items"], item, out)
        codec._write_long(out, 0)
    elif kind == "boolean":
        out.append(value)
    elif kind == "double":
        out += struct.pack("<d", value)
    elif kind == "string":
        codec._write_string(out, value)
    elif kind in ("long", "int"):
        codec._write_long(out, value)
    elif kind != "null":
        write_value(kind, value, out)


def resolve(value, reader):
    """``value`` with the fields of the ``reader`` schema: others are dropped, and absent ones take their default."""
    if value is None:
        return None
    if isinstance(reader, list):
        return resolve(value, next(s for s in reader if s != "null"))
    kind = reader["type"] if isinstance(reader, dict) else reader
    if kind == "array":
        return [resolve(item, reader["items"]) for item in value]
    if kind == "record":
        return {f["name"]: resolve(value[f["name"]], f["type"]) if f["name"] in value else f["default"] for f in reader["fields"]}
    return value


def spark_type(schema) -> T.DataType:
    """The Spark type that holds values of an Avro schema; a union may add null to one type."""
    if isinstance(schema, list):
        return spark_type(next(s for s in schema if s != "null"))
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in schema["fields"]])
    if kind == "array":
        return T.ArrayType(spark_type(schema["items"]))
    return SPARK_TYPES[kind] if isinstance(kind, str) else spark_type(kind)
