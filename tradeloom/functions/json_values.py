"""Expressions over parsed JSON documents (Spark's VARIANT type).

JSON text is parsed once with ``try_parse_json``; the helpers below ask a
parsed value for its kind, tell an absent key from a JSON null, and convert
values the way the trade consumer does (numbers, booleans as 1/0, and
decimal or integer text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.columns import col_of, float_from_text, long_from_text
from tradeloom.functions.json_check import NONFINITE_PREFIX

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_KINDS = INTEGER_KINDS + ("DECIMAL", "DOUBLE", "FLOAT")


# Marker strings that stand for the non-finite numbers (see json_check).
NONFINITE = {NONFINITE_PREFIX + literal: float(literal) for literal in ("NaN", "Infinity", "-Infinity")}


def parse(text) -> Column:
    """Parse JSON text; null when the text is not one JSON document."""
    return F.try_parse_json(col_of(text))


def nonfinite_number(v) -> Column:
    """The double a non-finite marker stands for; null for anything else."""
    s = F.try_variant_get(col_of(v), "$", "string")
    out = F.lit(None).cast("double")
    for marker, number in NONFINITE.items():
        out = F.when(s == F.lit(marker), F.lit(number)).otherwise(out)
    return F.when(kind(v) == "STRING", out)


def value_kind(v) -> Column:
    """``kind``, with a non-finite marker reported as the number it stands for."""
    return F.when(nonfinite_number(v).isNotNull(), F.lit("DOUBLE")).otherwise(kind(v))


def is_text(v) -> Column:
    """A JSON string (a non-finite marker is a number, not a string)."""
    return (kind(v) == "STRING") & nonfinite_number(v).isNull()


def restore_nonfinite(text) -> Column:
    """JSON text with each non-finite marker written back as its literal."""
    return F.regexp_replace(col_of(text), rf'"\\u0000{NONFINITE_PREFIX[1:]}(NaN|Infinity|-Infinity)"', "$1")


def kind(v) -> Column:
    """Kind of a parsed value: OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON null),
    or a number kind (BIGINT, DECIMAL, DOUBLE, ...); null for SQL NULL.

    Cheap for scalars; for containers prefer ``is_array`` / ``is_object``,
    which do not render a whole nested schema.
    """
    return F.substring_index(F.substring_index(F.schema_of_variant(col_of(v)), "<", 1), "(", 1)


def is_array(v) -> Column:
    return elements(v).isNotNull()


def is_object(v) -> Column:
    return members(v).isNotNull()


def is_number(k: Column) -> Column:
    return k.isin(*NUMBER_KINDS)


def is_scalar_abort(k: Column) -> Column:
    """JSON null, a number or a boolean: values the consumer cannot iterate or test."""
    return k.isin("VOID", "BOOLEAN", *NUMBER_KINDS)


def field(v, name: str) -> Column:
    """Member ``name`` of an object as a variant; SQL NULL when absent, a
    variant null when present as JSON null."""
    return F.variant_get(col_of(v), f"$.{name}", "variant")


def has_field(v, name: str) -> Column:
    return field(v, name).isNotNull()


def elements(v) -> Column:
    """Elements of a JSON array as array<variant>; null if not an array."""
    return F.try_variant_get(col_of(v), "$", "array<variant>")


def members(v) -> Column:
    """Members of a JSON object as map<string, variant>; null if not an object."""
    return F.try_variant_get(col_of(v), "$", "map<string,variant>")


def as_double(v) -> Column:
    """Convert like Python's float(): numbers, booleans (1.0 / 0.0) and decimal
    text; null when not convertible."""
    v = col_of(v)
    k = kind(v)
    return (
        F.when(is_number(k), F.try_variant_get(v, "$", "double"))
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
        .when(k == "STRING", F.coalesce(nonfinite_number(v), float_from_text(F.try_variant_get(v, "$", "string"))))
    )


def as_long(v) -> Column:
    """Convert like Python's int() within 64 bits: integers, other numbers
    truncated toward zero, booleans (1 / 0) and integer text; else null."""
    v = col_of(v)
    k = kind(v)
    return (
        F.when(is_number(k), F.try_variant_get(v, "$", "bigint"))
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("long"))
        .when(k == "STRING", long_from_text(F.try_variant_get(v, "$", "string")))
    )


def as_text(v) -> Column:
    """Strings as they are, JSON null as null, anything else as its JSON text."""
    v = col_of(v)
    k = kind(v)
    s = F.try_variant_get(v, "$", "string")
    return F.when((k == "STRING") & nonfinite_number(v).isNotNull(), F.substring(s, len(NONFINITE_PREFIX) + 1, 16)).when(
        k == "STRING", s
    ).when((k != "VOID") & v.isNotNull(), restore_nonfinite(F.to_json(v)))


def as_text_array(v) -> Column:
    """A JSON array as array<string> (see ``as_text``); null if not an array."""
    return F.transform(elements(v), as_text)
