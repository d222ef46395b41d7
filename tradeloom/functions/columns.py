"""Column expressions shared by the jobs: time, ids, conditions and text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_DIGITS = r"[0-9](?:_?[0-9])*"
# Decimal text accepted for a price or volume: optional sign, digits with
# single underscores between them, optional fraction and exponent, or
# inf / infinity / nan in any case; surrounding white space allowed.
FLOAT_TEXT = (
    rf"(?U)^{_WS}*[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:inf|infinity|nan))" + rf"{_WS}*$"
)
# Integer text accepted for a trade time: optional sign and digits with
# single underscores between them; surrounding white space allowed.
INT_TEXT = rf"(?U)^{_WS}*[+-]?{_DIGITS}{_WS}*$"
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp, exactly (no detour through a double).

    Null where the time is beyond what a timestamp in microseconds can hold.
    """
    ms, most = col_of(c), (1 << 63) // 1000 - 1
    return F.when(ms.between(-most, most), F.timestamp_millis(ms))


def timestamp_to_epoch_ms(c) -> Column:
    return F.unix_millis(col_of(c))


def lag_ms(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    # % keeps the sign of the dividend, so this rounds toward zero.
    return ((micros - micros % 1000) / 1000).cast("long")


def price_volume(price="price", volume="volume") -> Column:
    """Price times volume: the quantity averaged per 15-second window."""
    return col_of(price) * col_of(volume)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col_of(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def key_uuid(*parts) -> Column:
    """A name-based (MD5, version 3 layout) UUID determined by ``parts`` alone.

    The parts are rendered as a JSON array of strings, so nulls and
    separators cannot make two different keys collide by text.
    """
    text = F.to_json(F.array(*[col_of(p).cast("string") for p in parts]))
    h = F.md5(text)
    variant_digit = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant_digit, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def canonical_uuid(c) -> Column:
    """UUID text in canonical lower-case 8-4-4-4-12 form, or null if not a UUID.

    Case and surrounding white space do not matter; braces, hyphens and a
    ``urn:uuid:`` prefix are accepted as in common UUID parsers. Text that
    is already canonical takes a single cheap pattern test.
    """
    low = F.lower(col_of(c))
    bare = F.regexp_replace(low, rf"(?U)^[\s\x{{1c}}-\x{{1f}}{{]+|[\s\x{{1c}}-\x{{1f}}}}]+$|urn:|uuid:|-", "")
    spaced = F.regexp_replace(bare, r"^([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})$",
                              "$1-$2-$3-$4-$5")
    checked = F.nullif(F.regexp_extract(spaced, CANONICAL_UUID, 0), F.lit(""))
    return F.when(low.rlike(CANONICAL_UUID), low).otherwise(checked)


def conditions_json(c) -> Column:
    """Trade conditions as JSON array text (null items kept), null for null."""
    arr = col_of(c)
    return F.when(arr.isNotNull(), F.to_json(arr))


# JSON text of an array of strings and nulls, or of null alone.
_SPACE = r"[ \t\r\n]*+"
_ITEM = r"""(?:null|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
CONDITIONS_TEXT = rf"^{_SPACE}(?:null|\[{_SPACE}(?:{_ITEM}{_SPACE}(?:,{_SPACE}{_ITEM}{_SPACE})*+)?+\]){_SPACE}$"


def is_conditions_text(c) -> Column:
    """Whether stored text is exactly what ``conditions_from_json`` reads; true for null."""
    return F.coalesce(col_of(c).rlike(CONDITIONS_TEXT), F.lit(True))


def conditions_from_json(c) -> Column:
    """Typed trade conditions from their stored JSON text; null for null."""
    return F.when(is_conditions_text(c), F.from_json(col_of(c), "array<string>"))


def conditions_to_text(c) -> Column:
    """Conditions joined by ", " for display; null when null, empty or all null."""
    present = F.filter(col_of(c), lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(present, ", "))


def double_text(c) -> Column:
    """A double as text that parses back to the same value."""
    return col_of(c).cast("string")


def format_trade_line(symbol="symbol", price="price", volume="volume", timestamp="timestamp",
               conditions="conditions") -> Column:
    """The consumer's readable line for one trade."""
    return F.concat(
        F.lit("Trade(symbol='"), F.coalesce(col_of(symbol), F.lit("None")),
        F.lit("', price="), F.coalesce(double_text(price), F.lit("None")),
        F.lit(", volume="), F.coalesce(double_text(volume), F.lit("None")),
        F.lit(", timestamp="), F.coalesce(col_of(timestamp).cast("string"), F.lit("None")),
        F.lit(", conditions="), F.coalesce(conditions_to_text(conditions), F.lit("None")),
        F.lit(")"),
    )


def float_from_text(c) -> Column:
    """Parse decimal text like Python's float(); null when it does not parse."""
    text = col_of(c)
    cleaned = F.lower(F.regexp_replace(strip_ws(text), "_", ""))
    unsigned = F.regexp_replace(cleaned, r"^[+-]", "")
    negative = cleaned.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    return F.when(
        text.rlike(FLOAT_TEXT),
        F.coalesce(special, cleaned.try_cast("double")),
    )


def long_from_text(c) -> Column:
    """Parse integer text like Python's int(), within 64 bits; else null."""
    text = col_of(c)
    cleaned = F.regexp_replace(strip_ws(text), "_", "")
    return F.when(text.rlike(INT_TEXT), cleaned.try_cast("long"))
