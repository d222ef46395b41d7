"""Whether a text is exactly one JSON document, and a Spark-readable form of
documents that hold non-finite numbers.

Spark's ``try_parse_json`` stops after the first complete value and ignores
whatever follows it (``{"a":1} x`` parses), and it rejects the bare
``NaN`` / ``Infinity`` / ``-Infinity`` literals that the feed's JSON may
carry. The parsers therefore first ask this check, which runs inside
Arrow-batched tasks. For a document with non-finite numbers it returns the
same document with each such number written as a marker string
(``NONFINITE_PREFIX`` + literal), which the JSON value helpers read back as
the number.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa

# Long enough that no text of a message is taken for a number.
NONFINITE_PREFIX = "\u0000non-finite number 5d0c2b7e91fa4c38:"
# Spark's parser refuses documents nested about this deep.
DEEPEST = 900


def _mark(value):
    if isinstance(value, float) and not math.isfinite(value):
        literal = "NaN" if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity")
        return NONFINITE_PREFIX + literal
    if isinstance(value, list):
        return [_mark(v) for v in value]
    if isinstance(value, dict):
        return {k: _mark(v) for k, v in value.items()}
    return value


def inspect(text) -> tuple[bool, str | None]:
    """(is exactly one JSON document, marked text when it holds NaN or Infinity)."""
    if text is None:
        return False, None
    if isinstance(text, (bytes, bytearray)):
        try:
            text = bytes(text).decode("utf-8")
        except UnicodeDecodeError:
            return False, None
    try:
        doc = json.loads(text)
        if isinstance(doc, dict) and text.count("[") + text.count("{") > DEEPEST:
            # Only these members of a message are read, so others may be nested as deep as they like.
            read = {k: doc[k] for k in ("data", "type") if k in doc}
            if len(read) < len(doc):
                return True, json.dumps(_mark(read))
        if "NaN" in text or "Infinity" in text:
            marked = _mark(doc)
            if marked != doc or isinstance(doc, float):
                return True, json.dumps(marked)
    except (ValueError, RecursionError):
        # Not JSON, or nested too deeply to be a message.
        return False, None
    return True, None


def flag_batches(source: str, flag: str, marked: str):
    """A ``mapInArrow`` function adding ``flag`` (one document) and ``marked``
    (the marked text, or null) for column ``source``."""
    def run(batches):
        for batch in batches:
            results = [inspect(v) for v in batch.column(source).to_pylist()]
            flags = pa.array([r[0] for r in results], pa.bool_())
            texts = pa.array([r[1] for r in results], pa.string())
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [flags, texts],
                                             names=batch.schema.names + [flag, marked])

    return run
