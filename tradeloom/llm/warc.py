"""WARC archives of web pages: writing them, and reading them back in parallel.

An archive file is cut wherever the bytes that open a record occur, which any number of
tasks can do. Such bytes may also stand inside a page. Every piece is therefore only
a candidate, from which its header tells where the next record must begin. Following these
links from the start of the file, by pointer jumping, leaves the true records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.joins import BROADCAST_ROW_LIMIT, has_at_most
from tradeloom.sources.sinks import materialize

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
RECORDS_PER_FILE = 100_000

FIELDS = ("page_id string, record_type string, payload_digest string, payload_bytes long, refers_to string, whole boolean")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text in upper-case base 32, as WARC headers have it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record of WARC files below ``path``.

    Of equal payloads, empty ones included, the rows with the smallest page id become
    responses and the others revisits that refer to it. A null html is empty.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    groups = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("size")).where("size > 1")
    groups = materialize(groups, "equal-pages")
    if has_at_most(groups, BROADCAST_ROW_LIMIT):
        known = pages.join(F.broadcast(groups), "digest", "left")
    else:
        # Pages that are copied very often stay where they are; fewer than 1000 can hold a thousandth of all rows.
        hot = groups.where(F.col("size") > groups.agg(F.sum("size")).first()[0] / 1000)
        known = pages.join(F.broadcast(hot), "digest").unionByName(
            pages.join(F.broadcast(hot), "digest", "left_anti").join(groups, "digest", "left")
        )
    revisit = F.coalesce(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first_id")),
        )).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block,
    )
    # The text writer ends each record with the two line breaks that close a WARC record.
    known.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*)", head)
    return found[1] if found else None


def parse_record(piece: bytes) -> tuple[int, tuple]:
    """Length of a record without its first line, or -1, and its ``FIELDS``; ``whole`` is false where ``piece`` ends early."""
    head, gap, rest = piece.partition(b"\r\n\r\n")
    size = field(head, b"Content-Length")
    if not gap or size is None or not size.isdigit():
        return -1, (None,) * 5 + (False,)
    block = rest[:int(size)]
    page = re.fullmatch(rb"<urn:page:(.*)>", field(head, b"WARC-Record-ID") or b"")
    refers = re.fullmatch(rb"<urn:page:(.*)>", field(head, b"WARC-Refers-To") or b"")
    kind = (field(head, b"WARC-Type") or b"").decode("utf-8", "replace")
    http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "revisit":
        digest = (field(head, b"WARC-Payload-Digest") or b"").decode("utf-8", "replace").removeprefix("sha1:")
        length = int(field(http, b"Content-Length") or 0)
    else:
        digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    text = lambda found: found[1].decode("utf-8", "replace") or None if found else None
    return len(head) + 4 + int(size) + 4, (text(page), kind, digest, length, text(refers), len(block) == int(size))


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between the record openings of all files: (file, split, value)."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"),
    )


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """Pieces of a task with their place in their split of the file."""
    place, last = 0, None
    for batch in batches:
        for file, split, value in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "value"))):
            place, last = (place + 1 if last == (file, split) else 0), (file, split)
            yield file, split, place, value


def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    names = ["file", "split", "place", "size", "length", *[f.split()[0] for f in FIELDS.split(", ")]]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    for file, split, place, value in numbered(batches):
        length, fields = parse_record(value)
        rows.append((file, split, place, len(value), length, *fields))
        if len(rows) == 5000:
            yield batch()
            rows = []
    if rows:
        yield batch()


def reachable(start: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which of the ascending ``start`` offsets a chain from the first one visits.

    Each round follows twice as many links at once, so that the rounds
    grow with the logarithm of the chain.
    """
    size = len(start)
    jump = np.searchsorted(start, successor)
    jump[(jump < size) & (start[np.minimum(jump, size - 1)] != successor)] = size
    jump = np.append(np.where(successor > start, jump, size), size)
    seen = np.zeros(size + 1, bool)
    seen[0] = True
    while True:
        more = seen.copy()
        more[jump[seen]] = True
        if (more == seen).all() and (jump[jump] == jump).all():
            return seen[:size]
        seen, jump = more, jump[jump]


def follow(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark the pieces of one file that open a record, and number the record each piece belongs to."""
    rows = rows.sort_values(["split", "place"], ignore_index=True)
    begin = np.cumsum(rows["size"].to_numpy() + len(MAGIC)) - rows["size"].to_numpy() - 2 * len(MAGIC)
    rows["opens"] = False
    true = np.flatnonzero(begin >= 0)
    if len(true) and begin[true[0]] == 0:
        length = rows["length"].to_numpy()[true]
        after = np.where(length >= 0, begin[true] + len(MAGIC) + length, -1)
        rows.loc[true, "opens"] = reachable(begin[true], after)
    rows["record"] = rows["opens"].cumsum()
    return rows


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The true records of all WARC files below ``path``.

    Returns ``page_id``, ``record_type``, ``payload_digest`` and ``payload_bytes`` (recomputed from
    the payload of responses), and ``refers_to``. A file that does not start with
    a record has none, and a damaged record ends its file.
    """
    found = pieces(spark, path).mapInArrow(
        candidates, f"file string, split long, place long, size long, length long, {FIELDS}"
    )
    marked = materialize(found.groupBy("file").applyInPandas(
        follow, f"file string, split long, place long, size long, length long, {FIELDS}, opens boolean, record long"
    ), "records")
    records = marked.where("opens and whole")
    cut = marked.where("opens and not whole").select("file", "record")
    if not cut.isEmpty():
        # Pages that contain the opening bytes were cut there: put their pieces together again.
        parts = marked.join(cut, ["file", "record"], "left_semi").select("file", "split", "place", "record")
        texts = pieces(spark, path).mapInArrow(number_pieces, "file string, split long, place long, value binary")
        joined = texts.join(parts, ["file", "split", "place"]).groupBy("file", "record").applyInPandas(rejoin, FIELDS)
        records = records.select(joined.columns).unionByName(joined.where("whole"))
    return records.select(F.col("page_id").cast("long").alias("page_id"), "record_type", "payload_digest", "payload_bytes",
                          F.col("refers_to").cast("long").alias("refers_to"))


def number_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file", "split", "place", "value"]
    for row in numbered(batches):
        yield pa.RecordBatch.from_pylist([dict(zip(names, row))], pa.schema(
            [("file", pa.string()), ("split", pa.int64()), ("place", pa.int64()), ("value", pa.binary())]))


def rejoin(parts: pd.DataFrame) -> pd.DataFrame:
    """The record whose pieces these are."""
    parts = parts.sort_values(["split", "place"])
    return pd.DataFrame([parse_record(MAGIC.encode().join(parts["value"]))[1]], columns=[f.split()[0] for f in FIELDS.split(", ")])
