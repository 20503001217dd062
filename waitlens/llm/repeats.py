"""Remove long passages that occur more than once in a corpus.

A byte goes if a string of 400 bytes that covers it also starts anywhere else, in any document.

Rolling hashes cut every text at places that depend on nearby bytes only: each 400-byte window has an anchor, the place of
the smallest hash in its first part. Equal windows have their anchors at the same offset, so it is enough to compare
strings at fixed offsets around anchors, about one for every hundred bytes:

- The *core* lies in every window of an anchor. If it occurs nowhere else, none of these windows is repeated.
- The *span* contains every window of an anchor. If it occurs elsewhere, all of them are repeated.

Anchors with a repeated core but no repeated span sit near the ends of repeated passages. Their windows are split into
smaller ranges with cores and spans of their own, and at last into single windows. What goes through a shuffle shrinks from
round to round, and strings are compared by 64-bit hashes, never by pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.encoding import text_blocks
from waitlens.session import stored

#: Bytes per window, window starts that can share an anchor, and bytes per anchor hash.
PASSAGE, REACH, GRAM = 400, 256, 16
#: Window starts in a range, for the rounds after the first.
WIDTHS = (32, 1)
#: Bytes hashed at a time, with the context that anchors at the edges need.
SLICE, MARGIN = 1 << 18, 1024
RANGES = "key long, low long, high long, core long, span long"

_random = np.random.default_rng(6021023)
LETTERS = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D


def powers(base: int) -> np.ndarray:
    """1, base, base squared and so on modulo 2^64, as far as a slice needs them."""
    factors = np.full(SLICE + 2 * MARGIN + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any substrings of a slice of bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * POWERS[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * INVERSES[start]
        return value ^ (value >> np.uint64(32))


def anchors(hashes: Hashes, length: int) -> np.ndarray:
    """For each place, that of the smallest hash (the first of equal ones) among the ``REACH`` places from it on."""
    place = np.arange(length - GRAM + 1)
    mixed = hashes.of(place, place + GRAM) * np.uint64(0x9E3779B97F4A7C15)
    least = (mixed & ~np.uint64((1 << 20) - 1)) | place.astype(np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        step *= 2
    return (least & np.uint64((1 << 20) - 1)).astype(np.int64)


def slices(data: np.ndarray) -> Iterator[tuple[int, int, int, Hashes]]:
    """Slices of a long stretch of bytes: begin and end of what is its own, where its bytes begin, and their hashes."""
    for begin in range(0, len(data), SLICE):
        first = max(0, begin - MARGIN)
        yield begin, min(begin + SLICE, len(data)), first, Hashes(data[first:begin + SLICE + MARGIN])


def strings(hashes: Hashes, first: int, low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """Hashes of core and span for ranges of window starts (``low`` to ``high``) in texts from ``begin`` to ``end``.

    A span that leaves its text gets a negative hash, all others are made positive.
    """
    positive = np.uint64((1 << 63) - 1)
    core = hashes.of(high - first, low + PASSAGE - first) & positive
    whole = (low >= begin) & (high + PASSAGE <= end)
    a, b = np.where(whole, low, high) - first, np.where(whole, high, low) + PASSAGE - first
    span = (hashes.of(a, b) & positive).astype(np.int64)
    return core.astype(np.int64), np.where(whole, span, -1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a column and where each text starts, with the end as last entry."""
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def ranges_batch(key, low, high, core, span) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, low, high, core, span)],
                                      names=["key", "low", "high", "core", "span"])


def anchor_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of all anchors of texts (key, text)."""
    for batch in batches:
        row, keys = 0, batch.column(0).to_numpy()
        for block in text_blocks(batch.column(1)):
            data, starts = text_bytes(block)
            for begin, end, first, hashes in slices(data):
                found = anchors(hashes, len(hashes.sums) - 1) + first if len(hashes.sums) > GRAM else np.zeros(0, np.int64)
                place = np.arange(begin, min(end, first + len(found)))
                text = np.searchsorted(starts, place, "right") - 1
                inside = place + PASSAGE <= starts[text + 1]
                anchor, text = found[place[inside] - first], text[inside]
                new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
                anchor, text = anchor[new], text[new]
                low, high = anchor - REACH + 1, anchor
                core, span = strings(hashes, first, low, high, starts[text], starts[text + 1])
                yield ranges_batch(keys[row + text], low - starts[text], high - starts[text], core, span)
            row += len(block)


def finer_ranges(width: int):
    """Splits open ranges of texts (key, text, low array, high array) into ranges of ``width`` window starts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8)
                low, high = (np.asarray(batch.column(c)[i].values) for c in (2, 3))
                low = np.unique((low[:, None] + np.arange(0, int((high - low).max()) + 1, width)).ravel())
                high = low + width - 1
                fits = (high >= 0) & (low + PASSAGE <= len(data))
                low, high = low[fits], high[fits]
                for begin, end, first, hashes in slices(data):
                    own = (high >= begin) & (high < end)
                    a, b = low[own], high[own]
                    core, span = strings(hashes, first, a, b, np.int64(0), np.int64(len(data)))
                    yield ranges_batch(np.full(len(a), batch.column(0)[i].as_py()), a, b, core, span)
    return split


PLACE = "xxhash64(key, low)"


def seen_again(ranges: DataFrame, string: str) -> DataFrame:
    """The hashes in column ``string`` that occur at two places or more, and the first of these places."""
    return (ranges.where(F.col(string) >= 0).groupBy(string)
            .agg(F.min(F.expr(PLACE)).alias("first"), F.max(F.expr(PLACE)).alias("last"))
            .where("first <> last").select(string, "first"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges of window starts that are all repeated: key, low and high (from the start of the text)."""
    found, ranges, schema = None, texts.mapInArrow(anchor_ranges, RANGES), "key long, text string, low array<long>, high array<long>"
    for width in (*WIDTHS, None):
        ranges = stored(ranges, "ranges")
        likely = stored(ranges.join(seen_again(ranges, "core").drop("first"), "core").distinct(), "likely-ranges")
        judged = stored(likely.join(seen_again(likely, "span"), "span", "left"), "judged-ranges")
        whole = judged.where("first is not null").select("key", "low", "high")
        found = whole if found is None else found.union(whole)
        if width:
            # Open ranges may be partly equal to repeated ones, so one of each kind of these goes on with them.
            undecided = judged.where("first is null")
            others = judged.where(f"first = {PLACE}").join(undecided.select("core").distinct(), "core", "left_semi")
            rest = (undecided.select("key", "low", "high").union(others.select("key", "low", "high")).groupBy("key")
                    .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("r"))
                    .select("key", F.col("r.low").alias("low"), F.col("r.high").alias("high")))
            if width == WIDTHS[0]:  # few texts hold anything repeated; the later rounds read only those
                texts = stored(texts.join(judged.select("key").distinct(), "key", "left_semi").groupBy("key")
                               .agg(F.first("text").alias("text")), "texts-with-repeats")
            ranges = texts.join(rest, "key").select("key", "text", "low", "high").mapInArrow(finer_ranges(width), RANGES)
    return texts.join(found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("r")), "key").select(
        "key", "text", F.col("r.low").alias("low"), F.col("r.high").alias("high"))


def covered(low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """The bytes covered by the windows of ranges sorted by ``low``, as separate (start, end) runs."""
    runs: list[tuple[int, int]] = []
    for a, b in zip(low.tolist(), (high + PASSAGE).tolist()):
        if runs and a <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(b, runs[-1][1]))
        else:
            runs.append((a, b))
    return runs


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Byte runs of repeated passages for each distinct text of ``docs`` that has any: key (xxhash64 of the text) and runs.

    A text that occurs twice or more is repeated as a whole if it has 400 bytes. Null and shorter texts have no runs.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), "text").where(f"octet_length(text) >= {PASSAGE}")
    copies = texts.groupBy("key").agg(F.count("*").alias("n"), F.first(F.octet_length("text")).alias("size")).where("n > 1")

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[{"start": a, "end": b} for a, b in covered(np.asarray(low.values), np.asarray(high.values))]
                    for low, high in zip(batch.column(1), batch.column(2))]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind)], names=["key", "runs"])

    kind = "array<struct<start:long,end:long>>"
    parts = repeated_ranges(texts).select("key", "low", "high").mapInArrow(join_runs, f"key long, runs {kind}")
    whole = copies.select("key", F.expr(f"cast(array(struct(0 as start, size as end)) as {kind})").alias("all"))
    return parts.join(whole, "key", "full").select("key", F.coalesce("all", "runs").alias("runs"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, end) and ``kept``, the remaining bytes of each text. Null texts are empty.

    ``kept`` is binary: a run may end inside a character. All columns and rows of ``docs`` stay.
    """
    runs = repeated_passages(docs).withColumnRenamed("key", "__key").withColumnRenamed("runs", "__runs")
    both = docs.withColumn("__key", F.xxhash64("text")).join(runs, "__key", "left").drop("__key")
    data = F.coalesce("text", F.lit("")).cast("binary")
    piece = lambda start, end: F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate("__runs", start, lambda s, r: F.struct(F.concat(s["kept"], piece(s["at"], r["start"])).alias("kept"),
                                                            r["end"].alias("at")))
    kept = F.when(F.col("__runs").isNull(), data).otherwise(F.concat(cut["kept"], piece(cut["at"], F.octet_length(data))))
    return both.withColumn("kept", kept).withColumn("runs", F.coalesce("__runs", F.array())).drop("__runs")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` is repeated in 400-byte passages, with a digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
