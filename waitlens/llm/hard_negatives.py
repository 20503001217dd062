"""Mine hard negatives: for an anchor and each of its positives, the most similar vectors of other labels in a score window.

Components become whole numbers, so scores are exact inner products. They come from a residue number system: blocks of vectors
are multiplied modulo a few small primes in float32, which is exact there and fast, and Chinese remaindering puts the
signed scores together. The number of primes follows from the longest vector.

The anchors are a stated share of the rows. Blocks of them meet blocks of all rows; each task keeps only the best few for
every anchor, and a window over these few gives the final ranks. The first pass finds the positives, the second one the
negatives within the window that each positive's score opens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.session import stored

#: Primes of the residue number system. Over SLICE dimensions, products of centred residues stay below 2^24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 461)
SLICE = 256
ANCHOR_BLOCK, ROW_BLOCK = 256, 4096
#: Vectors with a larger squared length take no part: their scores might not fit 64 bits.
MAX_SQUARE = 2.0 ** 62
NONE = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, v (floor of ``scale`` times each component) and square of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.lit(float(scale)) * x.cast("double"))
    rough = F.aggregate(scaled, F.lit(0.0), lambda s, x: s + (F.abs(x) + 1) * (F.abs(x) + 1))
    return (rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", "label", scaled.alias("v"), rough.alias("square")).where(F.col("square") < MAX_SQUARE)
            .select("vec_id", "label", F.transform("v", lambda x: F.floor(x).cast("long")).alias("v"), "square"))


def blocks(rows: DataFrame, width: int, size: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows as blocks of ``size``, in the order of vec_id within each: one binary column for every column.

    ``v`` is filled up with zeros to ``width``. The ``extra`` columns are lists of whole numbers.
    """
    names = ["vec_id", "label", "v", *extra]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size).sort_by("vec_id")
                out = []
                for name in names:
                    column = part.column(name)
                    if name == "v":
                        values = np.zeros((len(part), width), np.int64)
                        lengths = np.diff(column.offsets.to_numpy())
                        values[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
                    else:
                        values = (column.flatten() if name in extra else column).to_numpy(zero_copy_only=False).astype(np.int64)
                    out.append(pa.array([values.tobytes()], pa.binary()))
                yield pa.RecordBatch.from_arrays(out, names=names)

    return rows.select(*names).mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def primes_for(bound: float) -> tuple[int, ...]:
    """As many primes as tell apart all scores from -bound to bound."""
    for n in range(1, len(PRIMES)):
        if math.prod(PRIMES[:n]) > 2 * bound + 2:
            return PRIMES[:n]
    return PRIMES


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2."""
    return (values + prime // 2) % prime - prime // 2


def inner_products(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``.

    Each prime adds one digit to the scores in a mixed radix. The digits are centred, so the sum has the right sign.
    """
    scores, radix = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes:
        x, y = centred(a, prime).astype(np.float32), centred(b, prime).astype(np.float32)
        product = sum((x[:, i:i + SLICE] @ y[:, i:i + SLICE].T).astype(np.int64) % prime for i in range(0, x.shape[1], SLICE))
        digit = centred((product - scores) % prime * pow(radix, -1, prime), prime)
        scores += digit * np.int64(radix) if radix < 1 << 62 else 0
        radix *= prime
    return scores


def keep_best(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray) -> None:
    """Merge the highest ``scores`` of each row (with ``ids``, ascending) into ``best``; ties go to the smaller id.

    Entries of NONE are no candidates. ``scores`` is used up.
    """
    count, rows = best[0].shape[1], np.arange(len(scores))
    found = [best[0]], [best[1]]
    for _ in range(min(count, scores.shape[1])):
        place = scores.argmax(axis=1)
        top = scores[rows, place]
        if (top == NONE).all():
            break
        found[0].append(top[:, None])
        found[1].append(ids[place][:, None])
        scores[rows, place] = NONE
    values, names = np.hstack(found[0]), np.hstack(found[1])
    order = np.lexsort((names, -np.maximum(values, NONE + 1)))[:, :count]
    best[0][:], best[1][:] = np.take_along_axis(values, order, 1), np.take_along_axis(names, order, 1)


def search(anchors: DataFrame, rows: DataFrame, width: int, primes: tuple[int, ...], count: int,
           window: tuple[int, int] | None = None) -> DataFrame:
    """The ``count`` best rows for every anchor and each of its ``positives`` scores, as seen by each task.

    Without a ``window`` these are other rows of the anchor's label, and ``slot`` is 0. With one they have other labels and
    a score within that percentage of the positive's, whose place is the ``slot``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels, own_ids, own_labels, limits = (
                    np.frombuffer(pair[c], np.int64) for c in ("vec_id", "label", "a_id", "a_label", "positives"))
                own = np.frombuffer(pair["a_v"], np.int64).reshape(len(own_ids), width)
                scores = inner_products(own, np.frombuffer(pair["v"], np.int64).reshape(len(ids), width), primes)
                limits = limits.reshape(len(own_ids), -1)
                best = kept.setdefault(pair["a_id"], [(np.full((len(own_ids), count), NONE), np.zeros((len(own_ids), count), np.int64))
                                                      for _ in range(limits.shape[1] if window else 1)])
                alike = own_labels[:, None] == labels
                if not window:
                    keep_best(best[0], np.where(alike & (own_ids[:, None] != ids), scores, NONE), ids)
                    continue
                for slot in range(limits.shape[1]):
                    score = limits[:, slot, None]
                    # Bounds in whole numbers: a share of the score, rounded towards the inside of the window.
                    low, high = (score // 100 * p + (score % 100 * p + r) // 100 for p, r in zip(window, (99, 0)))
                    fits = ~alike & (scores >= low) & (scores <= high) & (score != NONE)
                    if fits.any():
                        keep_best(best[slot], np.where(fits, scores, NONE), ids)
        for name, slots in kept.items():
            own_ids = np.frombuffer(name, np.int64)
            for slot, (values, ids) in enumerate(slots):
                row, place = np.nonzero(values != NONE)
                yield pa.RecordBatch.from_arrays([pa.array(own_ids[row]), pa.array(np.full(len(row), slot, np.int32)),
                                                  pa.array(ids[row, place]), pa.array(values[row, place])],
                                                 names=["anchor_id", "slot", "other_id", "score"])

    own = blocks(anchors, width, ANCHOR_BLOCK, ("positives",)).select(
        F.col("vec_id").alias("a_id"), F.col("label").alias("a_label"), F.col("v").alias("a_v"), "positives")
    pairs = blocks(rows, width, ROW_BLOCK).crossJoin(own)  # of blocks, not of rows
    found = pairs.mapInArrow(compare, "anchor_id long, slot int, other_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for ``vectors`` (vec_id, label, embedding).

    Anchors are the rows whose vec_id is divisible by ``anchor_every``. Their positives are the nearest other rows of their label;
    negatives have another label and ``window`` per cent of the positive's score. Higher scores come first, then smaller
    ids. Rows with a null id, label or vector, with a component that is null or not finite, or with a squared length over
    2^62 (scaled) take no part. Shorter vectors count as filled up with zeros. Rows that repeat an id are candidates of their
    own, but one anchor: that of the least label and vector. Other columns are ignored.
    """
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    width, square = rows.agg(F.max(F.size("v")), F.max("square")).first()
    width, primes = max(width or 0, 1), primes_for(square or 0.0)
    anchors = (rows.where(F.col("vec_id") % anchor_every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a"))
               .select("vec_id", "a.label", "a.v"))
    unset = F.array_repeat(F.lit(int(NONE)).cast("long"), positives)
    near = stored(search(anchors.withColumn("positives", unset), rows, width, primes, positives), "positives")
    by_rank = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.col("found")[i], F.lit(int(NONE)).cast("long")))
    limits = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("found"))
    marked = anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).select("vec_id", "label", "v", by_rank.alias("positives"))
    far = search(stored(marked, "anchors"), rows, width, primes, negatives, window)
    return (far.select("anchor_id", (F.col("slot") + 1).alias("place"), "rank", F.col("other_id").alias("negative_id"),
                       F.col("score").alias("negative_score"))
            .join(near.select("anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
