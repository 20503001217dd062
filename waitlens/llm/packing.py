"""Pack tokenised documents into training sequences of fixed capacity.

Vector best-fit: a sequence has three capacities (tokens, documents, attention cost as the sum of squared
lengths). Pieces are placed from the longest to the shortest, each into the open sequence that it leaves with the
smallest weighted residual norm among those that can still take it under every constraint.

The packing is planned for all documents together, from the number of pieces of each length alone. Sequences with equal
contents form groups, so the plan's size depends on the capacity and not on the corpus. Each piece then finds its
place by its number among the pieces of its length, which comes from a join with the counts of each length and partition.
Spark sends these counts to the pieces while they are small. The pieces of a sequence can lie in different partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.encoding import Encoder, text_blocks
from waitlens.session import stored

TOKENIZER = "byte_bpe_50k.json"
#: ``nth`` counts the pieces of one length in one ``part``.
PIECES = "doc_id long, piece int, start long, length long, token_ids binary, part long, nth long"


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Piece lengths of one document: full pieces after a first one that takes the rest."""
    rest = length % capacity
    return ([rest] if rest else []) + [capacity] * (length // capacity)


def numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length, after the ``seen`` ones (by length), which grow."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    nth = np.empty(len(lengths), np.int64)
    nth[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return nth


@dataclass
class Plan:
    """Runs of equal pieces, numbered from the longest piece to the shortest.

    A run begins at piece ``number`` and fills sequences from ``sequence`` on, with ``each`` pieces in every one, the
    first of them at ``offset``.
    """

    number: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, number: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of pieces with these numbers and lengths."""
        run = np.searchsorted(self.number, number, "right") - 1
        sequence, before = np.divmod(number - self.number[run], self.each[run])
        return self.sequence[run] + sequence, self.offset[run] + before * length


def plan_packing(lengths: np.ndarray, counts: np.ndarray, capacity: int, max_documents: int, max_attention: int,
                 weights: tuple[float, float, float]) -> Plan:
    """Best fit for ``counts`` pieces of each of the ``lengths`` (longest first).

    A piece makes the residual of its sequence smaller, so the next equal piece goes there too while it fits. Sequences
    with equal room are thus filled as one group. A piece that exceeds a constraint alone gets its own sequence.
    """
    limits = np.array([[capacity], [max_documents], [max_attention]], float)
    scale = np.sqrt(np.array(weights))[:, None] / limits
    least = float(lengths.min(initial=capacity)) ** np.array([[1], [0], [2]])
    room, first, size = np.zeros((3, 0)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, number, made = [np.zeros((4, 0), np.int64)], 0, 0
    for length, count in zip(lengths.tolist(), counts.tolist()):
        need = np.array([[length], [1], [float(length) ** 2]])
        each = (room // need).min(axis=0).astype(np.int64)
        fits = np.flatnonzero(each > 0)
        fits = fits[np.argsort((((room[:, fits] - need) * scale) ** 2).sum(axis=0), kind="stable")]
        missing = count - int((each[fits] * size[fits]).sum())
        if missing > 0:
            alone = max(1, int((limits // need).min()))
            opened = -(-missing // alone)
            fits = np.append(fits, len(size))
            room, each = np.concatenate([room, limits], 1), np.append(each, alone)
            first, size, made = np.append(first, made), np.append(size, opened), made + opened
        before = np.cumsum(each[fits] * size[fits]) - each[fits] * size[fits]
        fits, before = fits[before < count], before[before < count]
        runs.append(np.stack([number + before, each[fits], first[fits], capacity - room[0, fits].astype(np.int64)]))
        number += count
        # The last group may be filled in part: full sequences, one with fewer pieces, and untouched ones.
        last = fits[-1]
        full, some = divmod(count - int(before[-1]), int(each[last]))
        begun = full + (some > 0)
        split = np.stack([room[:, last] - some * need[:, 0], room[:, last]], 1)
        room[:, fits] -= each[fits] * need
        room = np.concatenate([room, split], 1)
        first = np.append(first, [first[last] + full, first[last] + begun])
        size = np.append(size, [begun - full, size[last] - begun])
        size[last] = full
        usable = (size > 0) & (room >= least).all(axis=0)
        room, first, size = room[:, usable], first[usable], size[usable]
    return Plan(*np.concatenate(runs, 1))


def best_fit(lengths: np.ndarray, capacity: int, max_documents: int, max_attention: int,
             weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece, for pieces in memory."""
    sizes, counts = np.unique(lengths, return_counts=True)
    plan = plan_packing(sizes[::-1], counts[::-1], capacity, max_documents, max_attention, weights)
    number = np.empty(len(lengths), np.int64)
    number[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    return plan.places(number, lengths)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` ids, the end id included."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                ids, starts = encoder.encode(block)
                pieces: list[tuple[int, int, int, bytes]] = []
                for i in range(len(block)):
                    whole, start = ids[starts[i]:starts[i + 1]].tobytes() + end, 0
                    for n, length in enumerate(cut_lengths(len(whole) // 4, capacity)):
                        pieces.append((row + i, n, start, whole[4 * start:4 * (start + length)]))
                        start += length
                row += len(block)
                for a in range(0, len(pieces), 5000):
                    rows, piece, start, tokens = zip(*pieces[a:a + 5000])
                    lengths = np.array([len(t) // 4 for t in tokens], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                         pa.array(lengths), pa.array(tokens, pa.binary()), pa.array(np.full(len(rows), part, np.int64)),
                         pa.array(numbered(lengths, seen))],
                        names=["doc_id", "piece", "start", "length", "token_ids", "part", "nth"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def place_pieces(pieces: DataFrame, capacity: int = 2048, max_documents: int = 2048, max_attention: int = 2048 ** 2,
                 weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """``pieces`` (length, part, nth and any columns) with ``sequence_id`` and ``offset`` in place of part and nth."""
    pieces = stored(pieces, "pieces")
    counted = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    totals = counted.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("length")).toArrow()  # one row a length
    length, n = totals["length"].to_numpy(), totals["n"].to_numpy()
    plan = plan_packing(length, n, capacity, max_documents, max_attention, weights)
    first = np.zeros(capacity + 1, np.int64)
    first[length] = np.cumsum(n) - n
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(counted.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")), "piece-numbers")
    own = [c for c in pieces.columns if c not in ("part", "nth")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *map(pa.array, plan.places(first[size] + number, size))],
                                             names=[*own, "sequence_id", "offset"])

    numbered_pieces = pieces.join(begins, ["length", "part"]).select(*own, (F.col("begin") + F.col("nth")).alias("number"))
    return numbered_pieces.mapInArrow(place, pieces.select(*own).schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, max_documents: int = 2048,
                   max_attention: int = 2048 ** 2, weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (doc_id, text); one row per piece with its ids and its place.

    ``token_ids`` holds little-endian unsigned 32-bit ids. A null text counts as empty: one piece with the end id.
    A null doc_id stays null; repeated rows are packed once each. Only documents over ``capacity`` are cut.
    """
    return place_pieces(cut_documents(docs, tokenizer, capacity, end_id), capacity, max_documents, max_attention, weights)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of ``documents`` lies in 2048-token training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "part",
                                      "nth"))
