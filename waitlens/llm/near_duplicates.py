"""Group near-duplicate documents by MinHash, with every link confirmed on the full shingle sets.

1. Each text becomes its set of word shingles. Equal sets are one node from here on, so exact copies cost nothing.
2. Minima of universal hashes form a signature; bands of it put similar sets into common buckets. One bit of every minimum
   forms a sketch of 32 bytes, which travels with the node's number instead of the signature or the text.
3. In each bucket the members are compared with its centre, the member that shares most buckets with others. Sketches
   rule out most false candidates before any text is moved; the full sets decide.
4. Components of the confirmed links are found. Buckets that still span several components have the pairs across
   components compared too, so no link between candidates is lost, and no pairs are listed within a component.

With 32 bands of 7 hashes, two sets at the threshold of 0.8 share no bucket with probability 5e-4, at 0.85 with 4e-6.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.components import connected_components
from waitlens.llm.rows import digest_of_row
from waitlens.session import stored

BANDS, ROWS = 32, 7
#: Multipliers (odd) and offsets of the universal hashes, modulo 2^32.
FACTORS, OFFSETS = np.random.default_rng(20240501).integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32)
FACTORS |= np.uint32(1)
#: 64-bit words of a sketch.
SKETCH_WORDS = -(-BANDS * ROWS // 64)
#: Standard deviations by which a sketch may differ more than expected at the threshold.
SLACK = 6
#: Comparisons of one centre or bucket that a task makes in a row; larger groups are dealt over several tasks.
SHARE = 5000
#: Words whose hashes a worker remembers.
REMEMBERED = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words, computed at first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words; a shorter text is one run, an empty one has none."""
    words = words_of(text)
    return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)} if words else set()


def shingle_hashes(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i:len(each) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(values: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash over the set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), 256):
        np.minimum(least, (short[a:a + 256, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least


def sketch(signed: np.ndarray) -> list[int]:
    """One bit of each minimum, packed into 64-bit words."""
    bits = np.zeros(64 * SKETCH_WORDS, bool)
    bits[:len(signed)] = (signed * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return np.packbits(bits).view(np.int64).tolist()


def most_bits_apart(percent: int) -> int:
    """Bits in which the sketches of two sets at the threshold can differ: half of the unequal minima, and some slack."""
    n, apart = BANDS * ROWS, (1 - percent / 100) / 2
    return int(n * apart + SLACK * math.sqrt(n * apart * (1 - apart)))


def bits_apart(a: str, b: str) -> str:
    """SQL for the number of bits in which two sketches differ."""
    return " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH_WORDS))


def signed_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text, n_shingles, node (digest of the set; null if empty), bands and sketch of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for text in part.column(1):
                    words = words_of(text.as_py())
                    if not words:
                        rows.append((0, None, None, None))
                        continue
                    values = shingle_hashes(words, size, hashes)
                    signed = signature(values)
                    bands = [xxhash.xxh3_64_intdigest(signed[i * ROWS:(i + 1) * ROWS].tobytes(), i) - (1 << 63)
                             for i in range(BANDS)]
                    rows.append((len(values), hashlib.blake2b(values.tobytes(), digest_size=16).digest(), bands,
                                 sketch(signed)))
                n, node, bands, sketches = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(node, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    names=["doc_id", "text", "n_shingles", "node", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, text string, n_shingles long, node binary, bands array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose full sets have ``percent`` per cent of their union in common.

    The text of each ``a`` is sent once to every task that compares it, not once a pair. An ``a`` with many partners is
    dealt over several tasks.
    """
    pairs = stored(pairs.distinct(), "pairs")
    parts = pairs.groupBy("a").agg((F.count("*") / SHARE).cast("int").alias("parts"))
    pairs = pairs.join(parts, "a").select("a", "b", F.expr("cast(pmod(hash(b), parts + 1) as int)").alias("part"))
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # One text for each node: copies of a set are equally good.
    texts = stored(sets.select("node", "text").join(needed, "node").groupBy("node").agg(F.first("text").alias("text")),
                   "pair-texts")
    heads = (pairs.select("a", "part").distinct().join(texts.withColumnRenamed("node", "a"), "a")
             .select("a", "part", F.lit(None).cast("binary").alias("b"), "text"))
    others = pairs.join(texts.withColumnRenamed("node", "b"), "b").select("a", "part", "b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set = set()
        for batch in batches:
            linked = []
            for b, text in zip(batch.column(2), batch.column(3)):
                if not b.is_valid:  # the head of the pairs that follow
                    known = shingles(text.as_py(), size)
                    linked.append(False)
                    continue
                other = shingles(text.as_py(), size)
                common = len(known & other)
                linked.append(100 * common >= percent * (len(known) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], names=["a", "b"]).filter(
                pa.array(linked, pa.bool_()))

    ordered = heads.union(others).repartition("a", "part").sortWithinPartitions("a", "part", "b")
    return stored(ordered.mapInArrow(compare, "a binary, b binary"), "confirmed")


def hashed_sets(sets: DataFrame, size: int) -> DataFrame:
    """node, bands and all shingle hashes, one row for each node of ``sets`` (node, bands, text)."""
    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            each = [shingle_hashes(words_of(t.as_py()), size, hashes).view(np.int64) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(each, pa.list_(pa.int64()))],
                                             names=["node", "bands", "hashes"])

    one_each = sets.groupBy("node").agg(F.first("bands").alias("bands"), F.first("text").alias("text"))
    return one_each.mapInArrow(hash_all, "node binary, bands array<long>, hashes array<long>")


def links_across(shared: DataFrame, found: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between nodes of one bucket that are in different components so far.

    At least one node of such a pair is outside the bucket's largest component, so only those nodes are compared with all
    members. Semi-joins on the sketches first leave the nodes with a similar one across; only these get their sets. The last
    join compares the sets itself, so it gives out links only. A pair that shares several buckets is compared in the first
    of them, and buckets with many comparisons are dealt over several tasks.
    """
    label = stored(shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "bucket-components")
    each = label.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = (each.groupBy("bucket").agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("largest"))
             .where("members > largest.n")
             .select("bucket", F.col("largest.component").alias("main"),
                     F.expr(f"int(members * double(members - largest.n) / {SHARE * 1000}) + 1").alias("parts")))
    members = label.join(mixed, "bucket")
    every = members.withColumn("part", F.expr("cast(pmod(hash(node), parts) as int)"))
    minor = members.where("component <> main").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    similar = F.expr(f"""a.bucket = b.bucket and a.part = b.part and a.component <> b.component
        and {similar_sizes("a", "b", percent)} and {bits_apart("a", "b")} <= {most_bits_apart(percent)}""")
    minor = stored(minor.alias("a").join(every.alias("b"), similar, "left_semi"), "open-minor")
    every = stored(every.alias("b").join(minor.alias("a"), similar, "left_semi"), "open-members")
    nodes = minor.select("node").union(every.select("node")).distinct()
    full = stored(hashed_sets(sets.select("node", "bands", "text").join(nodes, "node"), size), "open-sets")
    common = "size(array_intersect(a.hashes, b.hashes))"
    linked = F.expr(f"""array_intersect(a.bands, b.bands)[0] = a.bucket
        and 100 * {common} >= {percent} * (a.n + b.n - {common})""")
    return stored(minor.join(full, "node").alias("a").join(every.join(full, "node").alias("b"), similar & linked)
                  .selectExpr("a.node as a", "b.node as b"), "links-across")


def similar_sizes(a: str, b: str, percent: int) -> str:
    """SQL that holds where two sets are close enough in size to reach the threshold."""
    return f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``group`` and ``row`` for each row of ``docs`` (doc_id, text).

    Texts are linked when their sets of ``size``-word shingles share ``percent`` per cent of their union. The
    component is named after its smallest doc_id. Null, empty and blank texts have no set and stand alone. Rows with the
    same set, repeated rows included, share a component; null ids never name one unless it has no other. ``group`` is null
    for texts without a set, ``row`` is the ``digest_of_row``.
    """
    signed = stored(signed_sets(docs, size).withColumn("row", digest_of_row()), "signed-sets")
    sets = signed.where("node is not null")
    nodes = sets.groupBy("node").agg(F.first(F.struct("bands", "sketch", F.col("n_shingles").alias("n"))).alias("s"))
    members = stored(nodes.select("node", F.explode("s.bands").alias("bucket")), "buckets")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(members.join(buckets, "bucket"), "shared-buckets")
    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    looks = weight.join(nodes.select("node", "s.sketch", "s.n"), "node")
    shared = stored(shared.drop("members").join(looks, "node"), "weighted-buckets")
    centres = shared.groupBy("bucket").agg(F.max(F.struct("weight", "node", "sketch", "n")).alias("a"))
    pairs = (shared.alias("b").join(centres, "bucket").where("a.node <> b.node")
             .where(f"{similar_sizes('a', 'b', percent)} and {bits_apart('a', 'b')} <= {most_bits_apart(percent)}")
             .selectExpr("a.node as a", "b.node as b"))
    links = confirmed(pairs, sets, size, percent)
    found = stored(connected_components(links), "components")

    more = links_across(shared, found, sets, size, percent)
    if not more.isEmpty():
        found = stored(connected_components(links.union(more)), "components")

    named = signed.join(found, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (named.select("doc_id", "n_shingles", "row", "group").join(least, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "group", "row"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest doc_id; all columns stay as they are.

    Texts without a word are in no group and stay. Rows that repeat both id and text count as one.
    """
    found = near_duplicates(docs, size, percent)
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = (found.where("group is not null").groupBy("group").agg(first.alias("__row")).select("__row")
            .union(found.where("group is null").select("row")).distinct())
    return docs.withColumn("__row", digest_of_row()).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each of the ``documents`` by two-word shingles, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=2)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
