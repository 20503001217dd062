"""Quality rules for documents, run as a short-circuit cascade.

Some measures are taken of every text: its words, symbols, repeated lines and repeated passages. Texts that are
too short or repeat themselves fail at once. The other rules form a cascade: each sees only the texts that all
rules before it kept. Their order comes from a small sample, on which every rule's cost and share of rejections are
measured; the rule that rejects most for its cost runs first. A text is kept if no rule rejects it, so the order changes
the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.encoding import text_blocks
from waitlens.llm.rows import set_aside

WINDOW = 5
#: Text measured at a time. Numbered words and sorted windows take some thirty times as much memory.
BLOCK_BYTES = 2 << 20
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the stretches that begin at ``starts`` (with the end as last entry), zero for empty ones."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


class Texts:
    """A block of texts as bytes and as numbered words, shared by the measures and the rules."""

    def __init__(self, texts: pa.Array):
        self.rows = len(texts)
        self.texts = texts
        self._words: tuple[np.ndarray, np.ndarray] | None = None
        buffers = texts.buffers()
        starts = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        self.bytes, self.starts = data[starts[0]:starts[-1]], starts - starts[0]

    def count(self, characters: bytes) -> np.ndarray:
        """How many of these ASCII characters each text has."""
        wanted = np.zeros(256, np.uint8)
        wanted[list(characters)] = 1
        return sum_by_text(wanted[self.bytes], self.starts)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word (equal words share one), and where each text's words begin."""
        if self._words is None:
            lists = pc.ascii_split_whitespace(self.texts)
            words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
            filled = pc.greater(pc.binary_length(words), 0)
            kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))]).astype(np.int64)
            self._words = words.filter(filled).dictionary_encode().indices.to_numpy(), kept[starts - starts[0]]
        return self._words

    def select(self, rows: np.ndarray) -> Texts:
        return Texts(self.texts.take(pa.array(rows)))


def repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a five-word window which the text has twice or more."""
    n = len(words) - WINDOW + 1
    covered = np.zeros(len(words) + 1, np.int64)
    if n > 0 and (np.diff(starts) >= WINDOW).any():
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        whole = text[:n] == text[WINDOW - 1:]
        window = text[:n].astype(np.uint64) << np.uint64(40)
        for i in range(WINDOW):
            window = (window + words[i:n + i].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            window ^= window >> np.uint64(29)
        places = np.flatnonzero(whole)
        order = np.argsort(window[places], kind="stable")
        same = window[places][order]
        equal = np.concatenate([[False], same[1:] == same[:-1], [False]])
        again = places[order[equal[1:] | equal[:-1]]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    return sum_by_text(np.cumsum(covered[:-1]) > 0, starts)


def line_totals(texts: Texts, characters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and those among them that equal an earlier one; or the characters of both."""
    lists = pc.split_pattern(texts.texts, "\n")
    lines = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(texts.rows), np.diff(starts))
    worded = pc.match_substring_regex(lines.dictionary, r"[^\t-\r ]").to_numpy(zero_copy_only=False)
    line = lines.indices.to_numpy().astype(np.int64)
    text, line = text[worded[line]], line[worded[line]]
    _, first = np.unique(text * (len(lines.dictionary) + 1) + line, return_index=True)
    size = pc.utf8_length(lines.dictionary).to_numpy(zero_copy_only=False)[line] if characters else np.ones(len(line), np.int64)
    total = np.bincount(text, size, texts.rows).astype(np.int64)
    return total, total - np.bincount(text[first], size[first], texts.rows).astype(np.int64)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    words, starts = texts.words()
    letters = sum_by_text((texts.bytes & 0xC0) != 0x80, texts.starts) - texts.count(SPACES)
    return {"n_words": np.diff(starts), "word_chars": letters, "n_symbols": texts.count(SYMBOLS),
            "n_dup_lines": line_totals(texts)[1], "n_repeat_words": repeated_words(words, starts)}


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def many_symbols(texts: Texts) -> np.ndarray:
    """One markup symbol for every five words or fewer."""
    return 5 * texts.count(SYMBOLS) > np.diff(texts.words()[1])


def stuttering(texts: Texts) -> np.ndarray:
    """Over a fifth of the words repeat the word before them."""
    words, starts = texts.words()
    again = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
    again[starts[:-1][starts[:-1] < len(words)]] = False
    return 5 * sum_by_text(again, starts) > np.diff(starts)


def shouting(texts: Texts) -> np.ndarray:
    """Over a third of the ASCII letters are capitals."""
    capitals = texts.count(bytes(range(65, 91)))
    return 3 * capitals > capitals + texts.count(bytes(range(97, 123)))


def odd_word_lengths(texts: Texts) -> np.ndarray:
    """A mean word length outside 2 to 15 characters."""
    words = np.diff(texts.words()[1])
    letters = sum_by_text((texts.bytes & 0xC0) != 0x80, texts.starts) - texts.count(SPACES)
    return (letters < 2 * words) | (letters > 15 * words)


def repeated_line_share(texts: Texts) -> np.ndarray:
    """Over 30 % of the characters are in lines that repeat an earlier one. A short header and footer may be equal."""
    total, repeated = line_totals(texts, characters=True)
    return 10 * repeated > 3 * total


Rule = Callable[[Texts], np.ndarray]
RULES: tuple[Rule, ...] = (repeated_line_share, odd_word_lengths, shouting, many_symbols,
                          stuttering)


def rule_order(sample: DataFrame, rules: tuple[Rule, ...]) -> list[int]:
    """The rules' numbers, by rejections per second on the ``text`` of ``sample``, most first."""
    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                texts = Texts(block)
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule(texts).sum())
                    yield pa.RecordBatch.from_pylist([{"rule": i, "rejected": rejected, "s": time.perf_counter() - began}])

    tried = sample.select("text").mapInArrow(trial, "rule long, rejected long, s double")
    gain = {r["rule"]: r["gain"] for r in tried.groupBy("rule").agg((F.sum("rejected") / F.sum("s")).alias("gain")).collect()}
    return sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> DataFrame:
    """``docs`` (any columns, with ``text``) with the measures, ``base_failed`` and ``kept`` after its own columns.

    Only the order of the rules comes from the sample, ``sample_rows`` rows drawn from the whole table. A null text has
    no words and fails. Columns of ``docs`` that share a name with a new one are replaced; ``keep_good`` keeps them.
    """
    order = rule_order(docs.select("text").orderBy(F.rand(1)).limit(sample_rows), rules)
    added = [*MEASURES, "base_failed", "kept"]
    own = [c for c in docs.columns if c not in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(own.index("text")), BLOCK_BYTES):
                texts = Texts(block)
                found = measure(texts)
                failed = base_failed(found)
                alive = np.flatnonzero(~failed)
                for i in order:
                    if len(alive):
                        alive = alive[~rules[i](texts if len(alive) == texts.rows else texts.select(alive))]
                kept = np.zeros(texts.rows, bool)
                kept[alive] = True
                columns = [c.slice(row, texts.rows) for c in batch.columns]
                new = [pa.array(found[m].astype(np.int64)) for m in MEASURES] + [pa.array(failed), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns + new, names=own + added)
                row += texts.rows
                del texts, found, failed
                pa.default_memory_pool().release_unused()

    schema = docs.select(*own).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(*own).mapInArrow(apply, schema.add("base_failed", "boolean").add("kept", "boolean"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their own columns as they are."""
    marked, restored = set_aside(docs, "text")
    return restored(judge(marked).where("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for each of the ``documents``."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
