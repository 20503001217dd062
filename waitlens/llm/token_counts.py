"""Count the tokens of whole texts without making ids.

Byte-pair merging with a heap and a linked list: each word starts as a list of characters, the adjacent pair of the
lowest rank is merged again and again, and the count is the number of symbols at the start less the merges. A
character without a piece of its own counts one token for each of its UTF-8 bytes.

No piece of the vocabulary holds a word start after another character, so words are counted apart, and each
different word once per worker.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from waitlens.llm.encoding import text_blocks

TOKENIZER = "piece_bpe_32k.model"
NORMAL = 1
WORD_START = "▁"
#: Letters with the word start before them, or anything else: few pieces cross the border of two runs.
RUNS = re.compile(rf"{WORD_START}*[^\W\d_]+|(?:[\W\d_](?!(?<={WORD_START})[^\W\d_]))+|.", re.DOTALL)
#: Words whose counts a worker remembers.
REMEMBERED = 1_000_000


class TokenCounter:
    """Counts tokens as a SentencePiece byte-pair model with byte fallback would give them."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        by_score = sorted((p for p in model.pieces if p.type == NORMAL), key=lambda p: -p.score)
        self.ranks = {p.piece: rank for rank, p in enumerate(by_score)}
        joined = [p for p in self.ranks if len(p) > 1]
        if any(WORD_START in p.lstrip(WORD_START) for p in joined):
            raise ValueError("a piece of this vocabulary crosses a word start")
        across = [re.escape(p) for p in joined if len(RUNS.findall(p)) > 1]
        self.across_runs = re.compile("|".join(across) or r"(?!)")
        self.known: dict[str, int] = {}

    def merged(self, word: str) -> int:
        """Tokens of one stretch of text: symbols at the start less merges."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        count = sum(1 if c in self.ranks else len(c.encode()) for c in parts)
        heap: list[tuple[int, int, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(parts) and (rank := self.ranks.get(pair := parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (rank, left, pair))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if parts[left] is None or (right := after[left]) >= len(parts) or parts[left] + parts[right] != pair:
                continue  # one of the two has been merged meanwhile
            parts[left], parts[right] = pair, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            count -= 1
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return count

    def word(self, word: str) -> int:
        """Tokens of a word, marked at its start."""
        total = 0
        for run in [word] if self.across_runs.search(word) else RUNS.findall(word):
            if (count := self.known.get(run)) is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                count = self.known[run] = self.merged(run)
            total += count
        return total

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a column without nulls."""
        counts = np.zeros(len(texts), np.int64)
        uneven = pc.match_substring_regex(texts, f"^ |  | $|{WORD_START}|^$").to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(uneven):  # runs of spaces merge too
            if text := texts[int(row)].as_py():
                marked = WORD_START + text.replace(" ", WORD_START)
                counts[row] = sum(map(self.word, re.findall(rf"{WORD_START}+[^{WORD_START}]*", marked)))
        plain = np.flatnonzero(~uneven)
        if len(plain):
            lists = pc.split_pattern(texts.take(pa.array(plain)), " ")
            coded = lists.flatten().dictionary_encode()
            each = np.fromiter((self.word(WORD_START + w) for w in coded.dictionary.to_pylist()), np.int64)
            starts = lists.offsets.to_numpy()[:-1]
            counts[plain] = np.add.reduceat(each[coded.indices.to_numpy()], starts - starts[0])
        return counts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs`` (doc_id, text); null texts are empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                tokens = counter.count(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(block)), pc.binary_length(block).cast(pa.int64()), pa.array(tokens),
                     pa.array(tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
                row += len(block)

    return docs.selectExpr("cast(doc_id as long)", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
