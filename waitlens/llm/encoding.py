"""Token ids of whole texts, exact to the ``tokenizers`` library, at a fraction of its cost.

Both supported vocabularies (byte-level BPE, and lower-cased BPE with word ends) never merge across a word
border. A batch of texts is therefore cut into words, each different word is encoded once, and the ids are
put back in text order with Arrow's ``take``. Texts in which a cut at white space might change the result
(runs of mixed white space, control characters, special-token strings) go through the library itself.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

SEPARATOR = "\x01"
WORD_END = "\x00"
SPACE = r"[\t-\r \x{85}\pZ]"
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_LEVEL_PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\pL\pN\x01]+)"
#: Text handled at a time; the words and ids of one block take several times as much memory.
BLOCK_BYTES = 16 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows with about ``limit`` bytes each; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + limit, "right")))
        yield texts.slice(start, end - start)
        start = end


class Encoder:
    """Encodes blocks of texts with the vocabulary of one ``tokenizers`` file.

    ``encode`` returns the ids of all texts in one uint32 array, and the position of each text's first id with
    the total at the end. Special-token strings inside a text become that token, as the library does by default;
    no token is added.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        end = spec["model"]["end_of_word_suffix"]
        self.by_word = bool(end)
        special = {t["content"] for t in spec["added_tokens"]}
        letters, ranks = byte_letters(), {}
        for piece, number in spec["model"]["vocab"].items():
            if piece not in special:
                ended = self.by_word and piece.endswith(end)
                body = piece[:-len(end)] if ended else piece
                ranks[bytes(letters[c] for c in body) + (WORD_END.encode() if ended else b"")] = number
        self.separator = max(spec["model"]["vocab"].values()) + 1000
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00" if self.by_word else BYTE_LEVEL_PIECES,
                                      mergeable_ranks=ranks, special_tokens={SEPARATOR: self.separator})
        unsafe = ["[\\x00\\x01]", *(t.replace("|", r"\|") for t in special)]
        if self.by_word:  # rare white space, marks that normalisation may reorder, letters new to some libraries
            unsafe += [r"[\x1c-\x1f\x{85}\x{130}]", r"[^\PZ ]", r"\pM\pM",
                       r"[\x{1c89}\x{1c8a}\x{a7c0}-\x{a7ff}\x{10000}-\x{1efff}\x{20000}-\x{10ffff}]"]
        else:
            unsafe += [f"{SPACE} {SPACE}", f"{SPACE} $"]
        self.unsafe = "|".join(unsafe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        direct = pc.match_substring_regex(texts, self.unsafe)
        plain = np.flatnonzero(~direct.to_numpy(zero_copy_only=False))
        ids, starts = self._by_words(texts.take(pa.array(plain)))
        if len(plain) == len(texts):
            return ids, starts
        parts: list = [None] * len(texts)
        for i, row in enumerate(plain):
            parts[row] = ids[starts[i]:starts[i + 1]]
        for row in np.flatnonzero(direct.to_numpy(zero_copy_only=False)):
            parts[row] = np.array(self.library.encode(texts[int(row)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        lists = pc.ascii_split_whitespace(texts) if self.by_word else pc.split_pattern(texts, " ")
        borders = lists.offsets.to_numpy().astype(np.int64)
        borders, words = borders - borders[0], lists.flatten()
        coded = words.dictionary_encode()
        order = coded.indices.to_numpy(zero_copy_only=False)
        if self.by_word:
            data, begin = self._ids_of(coded.dictionary)
        else:  # a word keeps the space before it, but for the first of a text
            first = words.take(pa.array(borders[:-1]))
            spaced = pc.binary_join_element_wise(pa.scalar("", first.type), coded.dictionary, pa.scalar(" ", first.type))
            data, begin = self._ids_of(pa.concat_arrays([spaced, first]))
            order = order.astype(np.int64)
            order[borders[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        per_word = pa.Array.from_buffers(pa.large_binary(), len(begin) - 1,
                                         [None, pa.py_buffer(begin * 4), pa.py_buffer(data)])
        taken = per_word.take(pa.array(order))
        if not len(taken):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ends = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1) // 4
        return np.frombuffer(taken.buffers()[2], np.uint32, ends[-1]), ends[borders]

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word on its own, in one array, and where each word's ids begin."""
        one = pa.LargeListArray.from_arrays(pa.array([0, len(words)], pa.int64()), words)
        joined = pc.binary_join(one, pa.scalar(SEPARATOR, words.type))[0].as_py() if len(words) else ""
        if self.by_word:
            lower = pc.utf8_lower(pa.scalar(unicodedata.normalize("NFC", joined), pa.large_string()))
            joined = pc.replace_substring_regex(lower, WORD_LEVEL_PIECES, "\\1" + WORD_END).as_py()
        ids = self.fast.encode_to_numpy(joined, allowed_special="all")
        cuts = np.flatnonzero(ids == self.separator)
        begin = np.concatenate([[0], cuts - np.arange(len(cuts)), [len(ids) - len(cuts)]]).astype(np.int64)
        return np.delete(ids, cuts).astype(np.uint32), begin[:len(words) + 1]
