"""Token ids, counts, files and packed sequences against the tokenizer libraries."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.odd_rows import ODD_TEXTS, documents, no_documents, odd_documents
from waitlens.llm import packing, token_counts, token_files
from waitlens.llm.encoding import Encoder


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_ids_equal_the_library(spark, name):
    real = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    letters = ["".join(map(chr, range(a, a + 64))) for a in range(32, 0x3000, 64)]
    texts = [t or "" for t in [*ODD_TEXTS, *real, *letters, "I'll 's don't \"it's\"", "a \nb\n c  \n  d", "end "]]
    ids, starts = Encoder(vocabulary(name)).encode(pa.array(texts, pa.large_string()))
    library = Tokenizer.from_file(vocabulary(name))
    for i, text in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == ids_of(library, text), repr(text[:50])


def test_counts_equal_the_library(spark):
    real = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    docs = documents(spark, [*ODD_TEXTS, *real, "▁▁a ▁b", "\n\n  def f(x):\n    return 1", "x². y²"])
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary(token_counts.TOKENIZER))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = token_counts.count_tokens(docs, vocabulary(token_counts.TOKENIZER)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = len(library.encode(texts[r.doc_id]))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (want, len(texts[r.doc_id].encode()), want > 4096)


def test_token_files_round_trip(spark, scratch_dir):
    library = Tokenizer.from_file(vocabulary(token_files.TOKENIZER))
    docs = odd_documents(spark)
    files = token_files.write_token_files(docs, vocabulary(token_files.TOKENIZER), scratch_dir + "/tokens")
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    want = sorted(((r.doc_id is not None, r.doc_id or 0, ids_of(library, r.text) + [2]) for r in docs.collect()))
    got = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows]
    assert sorted(got) == want
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()


def test_token_file_reads_single_documents_and_finds_damage(tmp_path):
    path = tmp_path / "tokens.zst"
    writer = token_files.TokenFileWriter(open(path, "wb"))
    texts = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 70000)]
    for i, ids in zip((7, None, 9), texts):
        writer.add(i, ids)
    writer.close()
    reader = token_files.TokenFileReader(pa.OSFile(str(path)))
    assert reader.doc_ids == [7, None, 9] and list(reader.read([2, 0, 1])) == [texts[2], texts[0], texts[1]]
    broken = bytearray(path.read_bytes())
    broken[10] ^= 255
    path.write_bytes(broken)
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(pa.OSFile(str(path))).read([0]))


def test_packing_keeps_every_token_under_every_limit(spark):
    library = Tokenizer.from_file(vocabulary(packing.TOKENIZER))
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, vocabulary(packing.TOKENIZER), capacity=64, max_documents=3,
                                  max_attention=64 * 64).collect()
    sequences, whole = defaultdict(list), []
    for r in rows:
        sequences[r.sequence_id].append(r)
        whole.append((r.doc_id, r.start, r.token_ids))
        assert r.length == len(r.token_ids) // 4 and (r.length == 64 or r.piece == 0)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert sum(p.length for p in pieces) <= 64 and len(pieces) <= 3
    total = sum(len(ids_of(library, r.text)) + 1 for r in docs.collect())
    assert sum(r.length for r in rows) == total
    long = sorted(((s, t) for i, s, t in whole if i == 13))
    ids = np.frombuffer(b"".join(t for _, t in long), "<u4").tolist()
    assert ids == ids_of(library, ODD_TEXTS[13]) + [0]


def test_packing_comes_near_the_fewest_sequences():
    lengths = np.random.default_rng(1).integers(1, 2049, 3000)
    sequence, _ = packing.best_fit(lengths, 2048, 2048, 2048 ** 2, (1.0, 0.01, 0.01))
    assert sequence.max() + 1 <= 1.02 * max(lengths.sum() / 2048, (lengths > 1024).sum())


def test_gaps_are_filled_from_other_partitions(spark):
    long, short = (documents(spark, ["a" + " a" * (n - 2)] * 8).coalesce(1) for n in (41, 20))
    rows = packing.pack_documents(long.union(short), vocabulary(packing.TOKENIZER), capacity=64).collect()
    assert sorted(r.length for r in rows) == [20] * 8 + [41] * 8
    assert len({r.sequence_id for r in rows}) == 8 and len({(r.sequence_id, r.offset) for r in rows}) == 16


@pytest.mark.parametrize("max_documents, max_attention", [(2048, 2048 ** 2), (5, 2048 ** 2), (2048, 2048 ** 2 // 2)])
def test_a_plan_holds_every_limit(max_documents, max_attention):
    lengths = np.random.default_rng(2).geometric(0.004, 5000).clip(1, 2048)
    sequence, offset = packing.best_fit(lengths, 2048, max_documents, max_attention, (1.0, 0.01, 0.01))
    order = np.lexsort((offset, sequence))
    ends, follows = (offset + lengths)[order], np.diff(sequence[order]) == 0
    assert (np.where(follows, ends[:-1], 0) == offset[order][1:]).all() and ends.max() <= 2048
    held = np.bincount(sequence)
    assert held.min() > 0 and held.max() <= max_documents
    assert (np.bincount(sequence, lengths.astype(float) ** 2)[held > 1] <= max_attention).all()


def test_no_documents(spark, scratch_dir):
    none = no_documents(spark)
    assert packing.pack_documents(none, vocabulary(packing.TOKENIZER)).count() == 0
    assert token_counts.count_tokens(none, vocabulary(token_counts.TOKENIZER)).count() == 0
    files = token_files.write_token_files(none, vocabulary(token_files.TOKENIZER), scratch_dir + "/none")
    assert token_files.read_token_files(files).count() == 0


def test_packed_query_digests(spark):
    row = packing.packed_documents(spark, data_dir("sf0.001")).where("doc_id = 3 and piece = 0").first()
    text = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").where("doc_id = 3").first().text
    ids = ids_of(Tokenizer.from_file(vocabulary(packing.TOKENIZER)), text) + [0]
    assert row.ids_crc32 == zlib.crc32(np.array(ids[:row.length], "<u4").tobytes())
