"""Repeated passages against a table of all 400-byte strings."""

import hashlib
import random
from collections import Counter

from tests.conftest import data_dir
from tests.llm.odd_rows import documents, no_documents, odd_documents
from waitlens.llm import repeats


def plain_repeats(texts, size=repeats.PASSAGE):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        result.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return sorted(result)


def found(docs, tmp):
    docs.write.parquet(tmp + "/documents.parquet")
    rows = repeats.document_repeats(docs.sparkSession, tmp).collect()
    return sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows)


def test_planted_passages(spark, scratch_dir):
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choice("abcdefghij é") for _ in range(n))
    shared = noise(1500)
    texts = [noise(300) + shared[a:a + n] + noise(draw.randrange(500)) for a, n in
             [(0, 399), (0, 400), (1, 400), (100, 700), (400, 1100), (650, 420), (300, 405), (0, 1500)]]
    texts += [noise(900)] * 3 + [noise(450) * 2, "ab" * 700, "x" * 1000, "x" * 399, shared[:400], shared[1100:]]
    docs = odd_documents(spark).where("length(text) < 60000 or text is null").union(documents(spark, texts))
    assert found(docs, scratch_dir) == plain_repeats([r.text for r in docs.collect()])


def test_real_texts(spark, scratch_dir):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    assert found(docs, scratch_dir) == plain_repeats([r.text for r in docs.collect()])


def test_no_documents(spark, scratch_dir):
    assert found(no_documents(spark), scratch_dir) == []
