"""The corpus pipeline end to end: what each stage keeps, and odd rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.odd_rows import documents, no_documents, odd_documents
from waitlens.llm import near_duplicates

import corpus_pipeline


def test_each_stage_acts(spark, scratch_dir):
    items = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet")
    items.write.parquet(scratch_dir + "/benchmark.parquet")
    prose = [" ".join(f"w{n}x{i * i % 97} plain text follows" for i in range(40)) for n in range(4)]
    #: Made-up credential and copies.
    texts = [*prose, prose[0], prose[1] + " end", prose[2] + " token = 0123456789abcdef01234567", "x ### " * 40,
             " ".join(f"u{i * i % 97} other text comes here" for i in range(40)) + " " + items.first().text]
    docs = odd_documents(spark).union(documents(spark, texts, range(100, 109)))
    docs = docs.withColumns({c: F.lit(7) for c in ("n_words", "findings", "kept", "node", "doc", "row", "sequence_id")})
    docs.write.parquet(scratch_dir + "/documents.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), docs
    left = []
    for name, stage in list(stages.items())[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert kept.where("n_words <> 7 or findings <> 7 or kept <> 7 or node <> 7 or row <> 7").isEmpty()
        left.append({r.doc_id for r in kept.collect() if (r.doc_id or 0) >= 100})
    assert left[0] == set(range(100, 109)) - {107}
    assert left[1] == {100, 101, 102, 103, 108}
    assert left[2] == {100, 101, 102, 103} == left[3]
    assert corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().count() >= 4


def test_sequences_hold_few_documents_and_bounded_attention(spark, scratch_dir):
    docs = documents(spark, ["a" + " a" * 1988] + ["a"] * 100)
    sequences = defaultdict(list)
    for r in corpus_pipeline.pack(spark, docs, scratch_dir).collect():
        sequences[r.sequence_id].append(r.length)
    assert sorted(map(len, sequences.values())) == [1, 4, 32, 32, 32] and [1990] in sequences.values()


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "a b c d e f", "", "", "z"], [5, 3, 3, 1, 1, None])
    rows = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "z"), (1, ""), (3, "a b c d e f")]
    assert near_duplicates.drop_near_duplicates(no_documents(spark)).count() == 0


def test_indented_text_is_good(spark):
    # Made-up source code: deep indentation, no word twice in a row.
    lines = ["class Basket:"] + [f"        def take_{w}(self, {w}): self.{w}s += {w}" for w in "apple pear plum fig lime kiwi date melon".split()]
    docs = documents(spark, ["\n".join(lines)])
    assert corpus_pipeline.keep_good(spark, docs, "").count() == 1
