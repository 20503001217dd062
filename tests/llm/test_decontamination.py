"""Benchmark passages against a plain search for every window."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.odd_rows import documents, no_documents, odd_documents
from waitlens.llm import decontamination as dec


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1)) if words else ():
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    lengths, found = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, of = plain_words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    of |= windows[w]
        if hit:
            found.append((len(hit), sorted(of)))
    return sorted(found)


def hits(docs, items):
    return sorted((r.n_hit, sorted(r.item_ids)) for r in dec.benchmark_hits(docs, items).collect())


def test_hits_equal_a_plain_search(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(data_dir("sf0.01") + "/benchmark.parquet")
    want = plain_hits(docs.collect(), items.collect())
    assert want and hits(docs, items) == want


def test_short_items_overlaps_and_odd_rows(spark):
    items = spark.createDataFrame([(1, "the the cat"), (2, None), (3, " ... "), (4, "ÉTÉ à Nice"), (5, "a b c d e f g h i j k l"),
                                   (6, "b c d e f g h i j k"), (7, "absent words"), (None, "the cat")], "item_id long, text string")
    texts = ["The the the CAT sat", "été a nice", "x ÉTÉ, à nice!", "a b c d e f g h i j k l a b c d e f g h i j", "the-cat", "i j k l"]
    docs = odd_documents(spark).union(documents(spark, texts, range(50, 56))).select("doc_id", "text")
    known = [(i, t) for i, t in items.collect() if i is not None]
    assert hits(docs, items.where("item_id is not null")) == plain_hits(docs.collect(), known)
    assert dec.drop_contaminated(docs, items).count() == docs.count() - 4
    assert dec.drop_contaminated(no_documents(spark), items).count() == 0
    assert dec.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def plain_near(docs, items, size=10):
    """Items with a window whose words all lie within nine words of its rarest one, for each text."""
    texts = [plain_words(t) for _, t in docs]
    counts = Counter(w for words in texts for w in words)
    windows = {(tuple(words[i:i + size]), item) for item, text in items if (words := plain_words(text))
               for i in range(max(1, len(words) - size + 1))}
    found = []
    for words in texts:
        places = defaultdict(list)
        for i, w in enumerate(words):
            places[w].append(i)
        found.append({item for window, item in windows if all(w in places for w in window)
                      if any(set(window) <= set(words[max(0, i - size + 1):i + size]) for i in places[min(window, key=lambda w: (counts[w], w))])})
    return sorted(map(len, found))


def test_proximity(spark):
    docs = documents(spark, ["blue then some red and green", "red green", "blue " + "x " * 20 + "red green", None]).select("doc_id", "text")
    items = spark.createDataFrame([(1, "red green blue"), (2, "red green"), (3, None)], "item_id long, text string")
    got = dec.benchmark_hits(docs, items, proximity=True).collect()
    assert sorted((r.n_hit, sorted(r.near_ids)) for r in got if r.n_hit) == [(2, [2]), (2, [2])]
    assert [sorted(r.near_ids) for r in got if not r.n_hit] == [[1, 2]]


def test_proximity_equals_a_plain_search(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").select("item_id", "text")
    got = dec.document_contamination(spark, data_dir("sf0.001")).collect()
    want = plain_near(docs.collect(), items.collect())
    assert sum(want) > 0 and sorted(r.n_near_items for r in got) == want
    exact = plain_hits(docs.collect(), items.collect())
    assert sorted((r.n_hit, r.n_items) for r in got if r.contaminated) == sorted((n, len(i)) for n, i in exact)
    words = {i: len(plain_words(t)) for i, t in docs.collect()}
    assert {r.doc_id: r.n_words for r in got} == words
