"""Near-duplicate groups against all pairs, and components against union-find."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.odd_rows import documents, no_documents, odd_documents
from waitlens.llm.components import connected_components
from waitlens.llm.near_duplicates import near_duplicates, shingles


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_union_find(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(110)] + [(n, n + 1) for n in range(300, 340)]
    links += [(999, n) for n in range(400, 460)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups({n for link in links if link[0] != link[1] for n in link}, links)


def all_pairs(rows, size, percent):
    sets = {r.doc_id: shingles(r.text, size) for r in rows}
    ids, links = sorted(sets), []
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (small + large - common):
                    links.append((a, b))
    return groups(ids, links), {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, size):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    want, sizes = all_pairs(docs.collect(), size, 80)
    got = near_duplicates(docs, size).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == sizes


def test_a_chain_of_edits_stays_linked(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[:i * 8] + [f"new{k}" for k in range(i * 8)] + words[i * 8:]) for i in range(1)]
    for i in range(12):  # each text changes some words of the one before it
        words[i * 14:i * 14 + 8] = [f"x{i}-{k}" for k in range(8)]
        chain.append(" ".join(words))
    docs = documents(spark, chain + ["something else entirely"])
    want, _ = all_pairs(docs.collect(), 2, 80)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 2).collect()} == want
    assert len(set(want.values())) == 2


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("node", F.lit(1))
    rows = near_duplicates(docs, 2).collect()
    assert len(rows) == docs.count()
    assert {(r.doc_id, r.component_id) for r in rows} >= {(0, 0), (1, 1), (2, 2), (4, 4), (5, 4), (None, None)}
    assert near_duplicates(no_documents(spark)).count() == 0
