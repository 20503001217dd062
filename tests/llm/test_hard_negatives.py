"""Hard negatives against a plain search, and exact scores from residues."""

import math
import random

import numpy as np
import pytest

from tests.conftest import data_dir
from waitlens.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows, every=100):
    ready = []
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        if sum(x * x for x in whole) < 2 ** 61:
            ready.append((i, label, whole))
    found = set()
    for a, label, v in ready:
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, _, w in ready}
        order = sorted((-score[i], i, other) for i, other, _ in ready)
        for s, p, _ in [x for x in order if x[2] == label and x[1] != a][:5]:
            fits = [x for x in order if x[2] != label and -80 * s <= -100 * x[0] <= -100 * s]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_search(spark, scale):
    vectors = spark.read.parquet(data_dir(scale) + "/embeddings.parquet").selectExpr(
        "vec_id", "int(if(vec_id % 7 = 0, (label + 1) % 10, label)) as label", "embedding").dropDuplicates(["vec_id"]).cache()
    rows = [tuple(r) for r in vectors.collect()]
    want = plain(rows, 20)
    assert want and {tuple(r) for r in H.hard_negatives(vectors, 20).collect()} == want


def test_ties_odd_rows_and_many_blocks(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, i % 3, [float(draw.randrange(-2, 9)) for _ in range(draw.choice([3, 3, 2, 0]))]) for i in range(400)]
    rows += [(i, i % 2, [1.0, 2.0, 3.0]) for i in range(400, 700)]
    rows += [(None, 1, [1.0]), (700, None, [1.0]), (800, 1, None), (801, 1, [None]), (802, 1, [float("nan")]), (803, 1, [float("inf")]),
             (900, 1, [1e30]), (901, 1, [1e5, -1e5])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert {tuple(r) for r in H.hard_negatives(frame).collect()} == plain(rows)
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size,width", [(300, 64), (2 ** 26, 700), (2 ** 30, 3)])
def test_scores_are_exact(size, width):
    draw = np.random.default_rng(width)
    a, b = draw.integers(-size, size, (2, 20, width))
    exact = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
    bound = max(max(int((v.astype(object) ** 2).sum()) for v in m) for m in (a, b))
    assert H.inner_products(a, b, H.primes_for(bound)).tolist() == exact
