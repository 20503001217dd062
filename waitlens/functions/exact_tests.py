"""Exact null distribution of the Mann-Whitney U statistic (no ties).

The number of arrangements of sizes (m, n) with U = u is the coefficient of
q^u in the Gaussian binomial [m + n choose m]_q. It depends only on the two
sample sizes, so it is computed once per distinct (n1, n2, U) row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import pandas as pd


def u_counts(m: int, n: int) -> list[int]:
    """Counts of arrangements for U = 0 .. m * n (exact integers)."""
    m, n = min(m, n), max(m, n)
    coeffs = [1] + [0] * (m * n)
    for i in range(1, m + 1):
        step = n + i
        for k in range(len(coeffs) - 1, step - 1, -1):
            coeffs[k] -= coeffs[k - step]
        for k in range(i, len(coeffs)):
            coeffs[k] += coeffs[k - i]
    return coeffs


def upper_tail(m: int, n: int, u: float) -> float:
    """P(U' >= u) under the null permutation distribution."""
    counts = u_counts(m, n)
    start = max(0, int(-(-u // 1)))
    return sum(counts[start:]) / comb(m + n, m)


def exact_tail_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: add ``p_exact`` = min(1, 2 P(U' >= U)) to rows of (n1, n2, u_big)."""
    for pdf in batches:
        p = [min(1.0, 2.0 * upper_tail(int(a), int(b), float(u)))
             for a, b, u in zip(pdf["n1"], pdf["n2"], pdf["u_big"])]
        yield pdf.assign(p_exact=p)
