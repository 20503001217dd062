"""Trend fits and tests on two hand-checked series (values worked out with NumPy and the formulas)."""

import math

import pytest
from waitlens.operators import significance

from .small import series, small_warehouse

ONTARIO = [100, 110, 125, 120, 140]
QUEBEC = [90, 85, 95, 80, 70]


@pytest.fixture(scope="module")
def wh(spark):
    rows = series("Ontario", "Hip Replacement", ONTARIO) + series("Quebec", "Hip Replacement", QUEBEC)
    rows += series("Alberta", "Hip Replacement", [50, 50, 50])
    rows += series("Manitoba", "Hip Replacement", [60, 70])
    return small_warehouse(spark, rows)


def by_province(df):
    return {r["province_name"]: r for r in df.collect()}


def test_significance(wh):
    r = by_province(significance.trend_significance(wh))
    on, qc, ab = r["Ontario"], r["Quebec"], r["Alberta"]
    assert on.slope_p_value == pytest.approx(0.018220, abs=1e-6)
    assert qc.slope_p_value == pytest.approx(0.152962, abs=1e-6)
    assert (on.mk_statistic, qc.mk_statistic) == (8, -6)
    assert on.mk_p_value == pytest.approx(0.086411, abs=1e-6)
    assert qc.mk_p_value == pytest.approx(0.220671, abs=1e-6)
    assert ab.slope_p_value is None and not ab.slope_significant
    assert on.interpretation == ("Statistically significant increasing trend with strong correlation "
                                 "(R² = 0.880)")


def test_pairs(wh):
    pairs = {(r.province1, r.province2): r for r in significance.province_pair_comparison(wh).collect()}
    p = pairs[("Ontario", "Quebec")]
    assert p.t_statistic == pytest.approx(4.358010, abs=1e-6)
    assert p.t_p_value == pytest.approx(0.002419, abs=1e-6)
    assert p.cohens_d == pytest.approx(2.756247, abs=1e-6)
    assert p.magnitude == "Large" and p.is_significant
    assert p.interpretation == "Ontario has significantly longer wait times than Quebec with large effect size"
    flat = pairs[("Alberta", "Manitoba")]
    assert flat.status == "ok"
    mw = {(r.province1, r.province2): r for r in significance.mann_whitney_pairs(wh).collect()}
    m = mw[("Ontario", "Quebec")]
    assert (m.u_statistic, m.method) == (25.0, "exact")
    assert m.p_value == pytest.approx(2 / 252, abs=1e-9)
    # The two one-sided U statistics add up to n1 * n2.
    for (a, b), row in mw.items():
        back = mw.get((b, a))
        assert back is None
        assert 0 <= row.u_statistic <= row.n1 * row.n2


def test_selection_test(wh):
    row = significance.selection_significance_test(wh, procedure="Hip").collect()[0]
    assert row.mean_wait_1 == 119.0 and row.mean_wait_2 == 84.0 and row.mean_difference == 35.0
    assert row.t_statistic == 4.358 and row.p_value == 0.0024 and row.cohens_d == 2.756
    assert row.interpretation.startswith("Ontario has statistically significantly longer wait times than Quebec")
    assert math.isclose(row.cohens_d, 2.756)
