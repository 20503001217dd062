"""Forecasts and estimates: accuracy on held-out years, and independence from them."""

import pytest
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.operators import forecasts
from waitlens.operators.selection import multi_metric_pivot
from waitlens.sources.warehouse import Warehouse

from .conftest import data_dir
from .small import series, small_warehouse


def waits(wh):
    found = {}
    for r in multi_metric_pivot(wh).where("p50_days is not null").collect():
        found.setdefault(tuple(r)[:4], {})[r.data_year] = float(r.p50_days)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_latest_value(spark, scale):
    wh = Warehouse(spark, data_dir(scale))
    known, got = waits(wh), {tuple(r)[:4]: r for r in forecasts.next_year_forecast(wh).collect()}
    assert set(got) == {k for k, v in known.items() if sum(y <= 2022 for y in v) >= 3}
    assert all(r.holdout_2023 >= 0 and 0 <= r.forecast_2024 < 1e6 for r in got.values())
    assert all((r.last_year, float(r.last_wait)) == max(known[k].items()) for k, r in got.items())
    scored = [(abs(r.holdout_2023 - known[k][2023]), abs(known[k][max(y for y in known[k] if y < 2023)] - known[k][2023]))
              for k, r in got.items() if 2023 in known[k]]
    assert sum(a for a, _ in scored) < sum(b for _, b in scored)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_estimates_beat_a_straight_line(spark, scale):
    wh = Warehouse(spark, data_dir(scale))
    known, errors, gaps = waits(wh), [], set()
    for r in forecasts.missing_wait_estimates(wh).collect():
        own = known[tuple(r)[:4]]
        assert r.estimated_days >= 0
        if r.kind == "gap":
            gaps.add(tuple(r)[:5])
            continue
        a, b = max(y for y in own if y < 2019), min(y for y in own if y > 2019)
        line = own[a] + (own[b] - own[a]) * (2019 - a) / (b - a)
        errors.append((abs(r.estimated_days - own[2019]), abs(line - own[2019])))
    assert gaps == {(*k, y) for k, v in known.items() for y in range(min(v), max(v)) if y not in v}
    assert len(errors) == sum(2019 in v and min(v) < 2019 < max(v) for v in known.values())
    assert sum(a for a, _ in errors) < sum(b for _, b in errors)


def test_held_out_years_are_not_used(spark):
    rows = [r for i, p in enumerate(("Ontario", "Quebec", "Alberta")) for r in series(p, "CT Scan", [20 + i * y % 7 for y in range(16)], 2008)]
    wh = small_warehouse(spark, rows)
    changed = lambda year: wh.with_table(S.FACT, wh.fact.withColumn("indicator_result", F.expr(
        f"cast(if(data_year = {year}, 3 * indicator_result, indicator_result) as decimal(10,2))")))
    forecast = lambda w: sorted((r.province_name, r.holdout_2023) for r in forecasts.next_year_forecast(w).collect())
    estimate = lambda w: sorted((r.province_name, r.estimated_days) for r in forecasts.missing_wait_estimates(w).collect())
    assert forecast(changed(2023)) == forecast(wh) != forecast(changed(2022))
    assert estimate(changed(2019)) == estimate(wh) != estimate(changed(2018))
    assert forecasts.next_year_forecast(small_warehouse(spark, [])).count() == 0
