"""Adjusted waits of regions against a least-squares fit with one column per region and cell."""

import numpy as np
import pytest

from waitlens import schema as S
from waitlens.operators.regions import adjusted_region_waits
from waitlens.operators.selection import multi_metric_pivot
from waitlens.sources.warehouse import Warehouse

from .conftest import data_dir
from .small import fact_row, small_warehouse


def plain_fit(rows):
    """(province, region, procedure, year, wait) rows to {region: (rows, linked regions, ratio)}."""
    regions, cells = sorted({r[:2] for r in rows}), sorted({r[2:4] for r in rows})
    table = np.zeros((len(rows), len(regions) + len(cells)))
    for i, r in enumerate(rows):
        table[i, regions.index(r[:2])] = table[i, len(regions) + cells.index(r[2:4])] = 1
    effects = np.linalg.lstsq(table, np.log([float(r[4]) for r in rows]), rcond=None)[0]
    sets = {r: {r} for r in regions}
    for cell in cells:
        merged = set().union(*(sets[r[:2]] for r in rows if r[2:4] == cell))
        sets |= {r: merged for r in merged}
    effect = dict(zip(regions, effects))
    return {r: (sum(row[:2] == r for row in rows), len(sets[r]), np.exp(effect[r] - np.mean([effect[o] for o in sets[r]])))
            for r in regions}


def check(got, want):
    got = {(r.province_name, r.region_name): tuple(r)[2:] for r in got.collect()}
    assert got.keys() == want.keys()
    for region, row in want.items():
        assert got[region][:2] == row[:2] and got[region][2] == pytest.approx(row[2], rel=1e-7), region


def test_small_sets(spark):
    def regional(region, procedure, year, wait, level="Regional"):
        return fact_row("Ontario", procedure, S.P50, year, wait, level, region)
    hip, knee, cataract = "Hip Replacement", "Knee Replacement", "Cataract Surgery"
    rows = [regional("North", hip, 2020, 100), regional("South", hip, 2020, 50), regional("South", knee, 2021, 80),
            regional("East", knee, 2021, 120), regional("East", hip, 2022, 30), regional("Alone", cataract, 2020, 70)]
    got = adjusted_region_waits(small_warehouse(spark, rows + [
        regional("North", hip, 2021, 0), regional("North", hip, 2019, None), regional("N/A", hip, 2020, 900),
        regional("North", hip, 2020, 999, "Provincial")]))
    check(got, plain_fit([("Ontario", r, p, y, w) for r, p, y, w in [
        ("North", hip, 2020, 100), ("South", hip, 2020, 50), ("South", knee, 2021, 80), ("East", knee, 2021, 120),
        ("East", hip, 2022, 30), ("Alone", cataract, 2020, 70)]]))
    ratios = {r.region_name: (r.linked_regions, r.wait_ratio) for r in got.collect()}
    assert ratios["Alone"] == (1, 1.0) and ratios["North"][1] / ratios["South"][1] == pytest.approx(2)
    assert adjusted_region_waits(small_warehouse(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    from waitlens.operators.indicators import clean_region
    wh = Warehouse(spark, data_dir(scale))
    rows = multi_metric_pivot(wh).where("reporting_level = 'Regional' and p50_days > 0").select(
        "province_name", clean_region("region_name").alias("region"), "procedure_name", "data_year", "p50_days").where("region is not null")
    check(adjusted_region_waits(wh), plain_fit([tuple(r) for r in rows.collect()]))
