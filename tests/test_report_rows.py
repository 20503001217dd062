"""Reports on small made-up tables whose answers are worked out by hand."""

import datetime as dt
import math

import pytest

from waitlens import schema as S
from waitlens.operators import dashboard, mapping, staging, summaries

from .small import T0, fact_row, series, small_warehouse

HIP, KNEE = "Hip Replacement", "Knee Replacement"
SHEET = ("source_file string, source_row bigint, file_modified_at timestamp_ntz, province_territory string, reporting_level string, "
         "region_name string, indicator string, metric string, data_year string, unit_of_measurement string, indicator_result string")


@pytest.fixture(scope="module")
def wh(spark):
    rows = series("Ontario", HIP, [100, 110, 125, 120, 140]) + series("Quebec", HIP, [90, 85, 95, 80, 70])
    rows += series("Alberta", HIP, [50, 50, 50]) + series("Manitoba", HIP, [0, 5, 10]) + series("Canada", HIP, [10, 20, 30])
    audit = [("a", dt.datetime(2024, 1, 1), "a.xlsx", 5, None, None, None, "started", None, None),
             ("a", dt.datetime(2024, 1, 2), "a.xlsx", 5, 5, 0, 0, "completed", None, 9),
             ("b", dt.datetime(2024, 1, 5), "b.xlsx", 5, None, None, None, "started", None, None)]
    return small_warehouse(spark, rows + [fact_row("Ontario", KNEE, S.P50, 2018, None)], audit)


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [("a.xlsx", 4, T0, " Ontario ", "Provincial", None, HIP + " ", S.P50, " 2023 ", "Days", " +12.5"),
            ("a.xlsx", 5, T0, "ontario", "Provincial", "", "Knee", S.P50, "2022", "Days", "-3"),
            ("a.xlsx", 6, T0, "Ontario", "Provincial", None, None, "Volume", "2023", "Cases", "n/a"),
            ("a.xlsx", 7, T0, *[None] * 8),
            ("b.xlsx", 4, T0, "Quebec", "Provincial", None, HIP, S.P50, "1999", "Days", "1e3")]
    return spark.createDataFrame(rows, SHEET)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_heatmap(wh):
    cells = {r.province_name: r.asDict() for r in summaries.provincial_heatmap(wh).collect()}
    assert {p: c[HIP] for p, c in cells.items()} == {"Ontario": 119.0, "Quebec": 84.0, "Alberta": 50.0, "Manitoba": 5.0}
    assert all(c[KNEE] is None for c in cells.values())


def test_data_freshness(wh):
    assert rows_of(dashboard.data_freshness(wh).selectExpr("* except (data_completeness_pct)", "string(data_completeness_pct)")) == [
        ("ETL Load History", 2024, 2, 2, 1, dt.datetime(2024, 1, 5), "50.0"),
        ("Wait Times Data", 2023, 6, 20, 19, T0, "95.0")]


def test_sheet_types(sheet):
    typed = staging.clean_data_types(sheet).select("source_row", "province_name", "region_name", "procedure_name", "data_year",
                                                  "indicator_result")
    assert rows_of(typed) == [(4, "Ontario", None, HIP, 2023.0, 12.5), (4, "Quebec", None, HIP, 1999.0, None),
                              (5, "ontario", "", "Knee", 2022.0, -3.0), (6, "Ontario", None, None, 2023.0, None),
                              (7, None, None, None, None, None)]


def test_column_names(spark):
    odd = spark.createDataFrame([(1, 2, 3)], "`  Data Year ` int, `Région  A` int, `a-B` int")
    assert staging.clean_column_names(odd).columns == ["data_year", "région__a", "a-b"]


def test_staged_rows_reports(sheet, wh):
    assert rows_of(staging.staged_validation_report(sheet)) == [("a.xlsx", T0, 3, 2, 0, 1, 2022, 2023, 2, 2)]
    staged = staging.staged_sheet_rows(sheet, tag=False)
    assert rows_of(mapping.dimension_mapping_report(staged, wh)) == [("procedures", 2, 1, 1, ["Knee"]), ("provinces", 2, 1, 1, ["ontario"])]


def test_column_completeness(sheet):
    found = {r.column_name: r for r in staging.column_completeness(sheet).collect()}
    assert list(found) == sheet.columns
    assert tuple(found["region_name"])[1:] == (1, 5, 20.0, True, True)
    assert tuple(found["source_row"])[1:] == (5, 5, 100.0, False, True)
    without = {r.column_name: r.is_valid for r in staging.column_completeness(sheet.where("source_row <> 5")).collect()}
    assert [c for c, valid in without.items() if not valid] == ["region_name"]


def test_approximate_quartiles_stay_within_their_rank_error(spark):
    values = [(7 * i) % 400 for i in range(400)]  # 0 to 399, mixed, so a value is its own rank
    wh = small_warehouse(spark, [fact_row("Ontario", HIP, S.P50, 2023, v, region=str(v)) for v in values] + series("Quebec", KNEE, [8], 2023))
    got = {r.province_name: r for r in summaries.approximate_wait_quartiles(wh, accuracy=100).collect()}
    assert tuple(got["Quebec"]) == (KNEE, "Quebec", 1, 8.0, 8.0, 8.0) and got["Ontario"].records == 400
    for share, value in zip((0.25, 0.5, 0.75), tuple(got["Ontario"])[3:]):
        assert abs(value - share * 400) <= 400 / 100 + 1
