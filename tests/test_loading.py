"""Staging and audited loading on small landed sheets built here, with deliberately dirty cells."""

import datetime as dt

import pytest

from waitlens import schema as S
from waitlens.operators import audit, mapping, staging
from waitlens.plans import etl

from .small import small_warehouse

T1 = dt.datetime(2024, 3, 1, 9, 0)
T2 = dt.datetime(2024, 4, 1, 9, 0)
GOOD = "landing/2024/on/good.xlsx"
BAD = "landing/2024/qc/bad.xlsx"


def sheet_rows(spark):
    # Made-up landed rows: padded, cased and unknown names, odd years and results, blank and repeated rows.
    rows = [
        (GOOD, 4, T1, "Ontario", "Provincial", "N/A", "Hip Replacement", "50th Percentile", "2023", "Days", "120.5"),
        (GOOD, 5, T1, "\tOntario ", "Provincial", "N/A", " Hip Replacement", "Volume", "2023.0", "Cases", "1,234"),
        (GOOD, 6, T1, "ontario", "Provincial", "N/A", "Hip Replacement", "50th Percentile", "2022", "Days", "n/a"),
        (GOOD, 7, T1, "Ontario", "Provincial", "N/A", "Hip Replacement", "50th Percentile", "2019FY", "Days", "5"),
        (GOOD, 8, T1, "Ontario", "Provincial", "N/A", "Hip Replacement", "50th Percentile", "2007", "Days", "5"),
        (GOOD, 9, T1, None, None, None, None, None, None, None, None),
        (GOOD, 10, T1, None, None, None, None, None, None, "Days", None),
        (GOOD, 4, T1, "Ontario", "Provincial", "N/A", "Hip Replacement", "50th Percentile", "2023", "Days", "120.5"),
        (BAD, 4, T2, "Quebec", "Provincial", "N/A", "MRI Scan", "50th Percentile", "2021", "Days", "-1"),
        (BAD, 5, T2, "Quebec", "Provincial", "N/A", "MRI Scan", "90th Percentile", "2021", "Days", "80"),
        (BAD, 6, T2, "Nova", "Provincial", "N/A", "MRI", "90th Percentile", "2021", "Days", " 85 "),
    ]
    return spark.createDataFrame(rows, S.SHEET_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def wh(spark):
    return small_warehouse(spark, [])


def test_staging_rules(spark):
    st = {r.source_row if r.source_file == GOOD else -r.source_row: r
          for r in staging.staged_sheet_rows(sheet_rows(spark)).collect()}
    assert sorted(st) == [-6, -5, -4, 4, 5, 6]
    assert st[5].province_name == "Ontario" and st[5].procedure_name == "Hip Replacement"
    assert st[5].indicator_result is None and st[5].data_quality_flag == "n/a" and st[5].data_year == 2023
    assert st[4].indicator_result == 120.5 and st[4].data_quality_flag == "good"
    assert st[-6].indicator_result == 85.0
    assert len({r.load_id for r in st.values()}) == 2
    gates = {r.source_file: r for r in staging.load_gates(sheet_rows(spark)).collect()}
    assert (gates[GOOD].extracted_rows, gates[GOOD].staged_rows) == (5, 3)
    blank = staging.blank_row_filter(sheet_rows(spark)).count()
    assert blank == 9


def test_mapping(spark, wh):
    st = staging.staged_sheet_rows(sheet_rows(spark))
    loose = {r.province_name: r.province_id for r in mapping.loose_province_match(st, wh).collect()}
    assert loose == {"Ontario": 7, "ontario": 7, "Quebec": 9, "Nova": 6}
    lookup = {(r.kind, r.name): r.id for r in mapping.procedure_metric_lookup(st, wh).collect()}
    assert lookup[("procedure", "MRI")] is None and lookup[("procedure", "Hip Replacement")] == 9
    status = {r.source_row: r.status for r in mapping.dimension_key_mapping(st, wh).collect() if r.source_file == GOOD}
    assert status[6] == "Row 6: Missing dimension mapping" and status[4] == "accepted"


def test_load_is_audited_and_all_or_nothing(spark, wh, scratch_dir):
    out = {r.source_file: r for r in etl.run_workbook_load(sheet_rows(spark), wh, scratch_dir).collect()}
    good, bad = out[GOOD], out[BAD]
    assert (good.records_processed, good.records_filtered, good.records_inserted, good.records_failed,
            good.load_status) == (5, 2, 2, 1, "completed")
    assert (bad.records_processed, bad.records_inserted, bad.records_failed, bad.load_status) == (3, 0, 3, "failed")
    fact = spark.read.parquet(f"{scratch_dir}/{S.FACT}.parquet")
    events = spark.read.parquet(f"{scratch_dir}/{S.AUDIT}.parquet")
    assert fact.count() == 2
    assert audit.visible_fact_rows(fact, events).count() == 2
    states = {r.source_file: r.load_status for r in audit.load_audit_state(events).collect()}
    assert states == {GOOD: "completed", BAD: "failed"}
    rejected = spark.read.parquet(f"{scratch_dir}/{etl.REJECTED}.parquet").collect()
    assert {r.error_message for r in rejected} >= {"Row 6: Missing dimension mapping"}
    again = {r.source_file: tuple(r) for r in etl.run_workbook_load(sheet_rows(spark), wh, scratch_dir).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}
    assert spark.read.parquet(f"{scratch_dir}/{S.FACT}.parquet").count() == 2
    totals = etl.etl_run_totals(etl.load_outcomes(spark, scratch_dir)).collect()[0]
    assert (totals.loads_completed, totals.loads_failed, totals.records_inserted) == (1, 1, 2)


def test_stalled_loads_stay_invisible(spark, wh):
    from .small import fact_row
    t = dt.datetime(2024, 1, 1)
    rows = [fact_row("Ontario", "CT Scan", S.P50, 2023, 10, load_id="a"),
            fact_row("Ontario", "CT Scan", S.P50, 2022, 11, load_id="b"),
            fact_row("Ontario", "CT Scan", S.P50, 2021, 12, load_id=None)]
    events = [("a", t, "f1", 1, None, None, None, "in_progress", None, None),
              ("a", t + dt.timedelta(seconds=5), "f1", 1, 1, 0, 0, "completed", None, 5),
              ("b", t, "f2", 1, None, None, None, "in_progress", None, None),
              ("b", t, "f2", 1, None, None, None, "in_progress", None, None)]
    small = small_warehouse(spark, rows, events)
    visible = {r.load_id for r in audit.visible_fact_rows(small.fact, small.audit).collect()}
    assert visible == {"a", None}
    stalled = audit.stalled_loads(small.fact, small.audit).collect()
    assert [(r.load_id, r.orphan_rows) for r in stalled] == [("b", 1)]
