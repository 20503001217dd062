"""The merge into current values, the yearly release and the replay of rejected rows, on small tables and against SQL."""

import datetime as dt

import pytest

from waitlens import schema as S
from waitlens.operators import audit, staging
from waitlens.plans import etl, merge, replay
from waitlens.plans.versions import current_folder, read_current
from waitlens.sources.warehouse import Warehouse

from .conftest import data_dir
from .small import fact_row, small_warehouse

HIP, EARLY, LATE = "Hip Replacement", dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


def sheet(spark, rows):
    """Made-up landed rows: (file, row, time, province, level, region, result[, procedure])."""
    full = [(f, n, t, p, lvl, reg, (rest or [HIP])[0], "50th Percentile", "2023", "Days", v) for f, n, t, p, lvl, reg, v, *rest in rows]
    return spark.createDataFrame(full, S.SHEET_ROWS_SCHEMA)


def values(df):
    return {(r.province_id, r.region_name): (r.indicator_result and float(r.indicator_result), r.outcome) for r in df.collect()}


def test_merge_in_any_order_and_again(spark, scratch_dir):
    wh = small_warehouse(spark, [fact_row("Ontario", HIP, S.P50, 2023, 100), fact_row("Quebec", HIP, S.P50, 2023, 90),
                                 fact_row("Ontario", HIP, S.P50, 2023, 5, "Regional", None)])
    early = sheet(spark, [("a", 4, EARLY, "Ontario", "Provincial", "N/A", "110.005"), ("a", 5, EARLY, "Alberta", "Provincial", None, "7"),
                          ("a", 6, EARLY, "Ontario", "Regional", " N/A", "8"), ("a", 7, EARLY, "Ontario", "Regional", " East ", "9")])
    late = sheet(spark, [("b", 4, LATE, "Ontario", "Provincial", "", "120"), ("b", 5, LATE, "Alberta", "Provincial", "", "n/a")])
    bad = sheet(spark, [("c", 4, LATE, "Quebec", "Provincial", "", "1"), ("c", 5, LATE, "Quebec", "Provincial", "", "-1")])
    want = {(7, None): (120.0, "updated"), (9, None): (90.0, "unchanged"), (1, None): (None, "inserted"), (7, "East"): (9.0, "inserted")}
    for root, steps in ((scratch_dir + "/x", (early, late, bad, early)), (scratch_dir + "/y", (late, early.union(bad)))):
        for step in steps:
            got = merge.merge_workbooks(step, wh, root)
        assert values(got) == want == values(read_current(spark, f"{root}/{merge.CURRENT_VALUES}"))
        assert [r.source_row for r in read_current(spark, f"{root}/{merge.UNPLACED}").collect()] == [6]


def test_readers_keep_the_old_table_until_the_switch(spark, scratch_dir, monkeypatch):
    wh, path = small_warehouse(spark, [fact_row("Ontario", HIP, S.P50, 2023, 100)]), f"{scratch_dir}/{merge.CURRENT_VALUES}"
    merge.merge_workbooks(sheet(spark, []), wh, scratch_dir)
    old = current_folder(spark, path)
    monkeypatch.setattr("waitlens.plans.versions.make_current", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        merge.merge_workbooks(sheet(spark, [("a", 4, EARLY, "Ontario", "Provincial", "", "1")]), wh, scratch_dir)
    assert current_folder(spark, path) == old and values(read_current(spark, path)) == {(7, None): (100.0, "unchanged")}


def test_release(spark, scratch_dir):
    rows = [fact_row("Ontario", HIP, S.P50, y, v) for y, v in ((2020, 50), (2022, 60), (2023, 45))]
    rows += [fact_row(p, HIP, m, 2023, v) for p, m, v in (("Quebec", S.P50, 45), ("Alberta", S.P50, 50), ("Manitoba", S.VOL, 9))]
    rows += [fact_row("Ontario", HIP, S.P50, 2023, 10, "Regional", "East")]
    got = merge.publish_release(sheet(spark, []), small_warehouse(spark, rows), scratch_dir)
    assert {(r.province_name, r.region_name, r.data_year): (r.wait_change and float(r.wait_change), r.wait_rank) for r in got.collect()} == {
        ("Ontario", None, 2020): (None, 1), ("Ontario", None, 2022): (None, 1), ("Ontario", None, 2023): (-15.0, 1),
        ("Quebec", None, 2023): (None, 1), ("Alberta", None, 2023): (None, 3), ("Manitoba", None, 2023): (None, None),
        ("Ontario", "East", 2023): (None, 1)}
    lines = [r.value for r in spark.read.text(current_folder(spark, f"{scratch_dir}/{merge.RELEASE}")).collect()]
    assert any(line.startswith("province_name,reporting_level,region_name,procedure_name,data_year,median_wait") for line in lines)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_a_plain_loop(spark, scratch_dir, scale):
    wh = Warehouse(spark, data_dir(scale))
    text = lambda v: v and v.strip() not in ("", "N/A") and v.strip() or None
    key = lambda r: (r.province_id, r.procedure_id, r.metric_id, r.reporting_level_id, text(r.region_name), r.data_year)
    low = lambda v: (v is not None, v)
    stored, landed = {}, {}
    for r in audit.visible_fact_rows(wh.fact, wh.audit).collect():
        entry = (low(r.created_at), low(r.indicator_result))
        stored[key(r)] = max(stored.get(key(r), entry), entry)
    done = {tuple(r)[:2] for r in etl.plan_outcomes(etl.plan_rows(wh.sheet_rows, wh)).where("load_status = 'completed'").select(
        "source_file", "file_modified_at").collect()}
    rows = etl.plan_rows(wh.sheet_rows, wh).where("row_ok").selectExpr("*", "try_cast(indicator_result as decimal(10,2)) as v").collect()
    for r in rows:
        if (r.source_file, r.file_modified_at) in done:
            entry = (r.file_modified_at, r.source_file, r.source_row, low(r.v))
            landed[key(r)] = max(landed.get(key(r), entry), entry)
    want = {}
    for k in {*stored, *landed}:
        if k[3] == 2 and k[4] is None:
            continue
        old, new = stored.get(k), landed.get(k)
        want[k] = ((new or old)[-1][1], "inserted" if not old else "updated" if new and new[-1] != old[-1] else "unchanged")
    got = merge.merge_workbooks(wh.sheet_rows, wh, scratch_dir).collect()
    assert len(got) == len(want) and {tuple(r)[:6]: tuple(r)[6:] for r in got} == want


def test_replay_once(spark, scratch_dir):
    wh = small_warehouse(spark, [])
    rows = [("a", 4, EARLY, "ontario", "provincial", None, "5"), ("a", 5, EARLY, "Nova", "Provincial", "x" * 101, "5"),
            ("a", 6, EARLY, "Nova", "Provincial", "", "-5"), ("a", 7, EARLY, "Yukon", None, "", "5", "MRI"),
            ("a", 8, EARLY, None, "Provincial", "", "5"), ("a", 9, EARLY, "Ontario", "Provincial", "", "5"),
            ("a", 10, EARLY, " ", "Provincial", "", "n/a")]
    staged = staging.staged_sheet_rows(sheet(spark, rows), tag=False)
    for _ in range(2):
        got = {r.source_row: (r.province_id, r.unresolved, r.status) for r in replay.replay_quarantine(staged, wh, scratch_dir).collect()}
        assert got == {4: (7, [], "recovered"), 5: (6, [], "invalid"), 6: (6, [], "invalid"),
                       7: (None, ["province", "procedure", "reporting_level"], "unresolved"), 8: (None, ["province"], "unresolved"),
                       10: (None, ["province"], "unresolved")}
        facts = Warehouse(spark, scratch_dir)
        assert [(r.province_id, r.reporting_level_id, float(r.indicator_result)) for r in audit.visible_fact_rows(
            facts.fact, facts.audit).collect()] == [(7, 1, 5.0)]
        left = read_current(spark, f"{scratch_dir}/{replay.QUARANTINE}").collect()
        assert {r.source_row for r in left} == {5, 6, 7, 8, 10}
