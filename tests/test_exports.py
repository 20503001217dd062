"""Dated CSV files: name, header, order of the rows, and a second run on the same day."""

import csv
import datetime as dt
import os

from waitlens import schema as S
from waitlens.plans import exports

from .small import fact_row, series, small_warehouse

DAY = dt.date(2024, 3, 5)


def read(path):
    with open(path, newline="") as file:
        return list(csv.reader(file))


def test_rows_keep_their_order(spark, scratch_dir):
    rows = spark.range(0, 5000, 1, 16).selectExpr("id", "hash(id) AS mixed", "if(id % 7 = 0, null, 'a,\"b') AS text")
    ordered = rows.orderBy("mixed")
    for _ in range(2):
        assert exports.write_csv(ordered, f"file://{scratch_dir}/", "mixed_", DAY)[0] == 5000
    assert [f for f in os.listdir(scratch_dir) if not f.endswith(".crc")] == ["mixed_20240305.csv"]
    header, *lines = read(f"{scratch_dir}/mixed_20240305.csv")
    assert header == ["id", "mixed", "text"]
    assert [int(line[0]) for line in lines] == [r.id for r in ordered.collect()]


def test_no_file_without_rows(spark, scratch_dir):
    assert exports.write_csv(spark.range(0), scratch_dir, "none_", DAY) == (0, None)
    assert os.listdir(scratch_dir) == []


def test_report_files(spark, scratch_dir):
    rows = series("Ontario", "Hip Replacement", [100, 110, 125, 120, 140]) + series("Quebec", "Hip Replacement", [90, 80], 2022)
    rows += [fact_row(p, "Hip Replacement", S.BENCH, 2023, v) for p, v in (("Ontario", 55), ("Quebec", 91))]
    wh = small_warehouse(spark, rows)
    done = {r.report: (r.rows_exported, r.file_prefix) for r in exports.report_suite(spark, wh, scratch_dir, run_date=DAY).collect()}
    assert done == {"provincial": (2, "provincial_summary_"), "trends": (1, "trend_analysis_"),
                    "benchmark": (2, "benchmark_compliance_")}
    header, ontario = read(f"{scratch_dir}/trend_analysis_20240305.csv")
    assert header == ["province", "procedure", "trend_category", "percent_change", "r_squared", "years_of_data", "average_wait"]
    assert ontario == ["Ontario", "Hip Replacement", "Increasing", "40.0", "0.88", "5", "119.0"]
    header, *lines = read(f"{scratch_dir}/benchmark_compliance_20240305.csv")
    assert header == ["province", "procedure", "compliance", "median_wait", "p90_wait", "volume", "category", "improvement_needed"]
    assert [line[:4] for line in lines] == [
        [r.province, r.procedure, str(r.compliance), str(r.median_wait)] for r in exports.benchmark_compliance_export(wh).collect()]
    assert {line[0]: line[2:4] for line in lines} == {"Ontario": ["55.00", "140.00"], "Quebec": ["91.00", "80.00"]}
    summary = read(f"{scratch_dir}/provincial_summary_20240305.csv")
    assert summary[0] == ["province_name", "avg_wait_time", "median_wait_time", "total_records", "procedures_count"]
    assert {line[0]: line[3] for line in summary[1:]} == {"Ontario": "2", "Quebec": "2"}
