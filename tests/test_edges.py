"""Inputs at the edge of the rules: files out of order, blank and oversized cells, absent columns, exact limits."""

import datetime as dt

from pyspark.sql import functions as F

from tests.small import small_warehouse
from waitlens import schema as S
from waitlens.operators import  staging
from waitlens.plans import etl, seed, snapshots
from waitlens.sources.warehouse import Warehouse
from waitlens.streaming.stream_load import finish_stream_load, start_stream_load

HIP = "Hip Replacement"


def landed(spark, file, day, results, start=4):
    # Made-up sheet rows.
    when = dt.datetime(2024, 1, day)
    return spark.createDataFrame([(file, start + i, when, "Ontario", "Provincial", "N/A", HIP, S.P50, "2022", "Days", r)
                                  for i, r in enumerate(results)], S.SHEET_ROWS_SCHEMA)


def test_files_out_of_order_are_all_loaded(spark, scratch_dir):
    wh, parts = small_warehouse(spark, []), []
    for n, (file, day, results, start) in enumerate([("b", 2, ["1"], 4), ("c", 3, ["2", "3"], 4), ("a", 1, ["4"], 4), ("a", 1, ["5"], 5)]):
        parts.append(landed(spark, file, day, results, start))
        parts[-1].coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        start_stream_load(spark, f"{scratch_dir}/in", wh, f"{scratch_dir}/out", f"{scratch_dir}/log").awaitTermination()
    got = finish_stream_load(spark, wh, f"{scratch_dir}/out").collect()
    assert {(r.source_file, r.records_inserted) for r in got} == {("a", 2), ("b", 1), ("c", 2)}


def test_one_bad_value_fails_one_file_and_blank_files_are_reported(spark, scratch_dir):
    sheet = landed(spark, "good", 1, ["5"]).union(landed(spark, "large", 1, ["123456789012"]))
    blank = landed(spark, "blank", 1, [None]).select("source_file", "source_row", "file_modified_at", *[
        F.lit(None).cast("string").alias(c) for c in S.SHEET_COLUMNS])
    got = etl.run_workbook_load(sheet.union(blank), small_warehouse(spark, []), scratch_dir).collect()
    assert {(r.source_file, r.records_processed, r.load_status) for r in got} == {
        ("good", 1, "completed"), ("large", 1, "failed"), ("blank", 0, "completed")}


def test_absent_columns_and_long_years(spark):
    sheet = landed(spark, "f", 1, ["5"])
    assert not staging.load_gates(sheet.drop("metric")).first().extract_ok
    assert staging.sheet_structure_report(sheet.drop("metric")).first().missing_columns == ["metric"]
    assert staging.staged_sheet_rows(sheet.withColumn("data_year", F.lit("20232023202"))).count() == 0


def test_an_empty_star_schema_can_be_read_and_snapshots_switch(spark, scratch_dir):
    seed.create_star_schema(spark, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    assert wh.fact.count() == 0
    for _ in range(2):
        assert snapshots.refresh_snapshots(spark, wh, f"{scratch_dir}/views").first().status == "completed"
    assert snapshots.read_snapshot(spark, f"{scratch_dir}/views", "dashboard_summary").count() == 5
    assert snapshots.refresh_snapshots(spark, wh, "no-such-scheme://x").first().status == "failed"
