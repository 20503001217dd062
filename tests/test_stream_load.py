"""Streamed loads: the same outcome and the same visible rows as one batch load, whatever lands when."""

import datetime as dt
import glob

from waitlens import schema as S
from waitlens.operators.audit import visible_fact_rows
from waitlens.plans import etl
from waitlens.sources.warehouse import Warehouse
from waitlens.streaming.stream_load import finish_stream_load, start_stream_load

from .small import small_warehouse


def test_parts_of_a_file_that_come_late(spark, scratch_dir):
    wh, root = small_warehouse(spark, []), scratch_dir + "/stream"
    # Made-up rows: file a arrives in three parts, the last one after a restart; file b has a bad row that comes late.
    row = lambda name, n, value="5": (f"{name}.xlsx", n, dt.datetime(2024, 1, ord(name) - 96), "Ontario", "Provincial", "N/A",
                                      "CT Scan", "50th Percentile", "2023", "Days", value)
    steps = [[[row("a", 4)], [row("b", 4)], [row("c", 4)], [row("a", 5), row("a", 4)]], [[row("d", 4)], [row("a", 6), row("b", 5, "-1")]]]
    everything = spark.createDataFrame([r for step in steps for part in step for r in part], S.SHEET_ROWS_SCHEMA)
    for step in steps:
        for part in step:
            spark.createDataFrame(part, S.SHEET_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start_stream_load(spark, f"{root}/landing", wh, f"{root}/warehouse", f"{root}/log").awaitTermination()
    got = sorted(tuple(r) for r in finish_stream_load(spark, wh, f"{root}/warehouse").collect())
    want = sorted(tuple(r) for r in etl.run_workbook_load(everything, wh, scratch_dir + "/batch").collect())
    assert got == want and [r[4] for r in got] == [3, 0, 1, 1]

    def visible(folder):
        stored = Warehouse(spark, folder)
        return visible_fact_rows(stored.fact, stored.audit).count()
    assert visible(f"{root}/warehouse") == visible(scratch_dir + "/batch") == 5


def test_one_large_file_is_dealt_out(spark, scratch_dir):
    # Made-up rows of one month, landed as a single file; the setting makes a few rows count as many.
    rows = [(f"{n}.xlsx", 4, dt.datetime(2024, 1, 1), "Ontario", "Provincial", "N/A", "CT Scan", "50th Percentile", "2023", "Days", "5")
            for n in range(200)]
    spark.createDataFrame(rows, S.SHEET_ROWS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(setting, "1b")
    try:
        start_stream_load(spark, f"{scratch_dir}/landing", small_warehouse(spark, []), f"{scratch_dir}/to", f"{scratch_dir}/log").awaitTermination()
    finally:
        spark.conf.unset(setting)
    assert len(glob.glob(f"{scratch_dir}/to/landed_rows.parquet/**/*.parquet", recursive=True)) > 1
    assert spark.read.schema(S.SHEET_ROWS_SCHEMA).parquet(f"{scratch_dir}/to/landed_rows.parquet").count() == 200
