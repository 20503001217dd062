"""Dated CSV exports of the province summary, the recent trends and reported benchmark compliance."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.operators.compliance import reported_benchmark_compliance
from waitlens.operators.summaries import province_summary
from waitlens.operators.trends import series_trend_fit
from waitlens.sources.warehouse import Warehouse

PREFIXES = {"provincial": "provincial_summary_", "trends": "trend_analysis_", "benchmark": "benchmark_compliance_"}


def provincial_summary_export(wh: Warehouse) -> DataFrame:
    """Rows of the 2022-2023 province summary."""
    return province_summary(wh, 2022, 2023)


def trend_analysis_export(wh: Warehouse) -> DataFrame:
    """Linear trends of 2018-2023 median waits, renamed for the export."""
    fits = series_trend_fit(wh, 2018, 2023)
    return fits.select(F.col("province_name").alias("province"), F.col("procedure_name").alias("procedure"),
                       "trend_category", "percent_change", "r_squared", "years_of_data", "average_wait")


def benchmark_compliance_export(wh: Warehouse, year: int = 2023) -> DataFrame:
    """Reported compliance of one year, renamed for the export, in report order."""
    rows = reported_benchmark_compliance(wh, year)
    return rows.select(F.col("province_name").alias("province"), F.col("procedure_name").alias("procedure"),
                       F.col("benchmark_compliance").alias("compliance"),
                       F.col("median_wait_time").alias("median_wait"), F.col("p90_wait_time").alias("p90_wait"),
                       F.col("total_volume").alias("volume"), F.col("compliance_category").alias("category"),
                       "improvement_needed")


def write_csv(df: DataFrame, out_dir: str, prefix: str, run_date: dt.date | None = None) -> tuple[int, str | None]:
    """Write ``df`` as one CSV file with a header named ``{prefix}{YYYYMMDD}.csv``; no file for no rows.

    The rows keep the order of ``df``. Spark writes them into a new folder in
    ``out_dir``, which may lie on any file system that Spark can reach. The
    file then takes its dated name in one step, in place of an earlier one of
    that day, and the folder made here is removed.
    Returns (rows written, path or None).
    """
    spark, stamp = df.sparkSession, (run_date or dt.date.today()).strftime("%Y%m%d")
    target = f"{out_dir.rstrip('/')}/{prefix}{stamp}.csv"
    staged = df.withColumn("_place", F.monotonically_increasing_id()).persist()
    try:
        n = staged.count()
        if n == 0:
            return 0, None
        parts = f"{out_dir.rstrip('/')}/.{prefix}{stamp}-{uuid.uuid4().hex}"
        staged.repartition(1).sortWithinPartitions("_place").drop("_place").write.option("header", True).csv(parts)
        _take_single_part(spark, parts, target)
        return n, target
    finally:
        staged.unpersist()


def _take_single_part(spark: SparkSession, parts: str, target: str) -> None:
    """Rename the one file that Spark wrote into ``parts`` to ``target`` and remove the folder, by Hadoop's file interface."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(parts)
    files = folder.getFileSystem(conf)
    folder = files.makeQualified(folder)
    part = next(f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-"))
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), conf)
    context.rename(part, files.makeQualified(jvm.org.apache.hadoop.fs.Path(target)), options)
    files.delete(folder, True)


def report_suite(spark: SparkSession, wh: Warehouse, out_dir: str, report: str = "all",
                 run_date: dt.date | None = None) -> DataFrame:
    """Write the requested reports ('all' or one of provincial, trends, benchmark); one row per report."""
    builders = {"provincial": provincial_summary_export, "trends": trend_analysis_export,
                "benchmark": benchmark_compliance_export}
    chosen = list(builders) if report == "all" else [report]
    results = []
    for name in chosen:
        n, _ = write_csv(builders[name](wh), out_dir, PREFIXES[name], run_date)
        results.append((name, n, PREFIXES[name]))
    return spark.createDataFrame(results, "report string, rows_exported bigint, file_prefix string")
