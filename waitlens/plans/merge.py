"""Merge landed workbooks into one table of current values, and publish the yearly release from it.

Each indicator has one row in the table, however often it was submitted. The row keeps the newest stored and the newest landed
value, with their times. Merging therefore takes the greatest of both, and files may be merged in any order or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.operators.audit import visible_fact_rows
from waitlens.operators.indicators import REGIONAL, clean_region
from waitlens.operators.ranking import value_histogram
from waitlens.operators.staging import FILE_KEYS
from waitlens.plans.etl import plan_rows
from waitlens.plans.versions import read_current, replace_table
from waitlens.session import stored
from waitlens.sources.warehouse import Warehouse

CURRENT_VALUES, UNPLACED, RELEASE = "current_values", "regional_rows_without_region", "yearly_release"
KEYS = ("province_id", "procedure_id", "metric_id", "reporting_level_id", "region_name", "data_year")
MERGED_COLUMNS = (*KEYS, "indicator_result", "outcome")
LANDED = "struct<file_modified_at timestamp_ntz, source_file string, source_row bigint, indicator_result decimal(10,2)>"


def _placed(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Clean the region names and mark regional rows that have none as not ``placed``."""
    regional = wh.dimension(S.LEVELS).where(F.col("level_name") == REGIONAL).select(
        F.col("level_id").alias("reporting_level_id"), F.lit(True).alias("_regional")).distinct()
    rows = rows.withColumn("region_name", clean_region("region_name")).join(regional, "reporting_level_id", "left")
    return rows.withColumn("placed", F.col("_regional").isNull() | F.col("region_name").isNotNull()).drop("_regional")


def landed_rows(sheet: DataFrame, wh: Warehouse) -> DataFrame:
    """The mapped rows of all landed files but those that a load would reject as a whole."""
    value = F.col("indicator_result").try_cast("decimal(10,2)").alias("indicator_result")
    landed = F.struct("file_modified_at", "source_file", "source_row", value).cast(LANDED).alias("landed")
    rows = stored(_placed(plan_rows(sheet, wh).where("row_ok"), wh).select(*KEYS, "placed", "row_bad", landed), "planned-rows")
    rejected = rows.where("row_bad").select(*[F.col(f"landed.{c}").alias(c) for c in FILE_KEYS]).distinct()
    same_file = [rows[f"landed.{c}"].eqNullSafe(rejected[c]) for c in FILE_KEYS]
    return rows.join(rejected, same_file, "left_anti").drop("row_bad")


def merged_values(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """One row per indicator of the visible facts and the ``landed`` values, with the newest value and what became of it."""
    facts = _placed(visible_fact_rows(wh.fact, wh.audit), wh).where("placed").select(
        *KEYS, F.struct("created_at", "indicator_result").alias("stored"), F.lit(None).cast(LANDED).alias("landed"))
    both = facts.unionByName(landed.select(*KEYS, "landed"), allowMissingColumns=True)
    # Rows are sorted to find the newest. A number that nearly tells the indicators apart makes most comparisons short.
    newest = both.groupBy(F.xxhash64(*KEYS).alias("_order"), *KEYS).agg(F.max("stored").alias("stored"), F.max("landed").alias("landed"))
    old, new = F.col("stored.indicator_result"), F.col("landed.indicator_result")
    outcome = (F.when(F.col("stored").isNull(), "inserted").when(F.col("landed").isNotNull() & ~new.eqNullSafe(old), "updated")
               .otherwise("unchanged"))
    return newest.select(*KEYS, F.when(F.col("landed").isNotNull(), new).otherwise(old).alias("indicator_result"),
                         outcome.alias("outcome"), "stored", "landed")


def merge_workbooks(sheet: DataFrame, wh: Warehouse, target_root: str) -> DataFrame:
    """Merge the files of ``sheet`` into the table of current values under ``target_root`` and return that table.

    Readers see the old or the new table. Regional rows without a region name go to a table of their own.
    """
    spark = sheet.sparkSession
    landed = landed_rows(sheet, wh)
    values_path, unplaced_path = f"{target_root}/{CURRENT_VALUES}", f"{target_root}/{UNPLACED}"
    unplaced = landed.where("not placed").select(*KEYS, "landed.*")
    known, before = read_current(spark, unplaced_path), read_current(spark, values_path)
    replace_table((unplaced if known is None else unplaced.unionByName(known)).distinct(), unplaced_path)
    merged = landed.where("placed").select(*KEYS, "landed")
    if before is not None:
        merged = merged.unionByName(before.where("landed is not null").select(*KEYS, "landed"))
    return replace_table(merged_values(wh, merged), values_path).select(*MERGED_COLUMNS)


def yearly_release(values: DataFrame, wh: Warehouse) -> DataFrame:
    """The four indicators of each series and year side by side, with the change from the year before and the rank.

    The rank counts distinct waits in a histogram, so no task holds all series of a procedure.
    """
    named = values.where("indicator_result is not null")
    for table, key, name, to in ((S.PROVINCES, "province_id", "province_name", "province_name"),
                                 (S.PROCEDURES, "procedure_id", "procedure_name", "procedure_name"),
                                 (S.METRICS, "metric_id", "metric_name", "metric_name"),
                                 (S.LEVELS, "level_id", "level_name", "reporting_level")):
        own = "reporting_level_id" if table == S.LEVELS else key
        named = named.join(wh.dimension(table).select(F.col(key).alias(own), F.col(name).alias(to)), own)
    series = ("province_name", "reporting_level", "region_name", "procedure_name")
    value = lambda metric: F.max(F.when(F.col("metric_name") == metric, F.col("indicator_result")))
    wide = stored(named.groupBy(*series, "data_year").agg(value(S.P50).alias("median_wait"), value(S.P90).alias("p90_wait"),
                                                          value(S.VOL).alias("volume"), value(S.BENCH).alias("benchmark_share")), "release")
    before = F.lag(F.struct("data_year", "median_wait")).over(Window.partitionBy(*series).orderBy("data_year"))
    change = F.when(F.col("before.data_year") == F.col("data_year") - 1, F.col("median_wait") - F.col("before.median_wait"))
    rivals = ["reporting_level", "procedure_name", "data_year"]
    shorter = Window.partitionBy(*rivals).orderBy("median_wait").rowsBetween(Window.unboundedPreceding, -1)
    ranks = value_histogram(wide.where("median_wait is not null"), rivals, "median_wait").select(
        *rivals, "median_wait", (F.coalesce(F.sum("_count").over(shorter), F.lit(0)) + 1).alias("wait_rank"))
    return (wide.withColumn("before", before).join(ranks, [*rivals, "median_wait"], "left")
            .select(*series, "data_year", "median_wait", "p90_wait", "volume", "benchmark_share",
                    change.cast("decimal(11,2)").alias("wait_change"), "wait_rank"))


def publish_release(sheet: DataFrame, wh: Warehouse, target_root: str) -> DataFrame:
    """Merge the landed files, then replace the published release: CSV files with a header row."""
    rows = yearly_release(merge_workbooks(sheet, wh, target_root), wh)
    return replace_table(rows, f"{target_root}/{RELEASE}", "csv", header=True)

