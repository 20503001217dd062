"""Selections over the star join: analysis rows, latest-year rows, listings and volume attachment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.functions.numeric import to_whole
from waitlens.functions.text import contains_ci
from waitlens.sources.warehouse import DETAIL_SQL, Warehouse

SELECTION_COLUMNS = ("province_name", "procedure_name", "procedure_category", "metric_name", "data_year",
                     "wait_time_value", "unit_of_measurement", "region")


def latest_year(wh: Warehouse) -> DataFrame:
    """One row, column ``latest_year``: the greatest data_year of all fact rows."""
    return wh.fact.agg(F.max("data_year").alias("latest_year"))


def in_latest_year(wh: Warehouse, detail: DataFrame) -> DataFrame:
    """Rows of ``detail`` from the latest data year; the scan skips the files and partitions of other years."""
    return detail.where(F.col("data_year") == latest_year(wh).scalar())


def selection_points(wh: Warehouse, province: str | None = None, procedure: str | None = None,
                     start_year: int = S.FIRST_YEAR, end_year: int = S.LAST_YEAR,
                     metric: str = S.P50, years: Sequence[int] | None = None) -> DataFrame:
    """Analysis rows of one metric with a value, Canada excluded, plus the level and region columns.

    Name filters keep names containing the text case-insensitively. ``years``
    optionally lists the years to keep inside the range.
    """
    d = wh.detail()
    cond = ((F.col("metric_name") == metric) & F.col("data_year").between(start_year, end_year)
            & F.col("indicator_result").isNotNull() & (F.col("province_name") != S.CANADA))
    if province:
        cond = cond & contains_ci("province_name", province)
    if procedure:
        cond = cond & contains_ci("procedure_name", procedure)
    if years is not None:
        cond = cond & F.col("data_year").isin(list(years))
    return d.filter(cond).withColumn("wait_time_value", F.col("indicator_result"))


def wait_time_selection(wh: Warehouse, province: str | None = None, procedure: str | None = None,
                        start_year: int = S.FIRST_YEAR, end_year: int = S.LAST_YEAR,
                        metric: str = S.P50, ordered: bool = True) -> DataFrame:
    """Median-wait rows selected for analysis, ordered by province, procedure and year."""
    df = selection_points(wh, province, procedure, start_year, end_year, metric).select(*SELECTION_COLUMNS)
    return df.orderBy("province_name", "procedure_name", "data_year") if ordered else df


def latest_wait_times(wh: Warehouse) -> DataFrame:
    """All detail rows of the latest data year that carry a value, Canada included."""
    return in_latest_year(wh, wh.detail().filter(F.col("indicator_result").isNotNull()))


def wait_times_summary(wh: Warehouse) -> DataFrame:
    """Every stored value with its names and flag, sorted by province, procedure and year."""
    return (wh.detail().filter(F.col("indicator_result").isNotNull())
            .select("province_name", "procedure_name", "metric_name", "data_year", "indicator_result",
                    "data_quality_flag")
            .orderBy("province_name", "procedure_name", "data_year"))


def latest_year_data(wh: Warehouse) -> DataFrame:
    """Latest-year values of every province except Canada."""
    d = wh.detail().filter(F.col("indicator_result").isNotNull() & (F.col("province_name") != S.CANADA))
    return in_latest_year(wh, d).select("province_name", "procedure_name", "metric_name", "indicator_result")


def multi_metric_series(wh: Warehouse, metrics: Sequence[str] = (S.P50, S.P90)) -> DataFrame:
    """Year and value points of several metrics for every series, side by side."""
    return (wh.detail().filter(F.col("metric_name").isin(list(metrics)) & F.col("indicator_result").isNotNull())
            .select("province_name", "reporting_level", "region_name", "procedure_name", "metric_name",
                    "data_year", F.col("indicator_result").alias("value")))


def multi_metric_pivot(wh: Warehouse) -> DataFrame:
    """Median and 90th-percentile wait of each series and year side by side, the greatest value where rows repeat."""
    value = lambda metric: F.max(F.when(F.col("metric_name") == metric, F.col("value")))
    return multi_metric_series(wh).groupBy("province_name", "reporting_level", "region_name", "procedure_name", "data_year").agg(
        value(S.P50).alias("p50_days"), value(S.P90).alias("p90_days"))


VOLUME_KEYS = ("province_name", "reporting_level", "region_name", "procedure_name", "data_year")


def with_volume(detail: DataFrame, metric: str = S.P50) -> DataFrame:
    """Detail rows of a metric (median waits by default) with ``volume_cases``: the Volume of the same series and year.

    Volume rows are summed per key first (map-side partial aggregation), so the
    join sees one volume row per key; region names match NULL to NULL.
    """
    volume = (detail.filter((F.col("metric_name") == S.VOL) & F.col("indicator_result").isNotNull())
              .groupBy(*VOLUME_KEYS).agg(F.sum("indicator_result").alias("volume_sum")))
    rows = detail.filter((F.col("metric_name") == metric) & F.col("indicator_result").isNotNull())
    cond = [rows[k].eqNullSafe(volume[k]) for k in VOLUME_KEYS]
    joined = rows.join(volume, cond, "left").select(rows["*"], volume["volume_sum"])
    return joined.withColumn("volume_cases", F.coalesce(to_whole(F.col("volume_sum")), F.lit(0).cast("bigint")))


def rows_with_volume(wh: Warehouse) -> DataFrame:
    """Each median-wait row's id with the case volume of its own series and year."""
    return with_volume(wh.detail()).select("wait_time_id", "volume_cases")


DIMENSION_TEMPLATES = ("provinces_all", "provinces_by_name", "provinces_by_region", "procedures_all",
                       "procedures_by_category", "procedures_surgeries", "metrics_all", "metrics_by_type")


def dimension_listing(wh: Warehouse, name_pattern: str = "%new%", region: str = "Atlantic Canada",
                      category: str = "Cancer Surgery", metric_type: str = "percentile") -> DataFrame:
    """Answer the eight dimension lookup templates as (template, id, name) rows."""
    prov = wh.table(S.PROVINCES).select(F.col("province_id").alias("id"), F.col("province_name").alias("name"),
                                        "region")
    proc = wh.table(S.PROCEDURES).select(F.col("procedure_id").alias("id"), F.col("procedure_name").alias("name"),
                                         "procedure_category", "is_surgery")
    met = wh.table(S.METRICS).select(F.col("metric_id").alias("id"), F.col("metric_name").alias("name"),
                                     "metric_type")
    parts = [
        ("provinces_all", prov),
        ("provinces_by_name", prov.filter(F.col("name").ilike(name_pattern))),
        ("provinces_by_region", prov.filter(F.col("region") == region)),
        ("procedures_all", proc),
        ("procedures_by_category", proc.filter(F.col("procedure_category") == category)),
        ("procedures_surgeries", proc.filter(F.col("is_surgery"))),
        ("metrics_all", met),
        ("metrics_by_type", met.filter(F.col("metric_type") == metric_type)),
    ]
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias("template"), F.col("id").cast("bigint"), "name")
        out = part if out is None else out.unionByName(part)
    return out


def filter_options(wh: Warehouse) -> DataFrame:
    """Dashboard filter values: provinces and procedures ascending, data years descending."""
    prov = (wh.table(S.PROVINCES).filter(F.col("province_name") != S.CANADA)
            .select(F.lit("province").alias("kind"), F.col("province_name").alias("value")).distinct())
    proc = (wh.table(S.PROCEDURES)
            .select(F.lit("procedure").alias("kind"), F.col("procedure_name").alias("value")).distinct())
    years = (wh.fact.filter(F.col("data_year").isNotNull()).select("data_year").distinct()
             .select(F.lit("year").alias("kind"), F.col("data_year").cast("string").alias("value"),
                     (-F.col("data_year")).alias("year_order")))
    ordered = (prov.withColumn("year_order", F.lit(None).cast("int"))
               .unionByName(proc.withColumn("year_order", F.lit(None).cast("int")))
               .unionByName(years)
               .withColumn("kind_order", F.when(F.col("kind") == "province", 0)
                           .when(F.col("kind") == "procedure", 1).otherwise(2)))
    return ordered.orderBy("kind_order", "year_order", "value").select("kind", "value")


# Checks in SQL of the selections above.
WAIT_TIME_SELECTION_SQL = f"""
SELECT province_name, procedure_name, procedure_category, metric_name, data_year,
       indicator_result AS wait_time_value, unit_of_measurement, region
FROM ({DETAIL_SQL}) d
WHERE metric_name = '50th Percentile' AND data_year BETWEEN 2008 AND 2023
  AND indicator_result IS NOT NULL AND province_name <> 'Canada'
"""

WAIT_TIMES_DETAIL_SQL = DETAIL_SQL

LATEST_WAIT_TIMES_SQL = f"""
SELECT d.* FROM ({DETAIL_SQL}) d
WHERE d.indicator_result IS NOT NULL
  AND d.data_year = (SELECT max(data_year) FROM fact_wait_times)
"""

WAIT_TIMES_SUMMARY_SQL = f"""
SELECT province_name, procedure_name, metric_name, data_year, indicator_result, data_quality_flag
FROM ({DETAIL_SQL}) d WHERE indicator_result IS NOT NULL
"""

LATEST_YEAR_DATA_SQL = f"""
SELECT province_name, procedure_name, metric_name, indicator_result
FROM ({DETAIL_SQL}) d
WHERE indicator_result IS NOT NULL AND province_name <> 'Canada'
  AND data_year = (SELECT max(data_year) FROM fact_wait_times)
"""

MULTI_METRIC_SERIES_SQL = f"""
SELECT province_name, reporting_level, region_name, procedure_name, metric_name, data_year,
       indicator_result AS value
FROM ({DETAIL_SQL}) d
WHERE metric_name IN ('50th Percentile', '90th Percentile') AND indicator_result IS NOT NULL
"""

ROWS_WITH_VOLUME_SQL = f"""
WITH d AS ({DETAIL_SQL}),
vol AS (
  SELECT province_name, reporting_level, region_name, procedure_name, data_year,
         sum(indicator_result) AS volume_sum
  FROM d WHERE metric_name = 'Volume' AND indicator_result IS NOT NULL
  GROUP BY ALL)
SELECT p.wait_time_id, coalesce(CAST(round(v.volume_sum, 0) AS BIGINT), 0) AS volume_cases
FROM d p LEFT JOIN vol v
  ON p.province_name = v.province_name AND p.reporting_level = v.reporting_level
 AND p.region_name IS NOT DISTINCT FROM v.region_name AND p.procedure_name = v.procedure_name
 AND p.data_year = v.data_year
WHERE p.metric_name = '50th Percentile' AND p.indicator_result IS NOT NULL
"""

DIMENSION_LISTING_SQL = """
SELECT 'provinces_all' AS template, province_id AS id, province_name AS name FROM dim_provinces
UNION ALL SELECT 'provinces_by_name', province_id, province_name FROM dim_provinces WHERE province_name ILIKE '%new%'
UNION ALL SELECT 'provinces_by_region', province_id, province_name FROM dim_provinces
  WHERE region = 'Atlantic Canada'
UNION ALL SELECT 'procedures_all', procedure_id, procedure_name FROM dim_procedures
UNION ALL SELECT 'procedures_by_category', procedure_id, procedure_name FROM dim_procedures
  WHERE procedure_category = 'Cancer Surgery'
UNION ALL SELECT 'procedures_surgeries', procedure_id, procedure_name FROM dim_procedures WHERE is_surgery
UNION ALL SELECT 'metrics_all', metric_id, metric_name FROM dim_metrics
UNION ALL SELECT 'metrics_by_type', metric_id, metric_name FROM dim_metrics WHERE metric_type = 'percentile'
"""

FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'province' AS kind, province_name AS value FROM dim_provinces WHERE province_name <> 'Canada'
UNION ALL SELECT DISTINCT 'procedure', procedure_name FROM dim_procedures
UNION ALL SELECT DISTINCT 'year', CAST(data_year AS VARCHAR) FROM fact_wait_times WHERE data_year IS NOT NULL
"""

MULTI_METRIC_PIVOT_SQL = f"""
SELECT province_name, reporting_level, region_name, procedure_name, data_year,
       max(indicator_result) FILTER (metric_name = '50th Percentile'), max(indicator_result) FILTER (metric_name = '90th Percentile')
FROM ({DETAIL_SQL}) WHERE metric_name IN ('50th Percentile', '90th Percentile') AND indicator_result IS NOT NULL GROUP BY ALL
"""
