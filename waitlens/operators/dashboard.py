"""Headline cards and reference-data summaries of the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.functions.numeric import half_away
from waitlens.operators.audit import load_audit_state
from waitlens.operators.comparison import mean_rounded_sql
from waitlens.sources.warehouse import Warehouse


def _cards_by_year(wh: Warehouse) -> DataFrame:
    """Per data year: non-Canada provinces, sum and count of non-Canada medians, and non-NULL results.

    The fact table is scanned once; everything later works on one row per year.
    """
    prov = wh.dimension(S.PROVINCES).select("province_id", "province_name")
    met = wh.dimension(S.METRICS).select("metric_id", "metric_name")
    f = wh.fact.join(prov, "province_id", "left").join(met, "metric_id", "left")
    not_ca = F.col("province_name") != S.CANADA
    p50 = F.when(not_ca & (F.col("metric_name") == S.P50), F.col("indicator_result"))
    return f.groupBy("data_year").agg(
        F.countDistinct(F.when(not_ca, F.col("province_id"))).alias("provinces"),
        F.sum(p50).alias("p50_sum"), F.count(p50).alias("p50_n"),
        F.count("indicator_result").alias("points"))


def dashboard_summary(wh: Warehouse) -> DataFrame:
    """Five (metric, value, unit) cards: procedures, provinces reporting, latest year, data points, mean wait."""
    years = _cards_by_year(wh)
    latest = years.agg(
        F.max("data_year").alias("year"),
        F.max_by("provinces", "data_year").alias("provinces"),
        F.max_by("p50_sum", "data_year").alias("p50_sum"), F.max_by("p50_n", "data_year").alias("p50_n"),
        F.sum("points").alias("points"))
    procs = wh.table(S.PROCEDURES).agg(F.countDistinct("procedure_id").alias("procedures"))
    mean = half_away(F.try_divide(F.col("p50_sum"), F.col("p50_n").cast("decimal(20,0)")), 1)
    def card(k, metric, value, unit):
        return F.struct(F.lit(k).alias("k"), F.lit(metric).alias("metric"), value.cast("string").alias("value"),
                        F.lit(unit).alias("unit"))

    cards = F.array(
        card(1, "Total Procedures Tracked", F.col("procedures"), "procedures"),
        card(2, "Provinces Reporting", F.col("provinces"), "provinces"),
        card(3, "Latest Data Year", F.col("year"), "year"),
        card(4, "Total Data Points", F.coalesce(F.col("points"), F.lit(0)), "records"),
        card(5, "Average National Median Wait", mean.cast("decimal(20,1)"), "days"))
    return (latest.crossJoin(procs).select(F.inline(cards)).orderBy("k").select("metric", "value", "unit"))


def summary_stats(wh: Warehouse) -> DataFrame:
    """Two headline counts: procedures in the dimension and non-Canada provinces with any fact row."""
    prov = wh.dimension(S.PROVINCES).filter(F.col("province_name") != S.CANADA).select("province_id")
    reporting = (wh.fact.select("province_id").distinct().join(prov, "province_id")
                 .agg(F.count(F.lit(1)).alias("value")).select(F.lit("Provinces Reporting").alias("metric"),
                                                               "value"))
    procs = wh.table(S.PROCEDURES).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("Total Procedures").alias("metric"), "value")
    return procs.unionByName(reporting)


def reference_data_summary(wh: Warehouse) -> DataFrame:
    """Per dimension: member count and all member names sorted by code point, joined by ', '.

    Dimensions are fixed reference data, so collecting their names into one
    string per dimension is bounded.
    """
    parts = [("Provinces", S.PROVINCES, "province_name"), ("Procedures", S.PROCEDURES, "procedure_name"),
             ("Metrics", S.METRICS, "metric_name"), ("Reporting Levels", S.LEVELS, "level_name")]
    out = None
    for label, table, col in parts:
        part = wh.table(table).agg(F.count(F.lit(1)).alias("record_count"),
                                   F.array_join(F.array_sort(F.collect_list(col)), ", ").alias("sample_values"))
        part = part.select(F.lit(label).alias("table_name"), "record_count", "sample_values")
        out = part if out is None else out.unionByName(part)
    return out


def data_freshness(wh: Warehouse) -> DataFrame:
    """Two rows: a profile of the stored wait-time data and one of the load history."""
    f = wh.fact.agg(F.max("data_year").alias("latest_data_year"),
                    F.countDistinct("data_year").alias("years_of_data"),
                    F.count(F.lit(1)).alias("total_records"),
                    F.count("indicator_result").alias("records_with_values"),
                    F.max("created_at").alias("last_loaded_at"))
    f = f.select(F.lit("Wait Times Data").alias("data_source"), "*")
    loads = load_audit_state(wh.audit)
    a = loads.agg(F.year(F.max("started_at")).alias("latest_data_year"),
                  F.countDistinct(F.to_date("started_at")).alias("years_of_data"),
                  F.count(F.lit(1)).alias("total_records"),
                  F.count(F.when(F.col("load_status") == "completed", 1)).alias("records_with_values"),
                  F.max("started_at").alias("last_loaded_at"))
    a = a.select(F.lit("ETL Load History").alias("data_source"), "*")
    both = f.unionByName(a)
    pct = half_away(F.try_divide(F.col("records_with_values").cast("decimal(20,0)") * F.lit(100),
                                 F.col("total_records").cast("decimal(20,0)")), 1)
    return both.select("data_source", F.col("latest_data_year").cast("int"), "years_of_data", "total_records",
                       "records_with_values", pct.cast("decimal(4,1)").alias("data_completeness_pct"),
                       "last_loaded_at")


_LATEST_YEAR = "(SELECT max(data_year) FROM fact_wait_times)"

DASHBOARD_SUMMARY_SQL = f"""
WITH f AS (SELECT f.*, p.province_name, m.metric_name FROM fact_wait_times f
           LEFT JOIN dim_provinces p USING (province_id) LEFT JOIN dim_metrics m USING (metric_id))
SELECT 'Total Procedures Tracked', CAST((SELECT count(DISTINCT procedure_id) FROM dim_procedures) AS VARCHAR),
       'procedures'
UNION ALL SELECT 'Provinces Reporting', CAST(count(DISTINCT province_id) AS VARCHAR), 'provinces' FROM f
  WHERE data_year = {_LATEST_YEAR} AND province_name <> 'Canada'
UNION ALL SELECT 'Latest Data Year', CAST(max(data_year) AS VARCHAR), 'year' FROM f
UNION ALL SELECT 'Total Data Points', CAST(count(indicator_result) AS VARCHAR), 'records' FROM f
UNION ALL SELECT 'Average National Median Wait',
  CAST(CAST({mean_rounded_sql("indicator_result", 1, "away")} AS DECIMAL(20,1)) AS VARCHAR), 'days'
  FROM f WHERE data_year = {_LATEST_YEAR} AND province_name <> 'Canada' AND metric_name = '50th Percentile'
"""

SUMMARY_STATS_SQL = """
SELECT 'Total Procedures' AS metric, count(*) AS value FROM dim_procedures
UNION ALL SELECT 'Provinces Reporting', count(DISTINCT f.province_id) FROM fact_wait_times f
  JOIN dim_provinces p USING (province_id) WHERE p.province_name <> 'Canada'
"""

REFERENCE_DATA_SUMMARY_SQL = """
SELECT 'Provinces', count(*), string_agg(province_name, ', ' ORDER BY province_name COLLATE C) FROM dim_provinces
UNION ALL SELECT 'Procedures', count(*), string_agg(procedure_name, ', ' ORDER BY procedure_name COLLATE C)
  FROM dim_procedures
UNION ALL SELECT 'Metrics', count(*), string_agg(metric_name, ', ' ORDER BY metric_name COLLATE C) FROM dim_metrics
UNION ALL SELECT 'Reporting Levels', count(*), string_agg(level_name, ', ' ORDER BY level_name COLLATE C)
  FROM dim_reporting_levels
"""
