"""Data-quality reports over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.functions.labels import data_status
from waitlens.functions.numeric import half_away
from waitlens.sources.warehouse import Warehouse


def _percent(part, whole):
    """100 * part / whole in exact decimal arithmetic, NULL when whole is 0."""
    return F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))


def _per_metric(wh: Warehouse) -> DataFrame:
    met = wh.dimension(S.METRICS).select("metric_id", "metric_name")
    return wh.fact.join(met, "metric_id")


def data_quality_report(wh: Warehouse) -> DataFrame:
    """Per metric: rows, rows with values, completeness, latest year, provinces and procedures covered."""
    agg = _per_metric(wh).groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("total_expected_records"),
        F.count("indicator_result").alias("records_with_data"),
        F.max("data_year").alias("latest_data_year"),
        F.countDistinct("province_id").alias("provinces_reporting"),
        F.countDistinct("procedure_id").alias("procedures_covered"))
    pct = half_away(_percent(F.col("records_with_data"), F.col("total_expected_records")), 1)
    return agg.select("metric_name", "total_expected_records", "records_with_data",
                      pct.cast("decimal(4,1)").alias("data_completeness_pct"), "latest_data_year",
                      "provinces_reporting", "procedures_covered")


def data_quality_summary(wh: Warehouse) -> DataFrame:
    """Completeness of stored results per metric, most complete first."""
    agg = _per_metric(wh).groupBy("metric_name").agg(F.count(F.lit(1)).alias("total_records"),
                                                     F.count("indicator_result").alias("records_with_data"))
    pct = half_away(_percent(F.col("records_with_data"), F.col("total_records")), 1).cast("decimal(4,1)")
    return agg.withColumn("completeness_pct", pct).orderBy(F.col("completeness_pct").desc(), "metric_name")


def missing_data_analysis(wh: Warehouse, start_year: int = 2020, end_year: int = 2023) -> DataFrame:
    """Classify each province, procedure and metric cell of recent years as complete, partial or all missing.

    Counting happens on the fact table per id triple before the (broadcast)
    dimensions attach names; grid cells without rows are left out, so no
    cross join of the dimensions is needed.
    """
    counts = (wh.fact.filter(F.col("data_year").between(start_year, end_year))
              .groupBy("province_id", "procedure_id", "metric_id")
              .agg(F.count(F.lit(1)).alias("expected_recent_records"),
                   F.count("indicator_result").alias("actual_records_with_data")))
    prov = wh.dimension(S.PROVINCES).filter(F.col("province_name") != S.CANADA).select("province_id",
                                                                                        "province_name")
    proc = wh.dimension(S.PROCEDURES).select("procedure_id", "procedure_name")
    met = wh.dimension(S.METRICS).select("metric_id", "metric_name")
    out = counts.join(prov, "province_id").join(proc, "procedure_id").join(met, "metric_id")
    return out.select("province_name", "procedure_name", "metric_name", "expected_recent_records",
                      "actual_records_with_data",
                      data_status(F.col("expected_recent_records"), F.col("actual_records_with_data"))
                      .alias("data_status"))


def fact_constraint_violations(wh: Warehouse) -> DataFrame:
    """Every stored fact row that breaks a table constraint, one row per (wait_time_id, rule).

    Row-level rules are evaluated in one pass into an array and exploded;
    foreign keys use left joins to the broadcast dimension ids; duplicate ids
    come from a count per id.
    """
    fact = wh.fact
    keys = {"fk_province": (S.PROVINCES, "province_id", "province_id"),
            "fk_procedure": (S.PROCEDURES, "procedure_id", "procedure_id"),
            "fk_metric": (S.METRICS, "metric_id", "metric_id"),
            "fk_level": (S.LEVELS, "level_id", "reporting_level_id")}
    joined = fact
    for rule, (table, dim_col, fact_col) in keys.items():
        ids = wh.dimension(table).select(F.col(dim_col).alias(f"_{rule}"), F.lit(True).alias(f"_has_{rule}"))
        joined = joined.join(ids, joined[fact_col] == ids[f"_{rule}"], "left")
    flag = F.col("data_quality_flag")
    rules = [
        ("not_null", F.col("province_id").isNull() | F.col("procedure_id").isNull() | F.col("metric_id").isNull()
         | F.col("reporting_level_id").isNull() | F.col("data_year").isNull()),
        *[(rule, F.col(fact_col).isNotNull() & F.col(f"_has_{rule}").isNull())
          for rule, (_, _, fact_col) in keys.items()],
        ("region_length", F.char_length("region_name") > 100),
        ("year_range", ~F.col("data_year").between(S.MIN_STORED_YEAR, S.MAX_STORED_YEAR)),
        ("result_negative", F.col("indicator_result") < 0),
        ("flag_value", flag.isNotNull() & ~flag.isin(*S.QUALITY_FLAGS)),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    row_rules = (joined.select("wait_time_id", F.explode(broken).alias("rule")))
    dup = (fact.groupBy("wait_time_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .select("wait_time_id", F.lit("duplicate_id").alias("rule")))
    return row_rules.distinct().unionByName(dup)


DATA_QUALITY_REPORT_SQL = """
SELECT metric_name, count(*) AS total_expected_records, count(indicator_result) AS records_with_data,
       CAST(round(100.0 * count(indicator_result) / count(*), 1) AS DECIMAL(4,1)) AS data_completeness_pct,
       max(data_year), count(DISTINCT province_id), count(DISTINCT procedure_id)
FROM fact_wait_times f JOIN dim_metrics m USING (metric_id) GROUP BY metric_name
"""

DATA_QUALITY_SUMMARY_SQL = """
SELECT metric_name, count(*), count(indicator_result),
       CAST(round(100.0 * count(indicator_result) / count(*), 1) AS DECIMAL(4,1))
FROM fact_wait_times f JOIN dim_metrics m USING (metric_id) GROUP BY metric_name
"""

MISSING_DATA_ANALYSIS_SQL = """
SELECT p.province_name, pr.procedure_name, m.metric_name, count(*) AS e, count(f.indicator_result) AS a,
       CASE WHEN count(f.indicator_result) = 0 THEN 'All Missing'
            WHEN count(f.indicator_result) < count(*) THEN 'Partial Data' ELSE 'Complete Data' END
FROM fact_wait_times f
JOIN dim_provinces p ON f.province_id = p.province_id
JOIN dim_procedures pr ON f.procedure_id = pr.procedure_id
JOIN dim_metrics m ON f.metric_id = m.metric_id
WHERE p.province_name <> 'Canada' AND f.data_year BETWEEN 2020 AND 2023
GROUP BY 1, 2, 3
"""

FACT_CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT wait_time_id, rule FROM (
  SELECT wait_time_id, 'not_null' AS rule FROM fact_wait_times
   WHERE province_id IS NULL OR procedure_id IS NULL OR metric_id IS NULL OR reporting_level_id IS NULL
      OR data_year IS NULL
  UNION ALL SELECT wait_time_id, 'fk_province' FROM fact_wait_times f WHERE province_id IS NOT NULL
      AND province_id NOT IN (SELECT province_id FROM dim_provinces)
  UNION ALL SELECT wait_time_id, 'fk_procedure' FROM fact_wait_times f WHERE procedure_id IS NOT NULL
      AND procedure_id NOT IN (SELECT procedure_id FROM dim_procedures)
  UNION ALL SELECT wait_time_id, 'fk_metric' FROM fact_wait_times f WHERE metric_id IS NOT NULL
      AND metric_id NOT IN (SELECT metric_id FROM dim_metrics)
  UNION ALL SELECT wait_time_id, 'fk_level' FROM fact_wait_times f WHERE reporting_level_id IS NOT NULL
      AND reporting_level_id NOT IN (SELECT level_id FROM dim_reporting_levels)
  UNION ALL SELECT wait_time_id, 'region_length' FROM fact_wait_times WHERE length(region_name) > 100
  UNION ALL SELECT wait_time_id, 'year_range' FROM fact_wait_times WHERE data_year NOT BETWEEN 2000 AND 2030
  UNION ALL SELECT wait_time_id, 'result_negative' FROM fact_wait_times WHERE indicator_result < 0
  UNION ALL SELECT wait_time_id, 'flag_value' FROM fact_wait_times
   WHERE data_quality_flag IS NOT NULL AND data_quality_flag NOT IN ('good', 'fair', 'poor', 'n/a')
  UNION ALL SELECT wait_time_id, 'duplicate_id' FROM fact_wait_times GROUP BY wait_time_id HAVING count(*) > 1)
"""
