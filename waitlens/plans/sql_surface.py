"""The reports as SQL: temporary views of the tables, table functions with defaults, lookup functions.

Table functions are SQL user-defined functions whose body reads the session's
views, so ``SELECT * FROM provincial_comparison('Hip Replacement')`` runs on
Spark like any other query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from waitlens import schema as S
from waitlens.session import stored
from waitlens.sources.warehouse import Warehouse

DETAIL_VIEW = "v_wait_times_detail"


def register_views(spark: SparkSession, wh: Warehouse) -> None:
    """Register the stored tables and the star join as temporary views under their names."""
    for name in (S.FACT, *S.DIMENSIONS, S.AUDIT):
        try:
            wh.table(name).createOrReplaceTempView(name)
        except AnalysisException as error:  # a warehouse may lack a table, such as the audit log; any other fault is raised
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    wh.detail().createOrReplaceTempView(DETAIL_VIEW)


def _value(metric: str) -> str:
    return f"CASE WHEN metric_name = '{metric}' THEN indicator_result END"


def _with_volume(metric: str) -> str:
    """Rows ``r`` of one procedure, year and metric, with the cases of the same series: the volume rows are summed first."""
    series = ("province_name", "reporting_level", "region_name")
    same = " AND ".join(f"d.{c} <=> c.{c}" for c in series)
    rows = f"""SELECT * FROM {DETAIL_VIEW} WHERE procedure_name = procedure_filter AND data_year = report_year
               AND indicator_result IS NOT NULL AND province_name <> 'Canada'"""
    return f"""
  c AS (SELECT {", ".join(series)}, sum(indicator_result) AS cases FROM ({rows}) WHERE metric_name = 'Volume' GROUP BY ALL),
  r AS (SELECT d.province_name, d.region, d.indicator_result AS v, c.cases FROM ({rows}) d LEFT JOIN c ON {same}
        WHERE d.metric_name = {metric})"""


TABLE_FUNCTIONS = {
    "wait_time_trends": f"""
CREATE OR REPLACE TEMPORARY FUNCTION wait_time_trends(
    procedure_filter STRING DEFAULT NULL, province_filter STRING DEFAULT NULL,
    start_year INT DEFAULT 2008, end_year INT DEFAULT 2023, metric STRING DEFAULT '50th Percentile')
RETURNS TABLE (province_name STRING, procedure_name STRING, data_year INT, metric_name STRING, wait_time_days DECIMAL(10,2),
               year_over_year_change DECIMAL(12,2), trend_direction STRING)
RETURN
  WITH s AS (
    SELECT province_name, procedure_name, data_year, metric_name, indicator_result AS v,
           lag(indicator_result) OVER (PARTITION BY province_name, procedure_name, metric_name
                                       ORDER BY data_year, reporting_level, region_name, indicator_result) AS p
    FROM {DETAIL_VIEW}
    WHERE metric_name = metric AND data_year BETWEEN start_year AND end_year AND indicator_result IS NOT NULL
      AND (procedure_filter IS NULL OR procedure_name ILIKE '%' || procedure_filter || '%')
      AND (province_filter IS NULL OR province_name ILIKE '%' || province_filter || '%'))
  SELECT province_name, procedure_name, data_year, metric_name, v,
         CAST(CASE WHEN p > 0 THEN round((v - p) * 100 / p, 2) END AS DECIMAL(12,2)),
         CASE WHEN p IS NULL THEN 'No Previous Data' WHEN v > p THEN 'Increasing' WHEN v < p THEN 'Decreasing'
              ELSE 'Stable' END
  FROM s""",
    "provincial_comparison": f"""
CREATE OR REPLACE TEMPORARY FUNCTION provincial_comparison(
    procedure_filter STRING, report_year INT DEFAULT 2023, metric STRING DEFAULT '50th Percentile')
RETURNS TABLE (province_name STRING, wait_time_days DECIMAL(10,2), national_average DOUBLE,
               variance_from_average DECIMAL(12,2), percentile_rank INT, performance_category STRING, volume_cases BIGINT)
RETURN
  WITH {_with_volume("metric")},
  g AS (SELECT CAST(sum(v) AS DECIMAL(20,2)) AS s, CAST(count(*) AS DECIMAL(20,0)) AS n FROM r)
  SELECT r.province_name, r.v, CAST(g.s / g.n AS DOUBLE), CAST(round(r.v - g.s / g.n, 2) AS DECIMAL(12,2)),
         CAST(coalesce(bround(CAST(rank() OVER (ORDER BY r.v DESC) - 1 AS DECIMAL(20,0)) * 100 / nullif(g.n - 1, 0), 0), 0) AS INT),
         CASE WHEN r.v * g.n <= g.s * 0.9 THEN 'Excellent' WHEN r.v * g.n <= g.s * 1.1 THEN 'Good'
              WHEN r.v * g.n <= g.s * 1.3 THEN 'Fair' ELSE 'Needs Improvement' END,
         CAST(coalesce(round(r.cases, 0), 0) AS BIGINT)
  FROM r CROSS JOIN g""",
    "regional_comparison": f"""
CREATE OR REPLACE TEMPORARY FUNCTION regional_comparison(procedure_filter STRING, report_year INT DEFAULT 2023)
RETURNS TABLE (region STRING, avg_wait_time DECIMAL(11,1), min_wait_time DECIMAL(10,2),
               max_wait_time DECIMAL(10,2), provinces_count BIGINT, total_volume BIGINT)
RETURN
  WITH {_with_volume("'50th Percentile'")}
  SELECT region, CAST(round(sum(v) / CAST(count(v) AS DECIMAL(20,0)), 1) AS DECIMAL(11,1)), min(v), max(v),
         count(DISTINCT province_name), CAST(coalesce(round(sum(cases), 0), 0) AS BIGINT)
  FROM r WHERE region IS NOT NULL GROUP BY region""",
    "benchmark_analysis": f"""
CREATE OR REPLACE TEMPORARY FUNCTION benchmark_analysis(province_filter STRING DEFAULT NULL,
                                                        report_year INT DEFAULT 2023)
RETURNS TABLE (province_name STRING, procedure_name STRING, benchmark_compliance DECIMAL(10,2),
               median_wait_time DECIMAL(10,2), p90_wait_time DECIMAL(10,2), total_volume BIGINT, compliance_category STRING,
               improvement_needed DECIMAL(11,2))
RETURN
  SELECT province_name, procedure_name, b, m, p, CAST(coalesce(round(c, 0), 0) AS BIGINT),
         CASE WHEN b >= 90 THEN 'Excellent' WHEN b >= 75 THEN 'Good' WHEN b >= 50 THEN 'Fair' ELSE 'Poor' END, greatest(0, 90 - b)
  FROM (SELECT province_name, procedure_name, max({_value(S.BENCH)}) AS b, max({_value(S.P50)}) AS m,
               max({_value(S.P90)}) AS p, max({_value(S.VOL)}) AS c
        FROM {DETAIL_VIEW}
        WHERE data_year = report_year AND province_name <> 'Canada'
          AND (province_filter IS NULL OR province_name ILIKE '%' || province_filter || '%')
        GROUP BY province_name, procedure_name) WHERE b IS NOT NULL""",
    "procedure_statistics": f"""
CREATE OR REPLACE TEMPORARY FUNCTION procedure_statistics(procedure_filter STRING DEFAULT NULL,
                                                          report_year INT DEFAULT 2023)
RETURNS TABLE (procedure_name STRING, procedure_category STRING, total_national_volume BIGINT,
               avg_median_wait_time DECIMAL(11,1), min_median_wait_time DECIMAL(10,2), max_median_wait_time DECIMAL(10,2),
               provinces_reporting BIGINT, best_performing_province STRING, worst_performing_province STRING,
               national_benchmark_compliance DECIMAL(11,1))
RETURN
  SELECT procedure_name, procedure_category, CAST(coalesce(round(sum(c), 0), 0) AS BIGINT),
         CAST(round(try_divide(sum(m), CAST(count(m) AS DECIMAL(20,0))), 1) AS DECIMAL(11,1)), min(m), max(m),
         count(DISTINCT CASE WHEN m IS NOT NULL THEN province_name END),
         min(CASE WHEN m IS NOT NULL THEN struct(m AS v, province_name AS p) END).p,
         min(CASE WHEN m IS NOT NULL THEN struct(-m AS v, province_name AS p) END).p,
         CAST(round(try_divide(sum(b), CAST(count(b) AS DECIMAL(20,0))), 1) AS DECIMAL(11,1))
  FROM (SELECT *, {_value(S.P50)} AS m, {_value(S.BENCH)} AS b, {_value(S.VOL)} AS c FROM {DETAIL_VIEW}
        WHERE data_year = report_year AND province_name <> 'Canada'
          AND (procedure_filter IS NULL OR procedure_name ILIKE '%' || procedure_filter || '%'))
  GROUP BY procedure_name, procedure_category""",
    "data_quality_report": f"""
CREATE OR REPLACE TEMPORARY FUNCTION data_quality_report()
RETURNS TABLE (metric_name STRING, total_expected_records BIGINT, records_with_data BIGINT, data_completeness_pct DECIMAL(4,1),
               latest_data_year INT, provinces_reporting BIGINT, procedures_covered BIGINT)
RETURN
  SELECT m.metric_name, count(*), count(f.indicator_result),
         CAST(round(100.0 * count(f.indicator_result) / count(*), 1) AS DECIMAL(4,1)), max(f.data_year),
         count(DISTINCT f.province_id), count(DISTINCT f.procedure_id)
  FROM {S.FACT} f JOIN {S.METRICS} m ON f.metric_id = m.metric_id GROUP BY m.metric_name""",
}

LOOKUP_FUNCTIONS = {
    "get_province_id": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_province_id(name STRING) RETURNS BIGINT
RETURN coalesce(
  (SELECT min(province_id) FROM {S.PROVINCES} WHERE lower(province_name) = lower(name)),
  (SELECT min(province_id) FROM {S.PROVINCES} WHERE lower(province_name) LIKE '%' || lower(name) || '%'))""",
    "get_procedure_id": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_procedure_id(name STRING) RETURNS BIGINT
RETURN (SELECT min(procedure_id) FROM {S.PROCEDURES} WHERE lower(procedure_name) = lower(name))""",
    "get_metric_id": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_metric_id(name STRING) RETURNS BIGINT
RETURN (SELECT min(metric_id) FROM {S.METRICS} WHERE lower(metric_name) = lower(name))""",
}


def register_functions(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Register the views, table functions and lookup functions; return the function names."""
    register_views(spark, wh)
    for sql in (*TABLE_FUNCTIONS.values(), *LOOKUP_FUNCTIONS.values()):
        spark.sql(sql)
    return [*TABLE_FUNCTIONS, *LOOKUP_FUNCTIONS]


def sql_table_functions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every table function called with its defaults (one sample argument where a procedure is required)."""
    register_functions(spark, wh)
    calls = {
        "wait_time_trends": "SELECT count(*) FROM wait_time_trends()",
        "provincial_comparison": "SELECT count(*) FROM provincial_comparison('Hip Replacement')",
        "regional_comparison": "SELECT count(*) FROM regional_comparison('Hip Replacement')",
        "benchmark_analysis": "SELECT count(*) FROM benchmark_analysis()",
        "procedure_statistics": "SELECT count(*) FROM procedure_statistics()",
        "data_quality_report": "SELECT count(*) FROM data_quality_report()",
    }
    parts = [spark.sql(q).selectExpr(f"'{name}' AS function_name", "`count(1)` AS rows_returned")
             for name, q in calls.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_lookup_functions(spark: SparkSession, wh: Warehouse, staged: DataFrame) -> DataFrame:
    """The lookup functions applied to every distinct staged province, procedure and metric name."""
    register_functions(spark, wh)
    kinds = ("province", "procedure", "metric")
    names = staged.selectExpr("stack(3, " + ", ".join(f"'{k}', {k}_name" for k in kinds) + ") as (kind, name)")
    names = stored(names.where("name is not null").distinct(), "staged-names")  # one pass over the staged rows for all lookups
    return reduce(DataFrame.unionByName, [names.where(f"kind = '{k}'").selectExpr("kind", "name", f"get_{k}_id(name) as id") for k in kinds])


def adhoc_sql(spark: SparkSession, wh: Warehouse, query: str, args: dict | None = None) -> DataFrame:
    """Run parameterised user SQL (named ``:markers``) over the registered tables and views."""
    register_views(spark, wh)
    return spark.sql(query, args=args or {})


SAMPLE_ADHOC_QUERY = """
SELECT province_name, data_year, count(*) AS values_reported, avg(indicator_result) AS mean_value
FROM v_wait_times_detail
WHERE metric_name = :metric AND data_year >= :since
GROUP BY province_name, data_year
"""
