"""The history of each published indicator: its current value, its revisions, and what was known at the end of each year.

An indicator is one number for a province, level, region, procedure, metric and year. Submissions repeat and revise it, so
its stored rows form a history, ordered by creation time (missing ones first) and then by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.functions.text import ustrip
from waitlens.operators.audit import warehouse_visible
from waitlens.operators.compliance import target_waits
from waitlens.sources.warehouse import DETAIL_SQL, Warehouse

SERIES_YEAR = ("province_name", "reporting_level", "region_name", "procedure_name", "data_year")
INDICATOR = (*SERIES_YEAR[:4], "metric_name", "data_year")
REGIONAL = "Regional"


def clean_region(col: Column | str) -> Column:
    """A region's name without surrounding white space; NULL for empty text and 'N/A'."""
    name = ustrip(col)
    return F.when(~name.isin("", "N/A"), name)


def indicator_rows(wh: Warehouse) -> DataFrame:
    """Visible detail rows with cleaned region names; regional rows without a region belong to no indicator."""
    rows = warehouse_visible(wh).detail().withColumn("region_name", clean_region("region_name"))
    return rows.where((F.col("reporting_level") != REGIONAL) | F.col("region_name").isNotNull()).select(
        *INDICATOR, "created_at", "indicator_result")


def last_value(condition: Column | None = None) -> Column:
    """Aggregate: the last entry of an indicator's history as (created_at, indicator_result)."""
    entry = F.struct("created_at", "indicator_result")
    return F.max(entry if condition is None else F.when(condition, entry))


def revision_report(wh: Warehouse) -> DataFrame:
    """Indicators whose value was ever revised: first and latest value, number of revisions and time of the last one.

    A region may resubmit its history without end, so a history is cut into days, which different tasks read. Changes
    between days come from each day's first and last value.
    """
    result, before = F.col("indicator_result"), F.lag(F.struct("indicator_result"))
    day = F.to_date("created_at")
    within = Window.partitionBy(*INDICATOR, "day").orderBy("created_at", "indicator_result")
    rows = indicator_rows(wh).withColumn("day", day).withColumn("before", before.over(within))
    changed = F.col("before").isNotNull() & ~result.eqNullSafe(F.col("before.indicator_result"))
    days = rows.groupBy(*INDICATOR, "day").agg(
        F.min(F.struct("created_at", "indicator_result")).alias("first"), last_value().alias("last"),
        F.count(F.when(changed, 1)).alias("changes"), F.max(F.when(changed, F.col("created_at"))).alias("changed_at"))
    across = Window.partitionBy(*INDICATOR).orderBy("day")
    days = days.withColumn("earlier", F.lag("last").over(across))
    new_day = F.col("earlier").isNotNull() & ~F.col("first.indicator_result").eqNullSafe(F.col("earlier.indicator_result"))
    return (days.groupBy(*INDICATOR).agg(
        F.min("first")["indicator_result"].alias("first_value"), F.max("last")["indicator_result"].alias("latest_value"),
        (F.sum("changes") + F.count(F.when(new_day, 1))).alias("revisions"),
        F.max(F.greatest("changed_at", F.when(new_day, F.col("first.created_at")))).alias("last_revised_at"))
        .where("revisions > 0"))


def indicator_contradictions(wh: Warehouse, targets: dict[str, int] | None = None) -> DataFrame:
    """Series and years whose current median, 90th percentile and share within target contradict each other, by rule.

    One grouped pass finds the current value of all three metrics.
    """
    current = [last_value(F.col("metric_name") == m)["indicator_result"].alias(name)
               for m, name in ((S.P50, "p50_days"), (S.P90, "p90_days"), (S.BENCH, "benchmark_share"))]
    p50, p90, share, target = (F.col(c) for c in ("p50_days", "p90_days", "benchmark_share", "benchmark_target"))
    rules = (("p90_below_median", p90 < p50), ("share_out_of_range", (share < 0) | (share > 100)),
             ("share_contradicts_median", ((p50 <= target) & (share < 50)) | ((p50 > target) & (share > 50))))
    wide = indicator_rows(wh).groupBy(*SERIES_YEAR).agg(*current).join(target_waits(wh.spark, targets), "procedure_name", "left")
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules]))
    return wide.select(*SERIES_YEAR, F.explode(broken).alias("rule"), "p50_days", "p90_days", "benchmark_share")


def publication_vintages(wh: Warehouse) -> DataFrame:
    """Mean median wait per procedure and year as it stood at the end of each publication year.

    Each indicator keeps one value a year of publication, which holds until the next one that it has.
    """
    rows = indicator_rows(wh).where((F.col("metric_name") == S.P50) & (F.col("province_name") != S.CANADA))
    yearly = rows.groupBy(*INDICATOR, F.year("created_at").alias("since")).agg(last_value()["indicator_result"].alias("value"))
    until = F.lead("since").over(Window.partitionBy(*INDICATOR).orderBy("since"))
    years = rows.where("created_at is not null").select(F.year("created_at").alias("publication_year")).distinct()
    held = yearly.withColumn("until", until).where("value is not null").groupBy("procedure_name", "data_year", "since", "until").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))
    # Both sides are small here: years of publication, and sums per procedure, year and period.
    known = held.join(years, F.expr("(since is null or publication_year >= since) and (until is null or publication_year < until)"))
    mean = F.try_divide(F.sum("total"), F.sum("n").cast("decimal(20,0)")).cast("double")
    vintages = known.groupBy("publication_year", "procedure_name", "data_year").agg(F.sum("n").alias("indicators"), mean.alias("mean_wait"))
    earlier = Window.partitionBy("procedure_name", "data_year").orderBy("publication_year")
    return vintages.withColumn("previous_mean_wait", F.lag("mean_wait").over(earlier))


def _rows_sql() -> str:
    """The rows that all histories start from, in SQL, with the audit state spelled out."""
    rank = "CASE load_status WHEN 'failed' THEN 2 WHEN 'completed' THEN 1 ELSE 0 END"
    region = r"regexp_replace(region_name, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')"
    return f"""
done AS (SELECT load_id FROM audit_data_loads GROUP BY load_id HAVING arg_max(load_status, (load_timestamp, {rank})) = 'completed'),
d AS (SELECT province_name, reporting_level, CASE WHEN {region} NOT IN ('', 'N/A') THEN {region} END AS region_name, procedure_name,
             metric_name, data_year, created_at, indicator_result
      FROM ({DETAIL_SQL}) JOIN (SELECT wait_time_id, load_id FROM fact_wait_times) USING (wait_time_id)
      WHERE load_id IS NULL OR load_id IN (SELECT load_id FROM done)),
h AS (SELECT *, row_number() OVER w AS place, lag(indicator_result) OVER w AS before FROM d
      WHERE reporting_level <> 'Regional' OR region_name IS NOT NULL
      WINDOW w AS (PARTITION BY province_name, reporting_level, region_name, procedure_name, metric_name, data_year
                   ORDER BY created_at NULLS FIRST, indicator_result NULLS FIRST))"""


REVISION_REPORT_SQL = f"""
WITH {_rows_sql()},
c AS (SELECT *, place > 1 AND indicator_result IS DISTINCT FROM before AS changed FROM h)
SELECT province_name, reporting_level, region_name, procedure_name, metric_name, data_year,
       arg_min_null(indicator_result, place), arg_max_null(indicator_result, place), count(*) FILTER (changed),
       arg_max_null(created_at, place) FILTER (changed)
FROM c GROUP BY ALL HAVING count(*) FILTER (changed) > 0
"""

PUBLICATION_VINTAGES_SQL = f"""
WITH {_rows_sql()},
m AS (SELECT * FROM h WHERE metric_name = '50th Percentile' AND province_name <> 'Canada'),
y AS (SELECT DISTINCT year(created_at) AS publication_year FROM m WHERE created_at IS NOT NULL),
v AS (SELECT publication_year, province_name, reporting_level, region_name, procedure_name, data_year,
             arg_max_null(indicator_result, place) AS value
      FROM m JOIN y ON created_at IS NULL OR year(created_at) <= publication_year GROUP BY ALL),
g AS (SELECT publication_year, procedure_name, data_year, count(value) AS n, sum(value)::DOUBLE / count(value) AS mean
      FROM v GROUP BY ALL HAVING count(value) > 0)
SELECT *, lag(mean) OVER (PARTITION BY procedure_name, data_year ORDER BY publication_year) FROM g
"""

INDICATOR_CONTRADICTIONS_SQL = f"""
WITH {_rows_sql()},
c AS (SELECT province_name, reporting_level, region_name, procedure_name, data_year, metric_name,
             arg_max_null(indicator_result, place) AS value FROM h GROUP BY ALL),
w AS (SELECT province_name, reporting_level, region_name, procedure_name, data_year,
             max(value) FILTER (metric_name = '50th Percentile') AS p50, max(value) FILTER (metric_name = '90th Percentile') AS p90,
             max(value) FILTER (metric_name = '% Meeting Benchmark') AS share,
             map({list(S.TARGET_WAIT_DAYS)}, {list(S.TARGET_WAIT_DAYS.values())})[procedure_name] AS target
      FROM c GROUP BY ALL)
SELECT * EXCLUDE (p50, p90, share, target), 'p90_below_median', p50, p90, share FROM w WHERE p90 < p50
UNION ALL SELECT * EXCLUDE (p50, p90, share, target), 'share_out_of_range', p50, p90, share FROM w WHERE share < 0 OR share > 100
UNION ALL SELECT * EXCLUDE (p50, p90, share, target), 'share_contradicts_median', p50, p90, share FROM w
WHERE p50 <= target AND share < 50 OR p50 > target AND share > 50
"""
