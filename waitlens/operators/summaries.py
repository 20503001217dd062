"""Distribution summaries of selected median waits: overview, yearly means, province summary, box plots."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions.numeric import exact_median, exact_percentile, half_even
from waitlens.operators.selection import selection_points
from waitlens.sources.warehouse import Warehouse

def _w():
    return F.col("wait_time_value")

# Relative rank error of the approximate quartiles is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def _mean(col=None):
    col = _w() if col is None else col
    return F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)"))


def overview_statistics(wh: Warehouse, **selection) -> DataFrame:
    """Per procedure and overall (procedure NULL): records, mean, median, minimum and maximum wait."""
    rows = selection_points(wh, **selection)
    agg = rows.rollup("procedure_name").agg(
        F.count(F.lit(1)).alias("records"), _mean().cast("double").alias("mean_wait"),
        exact_median(_w()).cast("double").alias("median_wait"), F.min(_w()).alias("min_wait"),
        F.max(_w()).alias("max_wait"), F.grouping("procedure_name").alias("_total"))
    return agg.drop("_total")


def yearly_mean_waits(wh: Warehouse, **selection) -> DataFrame:
    """Mean median wait per year and procedure (the trend line chart)."""
    rows = selection_points(wh, **selection)
    return rows.groupBy("data_year", "procedure_name").agg(_mean().cast("double").alias("mean_wait"))


def province_summary(wh: Warehouse, start_year: int = 2022, end_year: int = 2023) -> DataFrame:
    """Per province over recent years: mean and median wait (1 decimal), records and procedures."""
    rows = selection_points(wh, start_year=start_year, end_year=end_year)
    return rows.groupBy("province_name").agg(
        half_even(_mean(), 1).cast("double").alias("avg_wait_time"),
        half_even(exact_median(_w()), 1).cast("double").alias("median_wait_time"),
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("procedure_name").alias("procedures_count"))


def wait_distribution_box(wh: Warehouse, **selection) -> DataFrame:
    """Box-plot statistics per procedure: quartiles, 1.5 IQR whiskers and the outlier count.

    Quartiles come from one aggregate; they join back to the rows (one row per
    procedure, so the broadcast is bounded by the procedure dimension) for the
    whisker and outlier aggregate.
    """
    rows = selection_points(wh, **selection)
    quart = rows.groupBy("procedure_name").agg(
        exact_percentile(_w(), 0.25).alias("q1"), exact_median(_w()).alias("median"),
        exact_percentile(_w(), 0.75).alias("q3"), F.count(F.lit(1)).alias("records"))
    quart = quart.withColumn("_lo", F.col("q1") - (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5"))) \
                 .withColumn("_hi", F.col("q3") + (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5")))
    joined = rows.join(F.broadcast(quart), "procedure_name")
    inside = (_w() >= F.col("_lo")) & (_w() <= F.col("_hi"))
    agg = joined.groupBy("procedure_name", "records", "q1", "median", "q3").agg(
        F.min(F.when(_w() >= F.col("_lo"), _w())).alias("lower_whisker"),
        F.max(F.when(_w() <= F.col("_hi"), _w())).alias("upper_whisker"),
        F.count(F.when(~inside, 1)).alias("outliers"))
    return agg.select("procedure_name", "records", F.col("q1").cast("double"), F.col("median").cast("double"),
                      F.col("q3").cast("double"), F.col("lower_whisker").cast("double"),
                      F.col("upper_whisker").cast("double"), "outliers")


def approximate_wait_quartiles(wh: Warehouse, accuracy: int = APPROX_ACCURACY, **selection) -> DataFrame:
    """Approximate quartiles per procedure and province with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group, so huge groups
    never buffer their values; its rank error is at most records / accuracy.
    """
    rows = selection_points(wh, **selection)
    q = F.percentile_approx(_w().cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("procedure_name", "province_name").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return agg.select("procedure_name", "province_name", "records", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


_SEL = """
SELECT *, indicator_result AS wait_time_value FROM ({detail}) d
WHERE metric_name = '50th Percentile' AND data_year BETWEEN {a} AND {b}
  AND indicator_result IS NOT NULL AND province_name <> 'Canada'
"""


def _selection_sql(a: int = 2008, b: int = 2023) -> str:
    from waitlens.sources.warehouse import DETAIL_SQL
    return _SEL.format(detail=DETAIL_SQL, a=a, b=b)


OVERVIEW_STATISTICS_SQL = f"""
SELECT procedure_name, count(*), avg(wait_time_value), CAST(median(CAST(wait_time_value AS DECIMAL(18,3))) AS DOUBLE),
       min(wait_time_value), max(wait_time_value)
FROM ({_selection_sql()}) s GROUP BY ROLLUP (procedure_name)
"""

YEARLY_MEAN_WAITS_SQL = f"""
SELECT data_year, procedure_name, avg(wait_time_value) FROM ({_selection_sql()}) s GROUP BY 1, 2
"""

WAIT_DISTRIBUTION_BOX_SQL = f"""
WITH s AS ({_selection_sql()}),
q AS (SELECT procedure_name, count(*) AS records,
             quantile_cont(CAST(wait_time_value AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(wait_time_value AS DOUBLE), 0.5) AS med,
             quantile_cont(CAST(wait_time_value AS DOUBLE), 0.75) AS q3 FROM s GROUP BY 1)
SELECT q.procedure_name, q.records, q.q1, q.med, q.q3,
       min(CASE WHEN s.wait_time_value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.wait_time_value END),
       max(CASE WHEN s.wait_time_value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.wait_time_value END),
       count(CASE WHEN s.wait_time_value < q.q1 - 1.5 * (q.q3 - q.q1)
                    OR s.wait_time_value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END)
FROM s JOIN q USING (procedure_name) GROUP BY 1, 2, 3, 4, 5
"""


def _province_summary_sql() -> str:
    from waitlens.operators.comparison import mean_rounded_sql
    return f"""
SELECT province_name, CAST({mean_rounded_sql("wait_time_value", 1, "even")} AS DOUBLE),
       CAST(round_even(median(CAST(wait_time_value AS DECIMAL(18,3))), 1) AS DOUBLE), count(*),
       count(DISTINCT procedure_name)
FROM ({_selection_sql(2022, 2023)}) s GROUP BY 1
"""


PROVINCE_SUMMARY_SQL = _province_summary_sql()


def provincial_heatmap(wh: Warehouse, **selection) -> DataFrame:
    """Mean median wait with provinces as rows and procedures as columns (the heatmap matrix).

    The pivot values are the procedure dimension's names, so the column count
    is fixed by the dimension rather than discovered from the data.
    """
    from waitlens import schema as S
    names = sorted(r[0] for r in wh.table(S.PROCEDURES).select("procedure_name").distinct().collect()
                   if r[0] is not None)
    rows = selection_points(wh, **selection)
    return rows.groupBy("province_name").pivot("procedure_name", names).agg(_mean().cast("double"))
