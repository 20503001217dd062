"""Forecasts of next year's median waits, and estimates of those missing between reported years.

Both blend simple predictions, such as a series' latest wait and its linear trend. The shares of the blend are learned across
all series by least squares, on years whose waits are known. Only the sums of that fit, a few numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.operators.selection import multi_metric_pivot
from waitlens.session import stored
from waitlens.sources.warehouse import Warehouse

SERIES = ("province_name", "reporting_level", "region_name", "procedure_name")
MIN_YEARS = 3
#: Years before a forecast from which its shares are learned, and years whose mean is one of the predictions.
LEARNING_YEARS, RECENT_YEARS = 5, 3
ORIGIN = 2015  # years count from here, to keep the sums small


def blend(rows: DataFrame, parts: Sequence[str], known: Column) -> Column:
    """The predictions ``parts`` in the shares that fit ``actual`` best on the ``known`` rows, at least 0.

    Errors weigh by the inverse of the first prediction, so long waits don't decide alone. Without enough rows the shares
    stay close to equal ones.
    """
    weight = 1 / F.greatest(F.abs(F.col(parts[0])), F.lit(1.0))
    names = [*parts, "actual"]
    sums = rows.where(known & F.col("actual").isNotNull()).agg(*[
        F.coalesce(F.sum(weight * F.col(a) * F.col(b)), F.lit(0.0)) for a in parts for b in names]).first()
    table, even = np.array(sums, float).reshape(len(parts), -1), np.full(len(parts), 1 / len(parts))
    pull = 1e-3 * np.trace(table[:, :-1]) / len(parts) + 1e-9
    shares = np.linalg.solve(table[:, :-1] + pull * np.eye(len(parts)), table[:, -1] + pull * even)
    return F.greatest(F.lit(0.0), sum(F.lit(float(s)) * F.col(p) for s, p in zip(shares, parts)))


def line_at(year: Column, n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> Column:
    """The value of a least-squares line at ``year``, from its sums; the mean if there is no slope."""
    spread = n * sxx - sx * sx
    slope = F.when(spread > 0, (n * sxy - sx * sy) / spread).otherwise(0.0)
    return sy / n + slope * (year - ORIGIN - sx / n)


def median_waits(wh: Warehouse) -> DataFrame:
    """One median wait per series and year."""
    return multi_metric_pivot(wh).where("p50_days is not null").select(*SERIES, "data_year", "p50_days")


def next_year_forecast(wh: Warehouse, next_year: int = S.LAST_YEAR + 1) -> DataFrame:
    """The wait forecast for ``next_year``, and the one for the year before it, made without that year's values.

    Series with at least three years before the held-out one get a row. Each earlier year serves as an exercise: the
    predictions for it come from the years before it.
    """
    held_out = next_year - 1
    points = stored(median_waits(wh), "median-waits")
    x, y = (F.col("data_year") - ORIGIN).cast("double"), F.col("p50_days").cast("double")
    before = F.col("data_year") < F.col("target")
    past = lambda value: F.sum(F.when(before, value))
    exercises = (points.withColumn("target", F.explode(F.sequence(F.lit(held_out - LEARNING_YEARS), F.lit(next_year))))
                 .where("data_year <= target").groupBy(*SERIES, "target").agg(
        F.count(F.when(before, 1)).alias("n"), past(x).alias("sx"), past(y).alias("sy"), past(x * x).alias("sxx"), past(x * y).alias("sxy"),
        F.max(F.when(before, F.struct("data_year", "p50_days")))["p50_days"].cast("double").alias("latest"),
        F.avg(F.when(before & (F.col("data_year") >= F.col("target") - RECENT_YEARS), y)).alias("recent"),
        F.max(F.when(~before, y)).alias("actual"))
        .where(F.col("n") >= MIN_YEARS))
    trend = line_at(F.col("target"), *map(F.col, ("n", "sx", "sy", "sxx", "sxy")))
    ready = stored(exercises.select(*SERIES, "target", "actual", "latest", trend.alias("trend"), F.coalesce("recent", "latest").alias("recent")),
                   "forecast-exercises")
    parts = ("latest", "trend", "recent")
    forecasts = [ready.where(F.col("target") == year).select(
        *SERIES, blend(ready, parts, F.col("target").between(year - LEARNING_YEARS, year - 1)).alias(name))
        for year, name in ((held_out, "holdout"), (next_year, "forecast"))]
    last = points.groupBy(*SERIES).agg(F.max(F.struct("data_year", "p50_days")).alias("last"))
    same = lambda a, b: F.expr(" and ".join(f"{a}.{c} <=> {b}.{c}" for c in SERIES))
    joined = (forecasts[0].alias("h").join(forecasts[1].alias("f"), same("h", "f")).join(last.alias("l"), same("h", "l")))
    return joined.select(*[f"h.{c}" for c in SERIES], F.col("l.last.data_year").alias("last_year"), F.col("l.last.p50_days").alias("last_wait"),
                         F.col("h.holdout").alias(f"holdout_{held_out}"), F.col("f.forecast").alias(f"forecast_{next_year}"))


def between_years(points: DataFrame) -> DataFrame:
    """Two predictions for each row of ``points`` that has an earlier and a later wait: without using its own value.

    ``straight`` lies on the line between these two, ``trend`` on the line through all other waits of the series. A series has
    one row a year, so its window stays small.
    """
    series = Window.partitionBy(*SERIES)
    entry = F.when(F.col("p50_days").isNotNull(), F.struct("data_year", F.col("p50_days").cast("double").alias("v")))
    order = series.orderBy("data_year")
    x, y = F.when(F.col("p50_days").isNotNull(), (F.col("data_year") - ORIGIN).cast("double")), F.col("p50_days").cast("double")
    others = lambda value: F.sum(value).over(series) - F.coalesce(value, F.lit(0.0))
    sums = [others(v) for v in (F.when(y.isNotNull(), F.lit(1.0)), x, y, x * x, x * y)]
    near = points.select("*", F.last(entry, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("e"),
                         F.first(entry, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("l"),
                         *[s.alias(f"s{i}") for i, s in enumerate(sums)]).where("e is not null and l is not null")
    straight = F.expr("e.v + (l.v - e.v) * (data_year - e.data_year) / (l.data_year - e.data_year)")
    return near.select(*SERIES, "data_year", y.alias("actual"), straight.alias("straight"),
                       line_at(F.col("data_year"), *[F.col(f"s{i}") for i in range(5)]).alias("trend"), ((F.expr("e.v + l.v")) / 2).alias("level"))


def missing_wait_estimates(wh: Warehouse, held_out: int = 2019, first_year: int = S.FIRST_YEAR, last_year: int = S.LAST_YEAR) -> DataFrame:
    """An estimate for each year without a wait between two years with one, and for the waits of a held-out year.

    The latter are estimated as if no series had reported that year.
    """
    points = stored(median_waits(wh).where(F.col("data_year").between(first_year, last_year)), "median-waits")
    years = F.sequence(F.min("data_year"), F.max("data_year"))
    missing = points.groupBy(*SERIES).agg(F.array_except(years, F.collect_set("data_year")).alias("y")).select(
        *SERIES, F.explode("y").alias("data_year"), F.lit(None).cast("decimal(10,2)").alias("p50_days"))
    empty = F.when(F.col("data_year") != held_out, F.col("p50_days")).alias("p50_days")
    parts, out = ("straight", "trend", "level"), []
    for kind, rows in (("gap", points.union(missing)), ("holdout", points.select(*SERIES, "data_year", empty))):
        ready = stored(between_years(rows), f"{kind}-exercises")
        out.append(ready.where("actual is null").select(*SERIES, "data_year", F.lit(kind).alias("kind"),
                                                        blend(ready, parts, F.lit(True)).alias("estimated_days")))
    reported = points.where(F.col("data_year") == held_out)
    known = out[1].alias("a").join(reported.alias("b"), F.expr(" and ".join(f"a.{c} <=> b.{c}" for c in SERIES))).select("a.*", "b.p50_days")
    both = out[0].withColumn("p50_days", F.lit(None).cast("decimal(10,2)")).unionByName(known)
    return both.select(*SERIES, "data_year", "kind", F.col("p50_days").alias("reported_days"), "estimated_days")
