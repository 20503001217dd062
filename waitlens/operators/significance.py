"""Hypothesis tests: Mann-Kendall and slope tests per series, t-tests and Mann-Whitney per province pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.functions import labels as L
from waitlens.functions.distributions import normal_two_sided_p, normal_upper_tail_2x, student_t_two_sided_p
from waitlens.functions.distributions import regularized_beta
from waitlens.functions.exact_tests import exact_tail_batches
from waitlens.functions.numeric import half_even
from waitlens.functions.text import contains_ci
from waitlens.operators.selection import selection_points
from waitlens.operators.trends import SERIES, fit_series, median_wait_points
from waitlens.sources.warehouse import Warehouse

ORDER = ("data_year", "reporting_level", "region_name")

# Values of decimal(10,2) as whole hundredths above the least one: below 16 ** 9, so nine digits of four bits each.
CODE_OFFSET, DIGIT_BITS, DIGITS, DIGIT_PLACES = 10 ** 10, 4, 16, 9


def fixed_text(x: Column, digits: int) -> Column:
    """Fixed-decimal text of a double, rounding the exact binary value halves to even."""
    return F.regexp_replace(F.format_number(x, digits), ",", "")


def ordered_pair_signs(points: DataFrame, value: str = "indicator_result") -> DataFrame:
    """Per series the points ``n`` and ``s``, the sum of sign(later - earlier) over all pairs of points.

    Points of one year, level and region are ordered by value, so each of their pairs with different values counts 1.
    Two values of different years, levels or regions compare by the first digit in which they differ. For each digit
    place, the points that share all higher digits are counted by digit and added up in series order. A window thus
    holds one row per year, level and region at most, however many points a series has.
    """
    code = (F.col(value).cast("decimal(10,2)") * 100 + CODE_OFFSET).cast("bigint")
    steps = points.groupBy(*SERIES, *ORDER, code.alias("code")).agg(F.count(F.lit(1)).alias("k"))
    inside = steps.groupBy(*SERIES, *ORDER).agg(F.sum("k").alias("n"), F.sum(F.col("k") * F.col("k")).alias("same")).select(
        *SERIES, "n", F.expr("(n * n - same) div 2").alias("s"))

    places = F.array(*[F.struct(F.lit(i).alias("place"), F.shiftright("code", DIGIT_BITS * (i + 1)).alias("higher"),
                                F.shiftright("code", DIGIT_BITS * i).bitwiseAND(DIGITS - 1).alias("digit"))
                       for i in range(DIGIT_PLACES)])
    up_to = [F.sum(F.when(F.col("digit") <= d, F.col("k")).otherwise(0)).alias(f"c{d}") for d in range(DIGITS)]
    counts = (steps.select(*SERIES, *ORDER, "k", F.inline(places))
              .groupBy(*SERIES, "place", "higher", *ORDER).agg(*up_to))
    earlier = (Window.partitionBy(*SERIES, "place", "higher").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("*", *[F.coalesce(F.sum(f"c{d}").over(earlier), F.lit(0)).alias(f"e{d}") for d in range(DIGITS)])
    signs = F.lit(0).cast("bigint")
    for d in range(DIGITS):
        own = F.col(f"c{d}") - (F.col(f"c{d - 1}") if d else F.lit(0))
        smaller, greater = F.col(f"e{d - 1}") if d else F.lit(0), F.col(f"e{DIGITS - 1}") - F.col(f"e{d}")
        signs = signs + own * (smaller - greater)
    between = counts.select(*SERIES, F.lit(0).cast("bigint").alias("n"), signs.alias("s"))
    return inside.unionByName(between).groupBy(*SERIES).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))


def mann_kendall(points: DataFrame, value: str = "indicator_result", min_points: int = 3) -> DataFrame:
    """Mann-Kendall S, z and two-sided p per series (points in year, level, region, value order)."""
    res = ordered_pair_signs(points, value).filter(F.col("n") >= min_points)
    n = F.col("n").cast("double")
    var = n * (n - 1) * (2 * n + 5) / 18
    s = F.col("s")
    z = F.when(s > 0, (s - 1) / F.sqrt(var)).when(s < 0, (s + 1) / F.sqrt(var)).otherwise(F.lit(0.0))
    p = normal_two_sided_p(F.col("z"))
    return res.withColumn("z", z).withColumn("p_value", p).withColumn("is_significant", F.col("p_value") < S.ALPHA)


def mann_kendall_trend(wh: Warehouse) -> DataFrame:
    """Mann-Kendall trend statistic and p-value of every median-wait series (Canada included)."""
    return mann_kendall(median_wait_points(wh)).select(*SERIES, "n", "s", "z", "p_value", "is_significant")


def trend_significance(wh: Warehouse) -> DataFrame:
    """Slope t-test and Mann-Kendall test of every median-wait series, with a sentence."""
    points = median_wait_points(wh)
    fit = fit_series(points)
    mk = mann_kendall(points)
    n = F.col("n").cast("double")
    p_slope = F.when(F.col("syy") > 0, regularized_beta(1 - F.col("r2"), (n - 2) / 2, F.lit(0.5)))
    sig = F.coalesce(F.col("slope_p_value") < S.ALPHA, F.lit(False))
    sentence = F.when(~sig, F.lit("No statistically significant trend detected")).otherwise(F.format_string(
        "Statistically significant %s trend with %s correlation (R² = %s)",
        F.when(F.col("slope") > 0, "increasing").otherwise("decreasing"), L.correlation_words(F.col("r2")),
        fixed_text(F.col("r2"), 3)))
    out = fit.withColumn("slope_p_value", p_slope).join(
        mk.select(*SERIES, F.col("s").alias("mk_statistic"), F.col("p_value").alias("mk_p_value"),
                  F.col("is_significant").alias("mk_significant")), list(SERIES))
    return out.select(
        *SERIES, F.col("n").alias("data_points"),
        F.concat_ws("-", F.col("min_year").cast("string"), F.col("max_year").cast("string")).alias("year_range"),
        "slope", F.col("r2").alias("r_squared"), "slope_p_value", sig.alias("slope_significant"),
        "mk_statistic", "mk_p_value", "mk_significant", sentence.alias("interpretation"))


def _moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.try_divide(F.sum(v), F.count(v).cast("decimal(20,0)")).cast("double").alias("mean"),
        F.var_samp(v.cast("double")).alias("var"))


def pooled_t(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> dict[str, Column]:
    """Pooled two-sample t-test and Cohen's d; NULL when a side has fewer than 2 values or no spread."""
    dof = n1 + n2 - 2
    sp = F.sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / dof)
    ok = (n1 >= 2) & (n2 >= 2) & (sp > 0)
    d = F.when(ok, (m1 - m2) / sp)
    t = F.when(ok, d / F.sqrt(F.lit(1.0) / n1 + F.lit(1.0) / n2))
    p = F.when(ok, student_t_two_sided_p(t, dof))
    return {"ok": ok, "d": d, "t": t, "p": p}


def province_pair_comparison(wh: Warehouse) -> DataFrame:
    """Descriptive statistics, pooled t-test and Cohen's d for every province pair per procedure.

    Moments are computed once per (procedure, province); pairs are formed on
    that small table, whose size is bounded by the dimensions.
    """
    mom = _moments(median_wait_points(wh), ["procedure_name", "province_name"], "indicator_result")
    a = mom.select("procedure_name", F.col("province_name").alias("province1"), F.col("n").alias("n1"),
                   F.col("mean").alias("mean1"), F.col("var").alias("var1"))
    b = mom.select("procedure_name", F.col("province_name").alias("province2"), F.col("n").alias("n2"),
                   F.col("mean").alias("mean2"), F.col("var").alias("var2"))
    pairs = a.join(b, "procedure_name").filter(F.col("province1") < F.col("province2"))
    r = pooled_t(F.col("n1"), F.col("n2"), F.col("mean1"), F.col("mean2"), F.col("var1"), F.col("var2"))
    sig = F.coalesce(r["p"] < S.ALPHA, F.lit(False))
    magnitude = F.when(r["d"].isNotNull(), L.effect_magnitude(r["d"]))
    sentence = F.when(~sig, F.format_string("No statistically significant difference between %s and %s wait times",
                                            "province1", "province2")).otherwise(
        F.format_string("%s has significantly %s wait times than %s with %s effect size", F.col("province1"),
                        F.when(r["d"] > 0, "longer").otherwise("shorter"), F.col("province2"),
                        F.lower(magnitude)))
    return pairs.select(
        "procedure_name", "province1", "province2", "n1", "n2", "mean1", "mean2",
        F.sqrt("var1").alias("std1"), F.sqrt("var2").alias("std2"),
        r["t"].alias("t_statistic"), r["p"].alias("t_p_value"), sig.alias("is_significant"),
        r["d"].alias("cohens_d"), magnitude.alias("magnitude"), sentence.alias("interpretation"),
        F.when(r["ok"], "ok").otherwise("insufficient_data").alias("status"))


def mann_whitney_pairs(wh: Warehouse) -> DataFrame:
    """Two-sided Mann-Whitney U test for every province pair per procedure.

    Values are counted per (procedure, value, province) and pivoted over the
    province dimension, so one row holds every province's count of a value.
    A window over distinct values per procedure gives each province's count
    of smaller values; each value row then yields its contribution to every
    pair's U and tie term, and a final aggregate sums them per pair.
    """
    points = median_wait_points(wh)
    names = sorted(r[0] for r in wh.table(S.PROVINCES).select("province_name").distinct().collect()
                   if r[0] is not None)
    hist = points.groupBy("procedure_name", F.col("indicator_result").alias("v"), "province_name").agg(
        F.count(F.lit(1)).alias("c"))
    wide = hist.groupBy("procedure_name", "v").pivot("province_name", names).agg(F.sum("c")).na.fill(0)
    w = Window.partitionBy("procedure_name").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    cum = wide.select("procedure_name", "v", *[F.col(f"`{p}`").alias(f"c{i}") for i, p in enumerate(names)],
                      *[F.coalesce(F.sum(F.col(f"`{p}`")).over(w), F.lit(0)).alias(f"b{i}")
                        for i, p in enumerate(names)])
    pair_structs = [F.struct(F.lit(p1).alias("province1"), F.lit(p2).alias("province2"),
                             F.col(f"c{i}").alias("c1"), F.col(f"c{j}").alias("c2"), F.col(f"b{j}").alias("b2"))
                    for i, p1 in enumerate(names) for j, p2 in enumerate(names) if p1 < p2]
    contrib = cum.select("procedure_name", F.inline(F.array(*pair_structs))).filter(
        (F.col("c1") + F.col("c2")) > 0)
    t = (F.col("c1") + F.col("c2")).cast("double")
    agg = contrib.groupBy("procedure_name", "province1", "province2").agg(
        F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
        F.sum(F.col("c1") * (F.col("b2") + F.col("c2") * F.lit(0.5))).alias("u_statistic"),
        F.sum(t * t * t - t).alias("tie_sum"), F.max(t > 1).alias("has_ties"))
    agg = agg.filter((F.col("n1") > 0) & (F.col("n2") > 0))
    nn = (F.col("n1") * F.col("n2")).cast("double")
    agg = agg.withColumn("u_big", F.greatest(F.col("u_statistic"), nn - F.col("u_statistic")))
    exact = ~F.col("has_ties") & (F.least("n1", "n2") <= 8)
    tails = (agg.filter(exact).select("n1", "n2", "u_big").distinct()
             .mapInPandas(exact_tail_batches, "n1 long, n2 long, u_big double, p_exact double"))
    total = (F.col("n1") + F.col("n2")).cast("double")
    s2 = nn / 12 * (total + 1 - F.col("tie_sum") / (total * (total - 1)))
    z = (F.col("u_big") - nn / 2 - 0.5) / F.sqrt(s2)
    asym = F.when(s2 > 0, F.least(F.lit(1.0), normal_upper_tail_2x(z)))
    out = agg.join(tails, ["n1", "n2", "u_big"], "left")
    p = F.when(exact, F.col("p_exact")).otherwise(asym)
    return out.select("procedure_name", "province1", "province2", "n1", "n2", "u_statistic",
                      p.alias("p_value"), F.when(exact, "exact").otherwise("asymptotic").alias("method"),
                      F.coalesce(p < S.ALPHA, F.lit(False)).alias("is_significant"))


def selection_significance_test(wh: Warehouse, province1: str = "Ontario", province2: str = "Quebec",
                                procedure: str = "Hip", years: Sequence[int] = (2019, 2020, 2021, 2022, 2023)
                                ) -> DataFrame:
    """Significance test between two filtered selections over listed years, rounded for display."""
    rows = selection_points(wh, procedure=procedure, years=years,
                            start_year=min(years), end_year=max(years))
    v = F.col("wait_time_value")
    side1, side2 = contains_ci("province_name", province1), contains_ci("province_name", province2)
    agg = rows.agg(*[x for i, side in ((1, side1), (2, side2)) for x in (
        F.count(F.when(side, v)).alias(f"n{i}"),
        F.try_divide(F.sum(F.when(side, v)), F.count(F.when(side, v)).cast("decimal(20,0)")).alias(f"m{i}"),
        F.var_samp(F.when(side, v.cast("double"))).alias(f"v{i}"))])
    m1, m2 = F.col("m1").cast("double"), F.col("m2").cast("double")
    r = pooled_t(F.col("n1"), F.col("n2"), m1, m2, F.col("v1"), F.col("v2"))
    sig = F.coalesce(r["p"] < S.ALPHA, F.lit(False))
    sentence = F.when(~sig, F.format_string(
        "No statistically significant difference found between %s and %s wait times (p = %s)",
        F.lit(province1), F.lit(province2), fixed_text(r["p"], 3))).otherwise(F.format_string(
            "%s has statistically significantly %s wait times than %s (p = %s), with a %s effect size (d = %s)",
            F.lit(province1), F.when(r["d"] > 0, "longer").otherwise("shorter"), F.lit(province2),
            fixed_text(r["p"], 3), L.effect_words(r["d"]), fixed_text(r["d"], 2)))
    return agg.select(
        half_even(F.col("m1"), 1).cast("double").alias("mean_wait_1"),
        half_even(F.col("m2"), 1).cast("double").alias("mean_wait_2"),
        half_even(F.col("m1") - F.col("m2"), 1).cast("double").alias("mean_difference"),
        half_even(r["t"], 3).alias("t_statistic"), half_even(r["p"], 4).alias("p_value"),
        sig.alias("is_significant"), half_even(r["d"], 3).alias("cohens_d"),
        F.when(r["d"].isNotNull(), L.effect_magnitude(r["d"])).alias("effect_size"),
        sentence.alias("interpretation"))
