"""Rule-based labels (classifiers) as `when` chains; the first matching branch wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compliance_category(score: Column) -> Column:
    """Benchmark compliance band of a 0-100 score."""
    return (F.when(score >= 90, "Excellent").when(score >= 75, "Good")
            .when(score >= 50, "Fair").otherwise("Poor"))


def cancer_wait_status(median: Column) -> Column:
    """Status of a cancer-surgery median wait against the 28-day target."""
    return (F.when(median <= 28, "Meeting Target").when(median <= 42, "Close to Target")
            .otherwise("Above Target"))


def step_direction(value: Column, previous: Column) -> Column:
    """Direction of a value against the previous value of its series."""
    return (F.when(previous.isNull(), "No Previous Data").when(value > previous, "Increasing")
            .when(value < previous, "Decreasing").otherwise("Stable"))


def three_point_direction(position: Column, current: Column, previous: Column, two_back: Column) -> Column:
    """Direction over three consecutive values; the first two rows of a series are insufficient."""
    return (F.when(position < 3, "Insufficient Data")
            .when((current > previous) & (previous > two_back), "Increasing")
            .when((current < previous) & (previous < two_back), "Decreasing")
            .otherwise("Variable"))


def linear_trend_category(slope: Column, r2: Column) -> Column:
    """Direction of a fitted linear trend (the per-series trend fit)."""
    return (F.when((F.abs(slope) < 0.5) & (r2 < 0.3), "Stable")
            .when(slope > 0, F.when(r2 > 0.5, "Increasing").otherwise("Slightly Increasing"))
            .otherwise(F.when(r2 > 0.5, "Decreasing").otherwise("Slightly Decreasing")))


def trend_classification(slope: Column, r2: Column, percent_change: Column) -> Column:
    """Classification of the full trend metrics."""
    strength = F.when(r2 > 0.6, "Strongly").otherwise("Moderately")
    direction = F.when(slope > 0, " Increasing").otherwise(" Decreasing")
    return (F.when(r2 < 0.3, "No Clear Trend")
            .when((F.abs(slope) < 0.5) & (F.abs(percent_change) < 5), "Stable")
            .otherwise(F.concat(strength, direction)))


def trend_strength(r2: Column) -> Column:
    """Strength of a linear fit by its R-squared."""
    return F.when(r2 < 0.3, "Weak").when(r2 < 0.6, "Moderate").otherwise("Strong")


def trend_description(slope: Column, r2: Column) -> Column:
    """Human-readable trend label from slope and R-squared."""
    return (F.when(r2 < 0.3, "No clear trend").when(F.abs(slope) < 0.5, "Stable")
            .when(slope > 0, F.when(r2 > 0.6, "Increasing").otherwise("Slightly increasing"))
            .otherwise(F.when(r2 > 0.6, "Decreasing").otherwise("Slightly decreasing")))


def effect_magnitude(d: Column) -> Column:
    """Cohen's d magnitude: Small, Medium or Large."""
    return F.when(F.abs(d) < 0.2, "Small").when(F.abs(d) < 0.8, "Medium").otherwise("Large")


def effect_words(d: Column) -> Column:
    """The size words of the display sentence, with their own cut points."""
    return F.when(F.abs(d) < 0.5, "small").when(F.abs(d) < 0.8, "moderate").otherwise("large")


def correlation_words(r2: Column) -> Column:
    """Correlation strength word of a significant trend."""
    return F.when(r2 > 0.7, "strong").when(r2 > 0.4, "moderate").otherwise("weak")


def relative_performance(wait: Column, count: Column, total: Column) -> Column:
    """Band of a wait against the group mean ``total / count``, compared exactly."""
    scaled = wait * count
    return (F.when(scaled * 10 <= total * 9, "Excellent")
            .when(scaled * 10 <= total * 11, "Good")
            .when(scaled * 10 <= total * 13, "Fair")
            .otherwise("Needs Improvement"))


def data_status(expected: Column, actual: Column) -> Column:
    """Completeness status of a grid cell."""
    return (F.when(expected == 0, "No Data").when(actual == 0, "All Missing")
            .when(actual < expected, "Partial Data").otherwise("Complete Data"))
