"""Tail probabilities for the hypothesis tests.

Spark SQL has no incomplete beta or error function, but Spark ships Apache
Commons Math; `reflect` calls it on the executors, once per result row.
Arguments are guarded because a NULL argument makes the call fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _finite(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return cond


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b), NULL when an argument is NULL or not finite."""
    x, a, b = x.cast("double"), a.cast("double"), b.cast("double")
    call = F.call_function("reflect", F.lit(_BETA), F.lit("regularizedBeta"), x, a, b)
    return F.when(_finite(x, a, b) & (a > 0) & (b > 0), call.cast("double"))


def erfc(x: Column) -> Column:
    """Complementary error function, NULL for NULL or NaN input."""
    x = x.cast("double")
    call = F.call_function("reflect", F.lit(_ERF), F.lit("erfc"), x)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
            .when(x == F.lit(float("inf")), F.lit(0.0))
            .when(x == F.lit(float("-inf")), F.lit(2.0))
            .otherwise(call.cast("double")))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal tail 2(1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    return erfc(F.abs(z) / F.lit(2.0 ** 0.5))


def normal_upper_tail_2x(z: Column) -> Column:
    """2(1 - Phi(z)) = erfc(z / sqrt 2), without taking |z|."""
    return erfc(z / F.lit(2.0 ** 0.5))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p of Student's t: I(dof / (dof + t^2); dof / 2, 1 / 2)."""
    t = t.cast("double")
    dof = dof.cast("double")
    return regularized_beta(dof / (dof + t * t), dof / 2, F.lit(0.5))
