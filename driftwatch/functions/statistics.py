"""Closed-form statistics as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the Kolmogorov series used for the asymptotic KS p-value.
KS_SERIES_TERMS = 100

# Share used in place of an empty bin or an absent category.
EMPTY_SHARE = 1e-4


def ks_asymptotic_pvalue(d: Column, n: Column, m: Column) -> Column:
    """Two-sided two-sample KS p-value from the Kolmogorov series (Stephens' correction).

    ``e = sqrt(n*m/(n+m))``, ``lam = (e + 0.12 + 0.11/e) * d``; the p-value is 1 when
    ``lam < 0.2``, else ``2 * sum_{k=1..100} (-1)^(k-1) exp(-2 k^2 lam^2)`` clamped to
    [0, 1]. Null when ``d`` is null. It runs on the small table of aggregated
    ``(d, n, m)`` rows, one per batch and feature.
    """
    n = n.cast("double")
    m = m.cast("double")
    e = F.sqrt(F.try_divide(n * m, n + m))
    lam = (e + F.lit(0.12) + F.try_divide(F.lit(0.11), e)) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam))
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(d.isNull(), F.lit(None).cast("double")).when(lam < F.lit(0.2), F.lit(1.0)).otherwise(p)


def sigmoid(z: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def replace_zero(share: Column, value: float = EMPTY_SHARE) -> Column:
    """Replace a share that is exactly 0 by ``value`` (not a floor)."""
    return F.when(share == F.lit(0.0), F.lit(value)).otherwise(share)


def xlogy_ratio(p: Column, a: Column) -> Column:
    """``p * ln(p / a)`` with ``0 * ln 0 = 0``."""
    return F.when(p > F.lit(0.0), p * F.log(p / a)).otherwise(F.lit(0.0))


def safe_divide(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den``, or ``zero`` when the denominator is 0 or null."""
    fallback = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == F.lit(0)), fallback).otherwise(num.cast("double") / den)
