"""Per-batch summary statistics of numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.drift import ValueCounts, counts_with_nulls, cumulative_counts, interpolated_quantiles

STAT_NAMES = ("mean", "std", "min", "max", "q25", "q75")


def feature_stats(values: DataFrame | ValueCounts, group_cols: list[str]) -> DataFrame:
    """``(group..., feature, mean, std, min, max, q25, q75)`` of non-null values.

    ``values`` is ``(group..., feature, x)`` or its :class:`ValueCounts`; everything comes from
    one running count. ``std`` is the sample standard deviation (null below two values); the
    quartiles are linearly interpolated order statistics, so a huge batch never sits in one
    task's memory.
    """
    keys = [*group_cols, "feature"]
    counts = values.all_counts if isinstance(values, ValueCounts) else counts_with_nulls(values, group_cols)
    # Nulls weigh nothing, yet keep the row of a feature that has no values.
    counts = counts.withColumn("cnt", F.when(F.col("x").isNotNull(), F.col("cnt")).otherwise(0))
    cum = cumulative_counts(counts, group_cols)
    moments = cum.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("x") * F.col("cnt")), F.sum("cnt")).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    squares = F.sum(F.col("cnt") * F.pow(F.col("x") - F.col("mean"), F.lit(2.0)))
    spread = cum.join(moments.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sqrt(F.try_divide(squares, F.sum("cnt") - 1)).alias("std"))
    quartiles = interpolated_quantiles(cum, group_cols, [(1, 4), (3, 4)]).select(
        *keys, F.col("q0").alias("q25"), F.col("q1").alias("q75"))
    return moments.join(spread, keys, "left").join(quartiles, keys, "left").select(*keys, *STAT_NAMES)
