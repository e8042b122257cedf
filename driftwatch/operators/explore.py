"""Profiling tables behind the exploration charts: counts, histograms, densities, boxes, correlations."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.operators import drift
from driftwatch.session import run_path
from driftwatch.sources.sinks import write_and_read


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_missing, share)`` for columns with a null (or NaN double)."""
    checks = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        checks.append(F.count_if(missing).alias(field.name))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *checks)
    cols = [f.name for f in df.schema.fields]
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_missing")) for c in cols]))
        .alias("_m"))
    return (long.select(F.lit(table_name).alias("table_name"), "_m.column_name", "_m.n_missing",
                        F.try_divide(F.col("_m.n_missing"), F.col("_rows")).alias("share"))
            .where(F.col("n_missing") > 0))


def equal_width_bins(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of ``x`` in ``bins`` equal-width bins over [lo, hi]; the maximum goes to the last bin
    and a constant column puts everything in bin 0."""
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    width = (hi - lo) / bins
    raw = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def value_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Minimum and maximum of a column (two numbers reach the driver)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def class_histogram(df: DataFrame, feature: str, label: str, bins: int = 30) -> DataFrame:
    """``(bin, churn, lo, hi, n)`` in equal-width bins shared by both classes."""
    values = df.where(F.col(feature).isNotNull()).select(F.col(feature).alias("x"), F.col(label).alias("churn"))
    lo, hi = value_range(values, "x")
    if lo is None:
        return values.sparkSession.createDataFrame([], "bin int, churn int, lo double, hi double, n long")
    width = (hi - lo) / bins if hi != lo else 0.0
    binned = values.withColumn("bin", equal_width_bins(F.col("x"), lo, hi, bins))
    return (binned.groupBy("bin", "churn").agg(F.count(F.lit(1)).alias("n"))
            .select("bin", "churn", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi))
                    .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"), "n"))


def grid_counts(df: DataFrame, x: str, y: str, label: str, bins: int = 20) -> DataFrame:
    """``(x_bin, y_bin, churn, n)`` on a 2-D grid of equal-width bins, rows with both values."""
    values = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).alias("_x"), F.col(y).alias("_y"), F.col(label).alias("churn"))
    row = values.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).collect()[0]
    if row[0] is None:
        return values.sparkSession.createDataFrame([], "x_bin int, y_bin int, churn int, n long")
    return (values.select(equal_width_bins(F.col("_x"), row[0], row[1], bins).alias("x_bin"),
                          equal_width_bins(F.col("_y"), row[2], row[3], bins).alias("y_bin"), "churn")
            .groupBy("x_bin", "y_bin", "churn").agg(F.count(F.lit(1)).alias("n")))


def density_curve(df: DataFrame, feature: str, label: str, grid_points: int = 200) -> DataFrame:
    """``(churn, x, density)``: Gaussian kernel density per class on one shared grid.

    Bandwidth per class is Scott's rule, ``std * n^(-1/5)``. Each task adds up its rows' kernels and
    sends one sum per class and grid point, however many distinct values it holds.
    """
    values = df.where(F.col(feature).isNotNull()).select(
        F.col(label).alias("churn"), F.col(feature).cast("double").alias("v"))
    spark = df.sparkSession
    stats = values.groupBy("churn").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    widths = [(r["sd"] or 0.0) * r["n"] ** (-0.2) for r in stats]
    lo = min([r["lo"] for r in stats], default=0.0) - 3 * max(widths, default=0.0)
    hi = max([r["hi"] for r in stats], default=0.0) + 3 * max(widths, default=0.0)
    grid = lo + np.arange(grid_points) * ((hi - lo) / max(grid_points - 1, 1))

    def add_kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(widths), grid_points))
        for batch in batches:
            for k, rows in batch.groupby("class")["v"]:
                found, times = np.unique(rows.to_numpy(), return_counts=True)
                for start in range(0, len(found), 1000):
                    z = (grid - found[start:start + 1000, None]) / widths[k]
                    sums[k] += times[start:start + 1000] @ np.exp(-z * z / 2)
        at = np.argwhere(sums > 0)
        yield pd.DataFrame({"class": at[:, 0], "g": at[:, 1], "kernels": sums[sums > 0]})

    number = F.lit(None).cast("int")
    for k, (row, width) in enumerate(zip(stats, widths)):
        number = F.when(F.col("churn").eqNullSafe(F.lit(row["churn"])) & F.lit(width > 0), F.lit(k)).otherwise(number)
    sums = (values.select(number.alias("class"), "v").where(F.col("class").isNotNull())
            .mapInPandas(add_kernels, "class int, g int, kernels double")
            .groupBy("class", "g").agg(F.sum("kernels").alias("kernels")))
    points = spark.createDataFrame(
        [(k, g, row["churn"], float(x), float(row["n"] * width * math.sqrt(2 * math.pi)))
         for k, (row, width) in enumerate(zip(stats, widths)) for g, x in enumerate(grid)],
        f"class int, g int, churn {values.schema['churn'].dataType.simpleString()}, x double, scale double")
    density = F.when(F.col("scale") > 0, F.coalesce("kernels", F.lit(0.0)) / F.col("scale"))
    return points.join(sums, ["class", "g"], "left").select("churn", "x", density.alias("density"))


def box_stats(df: DataFrame, feature: str, group: str) -> DataFrame:
    """``(grp, q1, median, q3, whisker_lo, whisker_hi, n_outliers)`` with 1.5 IQR fences."""
    long = df.where(F.col(feature).isNotNull()).select(
        F.col(group).alias("grp"), F.lit(feature).alias("feature"), F.col(feature).cast("double").alias("x"))
    cum = drift.cumulative_counts(drift.value_counts(long, ["grp"]), ["grp"])
    qs = drift.interpolated_quantiles(cum, ["grp"], [(1, 4), (1, 2), (3, 4)]).select(
        "grp", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = qs.withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))) \
               .withColumn("_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    whiskers = (cum.join(fences.select("grp", "_lo", "_hi"), "grp")
                .groupBy("grp").agg(F.min(F.when(inside, F.col("x"))).alias("whisker_lo"),
                                    F.max(F.when(inside, F.col("x"))).alias("whisker_hi"),
                                    F.sum(F.when(~inside, F.col("cnt")).otherwise(0)).alias("n_outliers")))
    return qs.join(whiskers, "grp").select("grp", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                           F.col("n_outliers").cast("long"))


def fences(df: DataFrame, feature: str) -> DataFrame:
    """One-row ``(q1, q3, lower_fence, upper_fence)`` of a numeric column over all rows."""
    long = df.where(F.col(feature).isNotNull()).select(
        F.lit(feature).alias("feature"), F.col(feature).cast("double").alias("x"))
    cum = drift.cumulative_counts(drift.value_counts(long, []), [])
    qs = drift.interpolated_quantiles(cum, [], [(1, 4), (3, 4)])
    iqr = F.col("q1") - F.col("q0")
    return qs.select((F.col("q0") - F.lit(1.5) * iqr).alias("lower_fence"),
                     (F.col("q1") + F.lit(1.5) * iqr).alias("upper_fence"))


def pairwise_correlation(df: DataFrame, columns: list[str], pairs: list[tuple[str, str]] | None = None,
                         labels: list[str] | None = None) -> DataFrame:
    """``(x, y, corr)`` Pearson correlation of each pair over rows where both are non-null.

    One pass: every partition reduces its rows to centred co-moments of each pair
    (numpy on Arrow batches, see :mod:`driftwatch.functions.moments`), so a partition
    sends one small row per pair whatever its size. The partials are merged per pair
    in two grouped aggregations (pooled means first, then centred sums). Null when
    fewer than two rows or either side is constant; the diagonal is exactly 1.
    """
    from driftwatch.functions.moments import PARTIAL_SCHEMA, partition_moments

    labels = labels or columns
    pairs = pairs or [(a, b) for a in labels for b in labels]
    idx = {c: i for i, c in enumerate(labels)}
    pair_idx = [(idx[a], idx[b]) for a, b in pairs]
    names = [f"_v{i}" for i in range(len(columns))]
    # Columns are picked by position: generated names may differ only in case.
    values = df.select(*[F.col("`" + c.replace("`", "``") + "`").cast("double").alias(v)
                         for c, v in zip(columns, names)])
    spark = df.sparkSession
    partials = values.mapInPandas(lambda it: partition_moments(it, names, pair_idx), PARTIAL_SCHEMA)
    # Both aggregations below read the written partials, so the rows are reduced once.
    partials = write_and_read(spark, partials, run_path(spark, "scratch", f"moments-{uuid.uuid4().hex[:12]}"))
    n = F.col("n").cast("double")
    pooled = partials.groupBy("i", "j").agg(
        (F.sum(n * F.col("mx")) / F.sum(n)).alias("_mx"), (F.sum(n * F.col("my")) / F.sum(n)).alias("_my"))
    # One row per requested pair: bounded by the number of columns squared, not by the data.
    dx = F.col("mx") - F.col("_mx")
    dy = F.col("my") - F.col("_my")
    tot = (partials.join(F.broadcast(pooled), ["i", "j"])
           .groupBy("i", "j").agg(
               F.sum("n").alias("n"), F.sum(F.col("mxx") + n * dx * dx).alias("mxx"),
               F.sum(F.col("myy") + n * dy * dy).alias("myy"), F.sum(F.col("cxy") + n * dx * dy).alias("cxy"),
               F.min("xlo").alias("xlo"), F.max("xhi").alias("xhi"),
               F.min("ylo").alias("ylo"), F.max("yhi").alias("yhi")))
    grid = spark.createDataFrame([(i, j, a, b) for (i, j), (a, b) in zip(pair_idx, pairs)],
                                 "i int, j int, x string, y string")
    varying = (F.col("xlo") < F.col("xhi")) & (F.col("ylo") < F.col("yhi"))
    ok = (F.col("n") >= 2) & varying & (F.col("mxx") > 0) & (F.col("myy") > 0)
    corr = F.least(F.greatest(F.col("cxy") / F.sqrt(F.col("mxx") * F.col("myy")), F.lit(-1.0)), F.lit(1.0))
    return (grid.join(F.broadcast(tot), ["i", "j"], "left")
            .select("x", "y", F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(corr))
                    .alias("corr")))
