"""Exploration of the labeled customer table and the raw inputs.

Each function returns the table behind one chart or audit: label and
coercion audits, class balance, crosstabs, cohorts, histograms, densities,
box statistics, outliers and correlations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions import cleaning
from driftwatch.operators import explore
from driftwatch.operators.prepare import LABEL, Vocabulary, vocabulary_table
from driftwatch.plans.churn_drift import prepared_baseline
from driftwatch.session import fresh_path
from driftwatch.sources.tables import NUMERIC_FEATURES, read_table, table_path


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and stored top-level column count of each input table."""
    parts = []
    for name in ("churn_records", "batch_rows", "batch_meta", "model_scores"):
        stored = spark.read.parquet(table_path(data_dir, name))
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(stored.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) of every column that has any, per raw table."""
    return explore.missing_counts(read_table(spark, data_dir, "churn_records"), "churn_records").unionByName(
        explore.missing_counts(read_table(spark, data_dir, "batch_rows"), "batch_rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each churn class in the prepared baseline."""
    _, baseline = prepared_baseline(spark, data_dir)
    counts = baseline.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def batch_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each known churn class in every batch."""
    rows = read_table(spark, data_dir, "batch_rows").where(F.col("Churn").isNotNull())
    counts = rows.groupBy("batch_id", cleaning.encode_label(F.col("Churn")).alias(LABEL)).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("batch_id")))


def churn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw churn label value with its encoding, whether it maps cleanly, and its count."""
    raw = read_table(spark, data_dir, "churn_records")
    return raw.groupBy(F.col("Churn").alias("raw_value")).agg(F.count(F.lit(1)).alias("n")).select(
        "raw_value", cleaning.encode_label(F.col("raw_value")).alias("label"),
        cleaning.label_is_mapped(F.col("raw_value")).alias("mapped"), "n")


def total_charges_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw total-charge texts coerce: rows and value sum per outcome."""
    raw = read_table(spark, data_dir, "churn_records")
    return raw.groupBy(cleaning.decimal_outcome(F.col("TotalCharges")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cleaning.parse_decimal(F.col("TotalCharges"))).alias("value_sum"))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vocabulary fitted on the baseline; stored for later tables."""
    table = vocabulary_table(read_table(spark, data_dir, "churn_records"))
    vocab = Vocabulary.from_table(table)
    path = fresh_path(spark, "churn", "vocabulary")
    vocab.save(spark, path)
    return spark.read.parquet(path)


def category_churn_rate(spark: SparkSession, data_dir: str, column: str = "Contract") -> DataFrame:
    """Crosstab of a raw categorical column against churn; each category's shares sum to one."""
    raw = read_table(spark, data_dir, "churn_records")
    counts = raw.groupBy(F.col(column).alias("category"),
                         cleaning.encode_label(F.col("Churn")).alias(LABEL)).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("category")))


def tenure_cohort(tenure) -> F.Column:
    """Tenure cohort label; a missing tenure falls in the last cohort."""
    return (F.when(tenure <= 12, F.lit("0-1 Year")).when(tenure <= 24, F.lit("1-2 Years"))
            .when(tenure <= 48, F.lit("2-4 Years")).otherwise(F.lit("4+ Years")))


def tenure_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure cohort."""
    _, baseline = prepared_baseline(spark, data_dir)
    return baseline.groupBy(tenure_cohort(F.col("tenure")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("churn_rate"))


def charge_tenure_grid(spark: SparkSession, data_dir: str, x: str = "tenure", y: str = "MonthlyCharges",
                       bins: int = 20) -> DataFrame:
    """Counts per churn class on a 2-D grid of tenure and monthly charges."""
    _, baseline = prepared_baseline(spark, data_dir)
    return explore.grid_counts(baseline, x, y, LABEL, bins)


def class_histogram(spark: SparkSession, data_dir: str, feature: str = "MonthlyCharges", bins: int = 30) -> DataFrame:
    """Counts per churn class in shared equal-width bins of a numeric feature."""
    _, baseline = prepared_baseline(spark, data_dir)
    return explore.class_histogram(baseline, feature, LABEL, bins)


def density_curve(spark: SparkSession, data_dir: str, feature: str = "tenure", grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density of a numeric feature per churn class."""
    _, baseline = prepared_baseline(spark, data_dir)
    return explore.density_curve(baseline, feature, LABEL, grid_points)


def box_stats(spark: SparkSession, data_dir: str, feature: str = "MonthlyCharges", group: str = LABEL) -> DataFrame:
    """Quartiles and 1.5 IQR whiskers of a numeric feature per group."""
    _, baseline = prepared_baseline(spark, data_dir)
    return explore.box_stats(baseline, feature, group)


def iqr_outliers(spark: SparkSession, data_dir: str, feature: str = "TotalCharges") -> DataFrame:
    """Baseline rows whose feature lies outside the 1.5 IQR fences of all rows."""
    _, baseline = prepared_baseline(spark, data_dir)
    row = explore.fences(baseline, feature).collect()
    lower, upper = (row[0]["lower_fence"], row[0]["upper_fence"]) if row else (None, None)
    value = F.col(feature)
    if lower is None:
        return baseline.select("customerID", value.alias("value"),
                               F.lit(None).cast("double").alias("lower_fence"),
                               F.lit(None).cast("double").alias("upper_fence")).where(F.lit(False))
    return (baseline.where((value < F.lit(lower)) | (value > F.lit(upper)))
            .select("customerID", value.alias("value"), F.lit(lower).alias("lower_fence"),
                    F.lit(upper).alias("upper_fence")))


def _correlation_columns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    """Prepared columns as numbers under positional names, and their labels.

    Indicator names can differ only in letter case (``fiber optic`` and ``Fiber optic``),
    which Spark's case-insensitive resolution would confuse, so they travel as ``_c{i}``.
    """
    vocab, baseline = prepared_baseline(spark, data_dir)
    keys = vocab.keys()
    labels = [*NUMERIC_FEATURES, *keys, LABEL]
    exprs = ([F.col(c) for c in NUMERIC_FEATURES] + [F.col("indicators")[k].cast("int") for k in keys]
             + [F.col(LABEL)])
    wide = baseline.select(*[e.alias(f"_c{i}") for i, e in enumerate(exprs)])
    return wide, [f"_c{i}" for i in range(len(labels))], labels


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of prepared columns, booleans as 0/1."""
    wide, columns, labels = _correlation_columns(spark, data_dir)
    return explore.pairwise_correlation(wide, columns, labels=labels)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every prepared feature with churn, strongest positive first."""
    wide, columns, labels = _correlation_columns(spark, data_dir)
    pairs = [(c, LABEL) for c in labels if c != LABEL]
    corr = explore.pairwise_correlation(wide, columns, pairs, labels=labels)
    # Identical columns have equal correlations up to rounding noise; ordering on 12
    # decimals lets such ties fall to the feature name.
    order = Window.orderBy(F.round("corr", 12).desc_nulls_last(), F.col("feature").asc())
    # One row per feature: a short, fixed list, so the global window is small.
    return (corr.select(F.col("x").alias("feature"), "corr")
            .select(F.row_number().over(order).cast("int").alias("rank"), "feature", "corr"))
