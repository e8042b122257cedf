"""Drift of every production batch of customer rows against the labeled baseline.

The baseline is ``churn_records`` prepared (every row, repeats included); the
batches are ``batch_rows`` prepared with the baseline's indicator vocabulary
and grouped by ``batch_id``. Numeric features are SeniorCitizen, tenure,
MonthlyCharges and TotalCharges; categorical features are the boolean
indicators ``{column}_{level}`` with categories true and false.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import drift
from driftwatch.operators.failure import (
    INTERCEPT, align_features, failure_probability, metric_map, metric_rows, weight_list)
from driftwatch.operators.prepare import Vocabulary, customer_counts, prepare_customers, split_counts
from driftwatch.operators.stats import feature_stats as _feature_stats
from driftwatch.session import files_version, fresh_path, path_exists, run_path
from driftwatch.sources.tables import NUMERIC_FEATURES, read_table, table_path

BATCH = ["batch_id"]


@dataclass
class ChurnInputs:
    """The indicator vocabulary, the baseline's profile and the batches' numbers in long form."""

    vocabulary: Vocabulary
    profile: drift.BaselineProfile
    batch_numeric: DataFrame


def folder_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where this run keeps what belongs to ``data_dir`` whatever rows arrive there: models and streams."""
    key = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return run_path(spark, "stages", key, *parts)


def stage_path(spark: SparkSession, data_dir: str, name: str, *tables: str) -> str:
    """Where this run keeps the intermediate table ``name`` derived from the present files of ``tables``.

    Once files arrive or change, the path is another one and the table is computed anew.
    """
    version = files_version(spark, *[table_path(data_dir, table) for table in tables])
    return folder_path(spark, data_dir, f"{name}-{version}")


def baseline_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """The indicator vocabulary of ``churn_records``, fitted once per run and stored."""
    path = stage_path(spark, data_dir, "vocabulary", "churn_records")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        Vocabulary.fit(read_table(spark, data_dir, "churn_records")).save(spark, path)
    return Vocabulary.load(spark, path)


def prepared_baseline(spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None, listed: bool = False):
    """The vocabulary and the prepared baseline; if ``listed``, with an array of indicators in place of their map."""
    raw = read_table(spark, data_dir, "churn_records")
    vocab = vocabulary or baseline_vocabulary(spark, data_dir)
    return vocab, prepare_customers(raw, vocab, indicators=vocab.indicator_list() if listed else None)


def prepared_batches(spark: SparkSession, data_dir: str, vocabulary: Vocabulary, listed: bool = False) -> DataFrame:
    """Prepared batch rows, each ``row_id`` once; if ``listed``, with an array of indicators in place of their map."""
    raw = read_table(spark, data_dir, "batch_rows").dropDuplicates(["row_id"])
    return prepare_customers(raw, vocabulary, keep_columns=["row_id", "batch_id", "arrived_at"],
                             unknown_label_null=True, indicators=vocabulary.indicator_list() if listed else None)


def _numbers(spark: SparkSession, data_dir: str, table: str, group_cols: list[str]) -> DataFrame:
    rows = prepare_customers(read_table(spark, data_dir, table), Vocabulary((), ()), keep_columns=group_cols)
    return drift.numeric_long(rows, group_cols, NUMERIC_FEATURES)


def value_counts(spark: SparkSession, data_dir: str, table: str, group_cols: list[str], numeric: bool = True,
                 categorical: bool = True) -> tuple[drift.ValueCounts, drift.CategoryCounts]:
    """Counts of a customer table's numbers and of its true/false indicators.

    One pass over the table counts all columns asked for. The counts are written once per run;
    every metric is computed from them.
    """
    path = stage_path(spark, data_dir, f"{table}_counts", table)
    if not (numeric and categorical or path_exists(spark, f"{path}/_SUCCESS")):
        path += "_numeric" if numeric else "_categorical"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        counts = customer_counts(read_table(spark, data_dir, table), group_cols, numeric, categorical)
        counts.write.mode("overwrite").parquet(path)
    levels = baseline_vocabulary(spark, data_dir).to_frame(spark)
    return split_counts(spark.read.parquet(path), levels, group_cols)


def churn_inputs(spark: SparkSession, data_dir: str) -> ChurnInputs:
    """The baseline profile, computed once per run and stored, and the batches' numbers."""
    path = stage_path(spark, data_dir, "profile", "churn_records")
    numbers, indicators = value_counts(spark, data_dir, "churn_records", [])
    if path_exists(spark, f"{path}/_COMPLETE"):
        profile = drift.BaselineProfile.load(spark, path, numbers.counts)
    else:
        profile = drift.profile_baseline(numbers, indicators, path=path)
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{path}/_COMPLETE")
    return ChurnInputs(baseline_vocabulary(spark, data_dir), profile, _numbers(spark, data_dir, "batch_rows", BATCH))


# --------------------------------------------------------------------------- profile


def baseline_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven interpolated quantile edges and the non-null count of each numeric feature.

    The whole baseline profile (edges, bins, value and category counts) is stored in
    the run folder (see :func:`churn_inputs`) so later jobs reuse it instead of
    rescanning the baseline.
    """
    return churn_inputs(spark, data_dir).profile.edges.select("feature", "edges", "n")


def baseline_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of baseline rows in each of the ten quantile bins of every numeric feature."""
    inputs = churn_inputs(spark, data_dir)
    return drift.shares_view(inputs.profile.bins, []).select("feature", "bin", "n", "share")


def batch_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each batch's rows in each baseline bin, and the share out of range."""
    inputs = churn_inputs(spark, data_dir)
    bins = drift.bin_table(inputs.batch_numeric, inputs.profile.edges, BATCH)
    return drift.shares_view(bins, BATCH)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and batch shares of every indicator category over their union."""
    inputs = churn_inputs(spark, data_dir)
    _, indicators = value_counts(spark, data_dir, "batch_rows", BATCH, numeric=False)
    return drift.category_table(indicators, inputs.profile, BATCH).select(
        "batch_id", "feature", "category", "p", "q")


def psi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every numeric feature for every batch over the baseline's quantile bins."""
    inputs = churn_inputs(spark, data_dir)
    bins = drift.bin_table(inputs.batch_numeric, inputs.profile.edges, BATCH)
    return drift.numeric_divergence(bins, inputs.profile, BATCH).select("batch_id", "feature", "psi")


def js_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of every numeric feature for every batch."""
    inputs = churn_inputs(spark, data_dir)
    bins = drift.bin_table(inputs.batch_numeric, inputs.profile.edges, BATCH)
    return drift.numeric_divergence(bins, inputs.profile, BATCH).select("batch_id", "feature", "js")


def psi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every indicator feature for every batch over the union of categories."""
    inputs = churn_inputs(spark, data_dir)
    _, indicators = value_counts(spark, data_dir, "batch_rows", BATCH, numeric=False)
    return drift.categorical_divergence(indicators, inputs.profile, BATCH).select("batch_id", "feature", "psi")


def js_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of every indicator feature for every batch."""
    inputs = churn_inputs(spark, data_dir)
    _, indicators = value_counts(spark, data_dir, "batch_rows", BATCH, numeric=False)
    return drift.categorical_divergence(indicators, inputs.profile, BATCH).select("batch_id", "feature", "js")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest ECDF gap between the baseline and each batch, per numeric feature."""
    inputs = churn_inputs(spark, data_dir)
    numbers, _ = value_counts(spark, data_dir, "batch_rows", BATCH, categorical=False)
    return drift.ks_statistic(numbers, inputs.profile, BATCH)


def ks_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asymptotic two-sample KS p-value per batch and feature; 1 for indicator features."""
    inputs = churn_inputs(spark, data_dir)
    numbers, indicators = value_counts(spark, data_dir, "batch_rows", BATCH)
    numeric = drift.ks_pvalues(drift.ks_statistic(numbers, inputs.profile, BATCH))
    categorical = (indicators.totals
                   .select("batch_id", "feature", F.lit(1.0).alias("ks_p")))
    return numeric.select("batch_id", "feature", "ks_p").unionByName(categorical)


def stored_report(spark: SparkSession, data_dir: str, inputs: ChurnInputs | None = None) -> DataFrame:
    """The drift report, written once per run keyed by batch and read back by later jobs."""
    path = stage_path(spark, data_dir, "drift_report", "churn_records", "batch_rows")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        inputs = inputs or churn_inputs(spark, data_dir)
        report = drift.drift_report(inputs.profile, BATCH, *value_counts(spark, data_dir, "batch_rows", BATCH))
        report.repartition("batch_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and feature: PSI, KS p-value, JS, out-of-range and null shares.

    The report is written to the run folder, clustered by batch, and the written
    table is returned.
    """
    return stored_report(spark, data_dir)


def drift_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max PSI, mean JS, mean KS p-value and the weighted risk score per batch."""
    summary = drift.risk_summary(stored_report(spark, data_dir), BATCH)
    path = fresh_path(spark, "churn", "drift_summary")
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, min, max and quartiles of every numeric feature per batch."""
    numbers, _ = value_counts(spark, data_dir, "batch_rows", BATCH, categorical=False)
    return _feature_stats(numbers, BATCH)


def batch_metrics(spark: SparkSession, data_dir: str, inputs: ChurnInputs) -> tuple[DataFrame, DataFrame]:
    """Long metric vector of every batch and its drift summary."""
    rep = stored_report(spark, data_dir, inputs)
    summary = drift.risk_summary(rep, BATCH)
    stats = _feature_stats(value_counts(spark, data_dir, "batch_rows", BATCH)[0], BATCH)
    return metric_rows(rep, summary, stats), summary


def batch_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch with every drift metric, summary and statistic in a map."""
    metrics, _ = batch_metrics(spark, data_dir, churn_inputs(spark, data_dir))
    return metric_map(metrics)


def align_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's metrics aligned to the deployed failure model's feature list."""
    inputs = churn_inputs(spark, data_dir)
    weights = read_table(spark, data_dir, "failure_weights")
    _, pairs = weight_list(weights)
    metrics, summary = batch_metrics(spark, data_dir, inputs)
    return align_features(metrics, summary, [name for name, _ in pairs])


def predict_batch_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of every batch from the deployed coefficients; needs no labels."""
    inputs = churn_inputs(spark, data_dir)
    weights = read_table(spark, data_dir, "failure_weights")
    return failure_predictions(spark, data_dir, inputs, weights)


def failure_predictions(spark: SparkSession, data_dir: str, inputs: ChurnInputs, weights: DataFrame) -> DataFrame:
    """``(batch_id, drift_risk_score, failure_probability)`` from the deployed coefficients."""
    _, pairs = weight_list(weights)
    metrics, summary = batch_metrics(spark, data_dir, inputs)
    aligned = align_features(metrics, summary, [name for name, _ in pairs])
    prob = failure_probability(aligned, weights)
    return (summary.select("batch_id", "drift_risk_score")
            .join(prob.select("batch_id", "failure_probability"), "batch_id", "left"))


__all__ = [
    "INTERCEPT", "baseline_quantile_edges", "baseline_bin_shares", "batch_bin_shares",
    "category_shares", "psi_numeric", "psi_categorical", "ks_statistic", "ks_pvalue",
    "js_numeric", "js_categorical", "drift_report", "drift_risk_score",
    "feature_stats", "batch_feature_vector", "align_failure_features", "predict_batch_failure",
]


# --------------------------------------------------------------------------- approximate profile


def approximate_profile(spark: SparkSession, data_dir: str, eps: float) -> drift.BaselineProfile:
    """Edges and bins of the baseline's numbers from a sketch with rank error ``eps``."""
    return drift.profile_baseline(_numbers(spark, data_dir, "churn_records", []), None, approximate_eps=eps)


def approximate_quantile_edges(spark: SparkSession, data_dir: str, eps: float = 0.001) -> DataFrame:
    """Eleven approximate quantile edges per numeric feature, within rank error ``eps``.

    Memory per feature is bounded by the quantile sketch, so the profile scales to
    baselines far too large for exact order statistics; min and max stay exact.
    """
    return approximate_profile(spark, data_dir, eps).edges.select("feature", "edges", "n")


def approximate_drift_report(spark: SparkSession, data_dir: str, eps: float = 0.001) -> DataFrame:
    """PSI and JS per batch and numeric feature over approximate baseline quantile edges."""
    profile = approximate_profile(spark, data_dir, eps)
    bins = drift.bin_table(_numbers(spark, data_dir, "batch_rows", BATCH), profile.edges, BATCH)
    return (drift.numeric_divergence(bins, profile, BATCH)
            .join(F.broadcast(profile.edges.select("feature", "edges")), "feature")
            .select("batch_id", "feature", "edges", "psi", "js"))
