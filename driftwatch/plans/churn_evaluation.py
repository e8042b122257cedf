"""How well the deployed churn model does per batch, and which batches failed.

A batch fails when its drift risk and its accuracy loss against the baseline
accuracy both reach their thresholds. Scores come from ``model_scores`` (the
latest score of each row), labels from ``batch_rows`` where already known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions.statistics import safe_divide
from driftwatch.operators import drift
from driftwatch.operators import evaluate as ev
from driftwatch.plans import churn_drift
from driftwatch.session import fresh_path
from driftwatch.sources.tables import read_table

BASELINE_ACCURACY = 0.7956
RISK_THRESHOLD = 0.1
DROP_THRESHOLD = 0.02
BATCH = ["batch_id"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.labeled_scored_rows(read_table(spark, data_dir, "batch_rows"),
                                  read_table(spark, data_dir, "model_scores"))


def classification_metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the deployed model's predictions per batch."""
    return ev.classification_metrics(_scored(spark, data_dir), BATCH)


def roc_auc_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the deployed churn scores per batch; null with a single class."""
    return ev.roc_auc(_scored(spark, data_dir), BATCH)


def performance_drop(spark: SparkSession, data_dir: str, baseline_accuracy: float = BASELINE_ACCURACY) -> DataFrame:
    """Accuracy loss of each batch against the baseline accuracy, never negative."""
    metrics = ev.classification_metrics(_scored(spark, data_dir), BATCH)
    return ev.performance_drop(metrics, BATCH, baseline_accuracy)


def failure_labels(spark: SparkSession, data_dir: str, risk_threshold: float = RISK_THRESHOLD,
                   drop_threshold: float = DROP_THRESHOLD,
                   baseline_accuracy: float = BASELINE_ACCURACY) -> DataFrame:
    """Failure label of every batch from its drift risk and accuracy drop."""
    summary = drift.risk_summary(churn_drift.stored_report(spark, data_dir), BATCH)
    drop = performance_drop(spark, data_dir, baseline_accuracy)
    return (summary.select("batch_id", "drift_risk_score")
            .join(drop.select("batch_id", "performance_drop"), "batch_id", "left")
            .withColumn("failure_label", ev.failure_label(risk_threshold=risk_threshold,
                                                          drop_threshold=drop_threshold)))


def failure_table(spark: SparkSession, data_dir: str, baseline_accuracy: float = BASELINE_ACCURACY,
                  risk_threshold: float = RISK_THRESHOLD, drop_threshold: float = DROP_THRESHOLD,
                  inputs: churn_drift.ChurnInputs | None = None) -> DataFrame:
    """The failure training table (lazy): one row per recorded batch that has rows."""
    summary = drift.risk_summary(churn_drift.stored_report(spark, data_dir, inputs), BATCH)
    metrics = ev.classification_metrics(_scored(spark, data_dir), BATCH)
    drop = ev.performance_drop(metrics, BATCH, baseline_accuracy)
    meta = read_table(spark, data_dir, "batch_meta")
    with_rows = read_table(spark, data_dir, "batch_rows").select("batch_id").distinct()
    return (meta.join(with_rows, "batch_id", "left_semi")
            .select("batch_id", F.coalesce("drift_type", F.lit("none")).alias("drift_type"),
                    F.coalesce("drift_intensity", F.lit(0.0)).alias("drift_intensity"))
            .join(summary, "batch_id", "left")
            .join(drop, "batch_id", "left")
            .withColumn("failure_label", ev.failure_label(risk_threshold=risk_threshold,
                                                          drop_threshold=drop_threshold))
            .select("batch_id", "drift_type", "drift_intensity", "mean_psi", "max_psi", "mean_js",
                    "drift_risk_score", "actual_accuracy", "performance_drop", "failure_label"))


def build_failure_training_table(spark: SparkSession, data_dir: str,
                                 baseline_accuracy: float = BASELINE_ACCURACY) -> DataFrame:
    """Describe each recorded batch by drift and accuracy loss and label it; written keyed by batch."""
    path = fresh_path(spark, "churn", "failure_training_table")
    failure_table(spark, data_dir, baseline_accuracy).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drift_vs_performance_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches per quadrant of drift risk against accuracy drop, with their failure count."""
    table = failure_table(spark, data_dir)
    high_risk = F.coalesce(F.col("drift_risk_score") >= F.lit(RISK_THRESHOLD), F.lit(False))
    high_drop = F.coalesce(F.col("performance_drop") >= F.lit(DROP_THRESHOLD), F.lit(False))
    return (table.groupBy(high_risk.alias("high_risk"), high_drop.alias("high_drop"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("failure_label") == 1).alias("n_failure")))


def drift_type_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, quartiles, min and max of the accuracy drop per recorded drift type."""
    table = failure_table(spark, data_dir).where(F.col("performance_drop").isNotNull())
    long = table.select("drift_type", F.lit("performance_drop").alias("feature"),
                        F.col("performance_drop").alias("x"))
    moments = long.groupBy("drift_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.min("x").alias("min"),
        F.max("x").alias("max"))
    cum = drift.cumulative_counts(drift.value_counts(long, ["drift_type"]), ["drift_type"])
    qs = drift.interpolated_quantiles(cum, ["drift_type"], [(1, 4), (1, 2), (3, 4)])
    return moments.join(qs.select("drift_type", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                                  F.col("q2").alias("q3")), "drift_type").select(
        "drift_type", "n", "mean", "q1", "median", "q3", "min", "max")


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of failure and healthy batches."""
    counts = failure_table(spark, data_dir).groupBy("failure_label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


THRESHOLDS = [round(0.1 * k, 1) for k in range(1, 10)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of batches whose drift risk is strictly above each threshold 0.1 .. 0.9."""
    summary = drift.risk_summary(churn_drift.stored_report(spark, data_dir), BATCH)
    counts = summary.agg(F.count(F.lit(1)).alias("_all"), *[
        F.count_if(F.col("drift_risk_score") > F.lit(t)).alias(f"_t{i}") for i, t in enumerate(THRESHOLDS)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"_t{i}").alias("n_flagged"))
        for i, t in enumerate(THRESHOLDS)]))
    return (counts.select("_all", rows.alias("_r"))
            .select("_r.threshold", "_r.n_flagged",
                    safe_divide(F.col("_r.n_flagged"), F.col("_all"), None).alias("share")))


def failure_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and AUC of the deployed failure model against the labels."""
    inputs = churn_drift.churn_inputs(spark, data_dir)
    weights = read_table(spark, data_dir, "failure_weights")
    probs = churn_drift.failure_predictions(spark, data_dir, inputs, weights)
    labels = failure_labels(spark, data_dir)
    rows = (probs.select("batch_id", "failure_probability")
            .join(labels.select("batch_id", "failure_label"), "batch_id")
            .where(F.col("failure_probability").isNotNull() & F.col("failure_label").isNotNull())
            .select(F.col("failure_label").alias("label"),
                    F.when(F.col("failure_probability") >= 0.5, 1).otherwise(0).alias("predicted"),
                    F.col("failure_probability").alias("score"),
                    F.lit(1).alias("_all")))
    metrics = ev.classification_metrics(rows, ["_all"])
    auc = ev.roc_auc(rows, ["_all"], score="score", one_class=0.0)
    return metrics.join(auc, "_all").select("n", "accuracy", "precision", "recall", "auc")


def top_failure_coefficients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` failure-model features with the largest absolute coefficient (a top-k report)."""
    weights = read_table(spark, data_dir, "failure_weights").where(F.col("feature") != "(intercept)")
    top = weights.orderBy(F.abs("coefficient").desc(), F.col("feature").asc()).limit(k)
    order = Window.orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "coefficient")
