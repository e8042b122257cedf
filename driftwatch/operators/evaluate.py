"""Classification metrics, ROC AUC and failure labels, grouped by any keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.cleaning import encode_known_label
from driftwatch.functions.statistics import safe_divide
from driftwatch.operators.ranking import running_sum


def latest_scores(scores: DataFrame, key: str = "row_id", time_col: str = "scored_at") -> DataFrame:
    """One score per ``key``: the one with the latest ``time_col`` (ties by model version).

    ``max`` over a struct is a partial aggregate, so a row scored many times never
    needs its scores gathered in one place.
    """
    latest = F.max(F.struct(time_col, "model_version", "predicted", "churn_score"))
    return (scores.groupBy(key).agg(latest.alias("_s"))
            .select(key, "_s.model_version", "_s.predicted", "_s.churn_score", F.col(f"_s.{time_col}")))


def labeled_scored_rows(batch_rows: DataFrame, scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(row_id, batch_id, label, predicted, churn_score)`` and ``keep`` for distinct labeled, scored rows.

    Resent rows share a row_id and carry identical values, so keeping one per row_id
    is exact. Rows without a score are left out.
    """
    rows = (batch_rows.where(F.col("Churn").isNotNull())
            .select("row_id", "batch_id", *keep, encode_known_label(F.col("Churn")).alias("label"))
            .dropDuplicates(["row_id"]))
    return rows.join(latest_scores(scores), "row_id").select(
        "row_id", "batch_id", *keep, "label", "predicted", "churn_score")


def classification_metrics(df: DataFrame, group_cols: list[str], label: str = "label",
                           predicted: str = "predicted") -> DataFrame:
    """``(group..., n, accuracy, precision, recall, f1)``; a zero denominator gives 0."""
    y, p = F.col(label), F.col(predicted)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("_hit"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"))
    precision = safe_divide(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = safe_divide(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = agg.select(*group_cols, "n",
                     safe_divide(F.col("_hit"), F.col("n")).alias("accuracy"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = safe_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                     F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def roc_auc(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "churn_score",
            one_class: float | None = None) -> DataFrame:
    """``(group..., auc)``: P(random positive scores above random negative), ties half.

    Rows are pre-aggregated per distinct score, then a skew-safe running count of
    negatives gives, for every score, the negatives strictly below it. With only one
    class present the AUC is ``one_class`` (null by default).
    """
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    cum = running_sum(per_score, group_cols, [score], weight_col="_neg", cum_col="_cum_neg",
                      total_col=None)
    below = F.col("_cum_neg") - F.col("_neg")
    agg = cum.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") * (below + F.col("_neg") / F.lit(2.0))).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    both = (F.col("_p") > 0) & (F.col("_n") > 0)
    fallback = F.lit(one_class).cast("double")
    auc = F.when(both, F.try_divide(F.col("_num"), F.col("_p").cast("double") * F.col("_n")))
    return agg.select(*group_cols, F.when(both, auc).otherwise(fallback).alias("auc"))


def performance_drop(metrics: DataFrame, group_cols: list[str], baseline_accuracy: float = 0.7956) -> DataFrame:
    """``(group..., actual_accuracy, performance_drop)`` with the drop never negative."""
    return metrics.select(*group_cols, F.col("accuracy").alias("actual_accuracy"),
                          F.greatest(F.lit(0.0), F.lit(baseline_accuracy) - F.col("accuracy"))
                          .alias("performance_drop"))


def failure_label(risk: str = "drift_risk_score", drop: str = "performance_drop",
                  risk_threshold: float = 0.1, drop_threshold: float = 0.02):
    """1 when both the risk and the drop reach their thresholds, else 0 (nulls give 0)."""
    hit = (F.col(risk) >= F.lit(risk_threshold)) & (F.col(drop) >= F.lit(drop_threshold))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")
