"""What drift alerts and failure predictions are made of, and how they turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.statistics import safe_divide
from driftwatch.operators import evaluate as ev
from driftwatch.operators.failure import INTERCEPT
from driftwatch.operators.ranking import running_sum, totals_in_windows
from driftwatch.plans import churn_drift
from driftwatch.plans.churn_evaluation import BASELINE_ACCURACY, DROP_THRESHOLD, RISK_THRESHOLD, performance_drop
from driftwatch.session import fresh_path
from driftwatch.sources.sinks import write_and_read
from driftwatch.sources.tables import read_table


def drift_alerts(spark: SparkSession, data_dir: str, psi: float = 0.2, ks_p: float = 0.05, js: float = 0.1) -> DataFrame:
    """Every drift metric of a batch's feature that crosses its threshold: PSI and JS above, the KS p-value below."""
    limits = [("psi", psi, F.col("psi") > psi), ("ks_p", ks_p, F.col("ks_p") < ks_p), ("js", js, F.col("js") > js)]
    alerts = F.array_compact(F.array(*[
        F.when(crossed, F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("value"), F.lit(float(limit)).alias("threshold")))
        for metric, limit, crossed in limits]))
    return (churn_drift.stored_report(spark, data_dir).select("batch_id", "feature", F.explode(alerts).alias("a"))
            .select("batch_id", "feature", "a.*"))


def incidents(alerts: DataFrame, batches: DataFrame) -> DataFrame:
    """Runs of successive batches in which a feature has an alert, as one row each.

    ``alerts`` has a row (batch_id, feature, psi) for each alert, ``batches`` (batch_id, created_at) for each batch.
    Within a run, a batch's place among all batches and among the feature's alerts grow alike,
    so their difference names the run.
    """
    order = running_sum(batches.select("batch_id", "created_at"), [], ["created_at", "batch_id"], cum_col="place", total_col="last")
    placed = alerts.select("batch_id", "feature", "psi").join(order, "batch_id")
    runs = running_sum(placed, ["feature"], ["place"], cum_col="nth", total_col=None)
    batch = F.struct("place", "batch_id", "created_at")
    return (runs.groupBy("feature", (F.col("place") - F.col("nth")).alias("run"))
            .agg(F.min(batch).alias("first"), F.max(batch).alias("final"), F.count("*").alias("n_batches"),
                 F.max("psi").alias("max_psi"), F.max("last").alias("last"))
            .select("feature", F.col("first.batch_id").alias("first_batch_id"), F.col("final.batch_id").alias("last_batch_id"),
                    F.col("first.created_at").alias("started_at"), F.col("final.created_at").alias("ended_at"),
                    "n_batches", "max_psi", (F.col("final.place") == F.col("last")).alias("ongoing")))


def drift_incidents(spark: SparkSession, data_dir: str, psi: float = 0.2) -> DataFrame:
    """Each feature's unbroken runs of batches with a PSI above ``psi``; ``ongoing`` if the latest batch belongs to it."""
    batches = read_table(spark, data_dir, "batch_meta").join(
        read_table(spark, data_dir, "batch_rows").select("batch_id").distinct(), "batch_id", "left_semi")
    return incidents(churn_drift.stored_report(spark, data_dir).where(F.col("psi") > psi), batches)


def alert_policy_comparison(spark: SparkSession, data_dir: str, psi: float = 0.2, risk: float = RISK_THRESHOLD,
                            probability: float = 0.5, drop_threshold: float = DROP_THRESHOLD) -> DataFrame:
    """How well three ways of alerting find the batches on which the churn model lost accuracy.

    ``feature_psi`` flags a batch for any single feature's PSI, ``drift_risk`` for its overall drift and
    ``failure_model`` for its predicted failure. Only batches with labeled scores can be judged.
    """
    highest = churn_drift.stored_report(spark, data_dir).groupBy("batch_id").agg(F.max("psi").alias("psi"))
    batches = (performance_drop(spark, data_dir).join(highest, "batch_id", "left")
               .join(churn_drift.predict_batch_failure(spark, data_dir), "batch_id", "left"))
    policies = {"feature_psi": F.col("psi") > psi, "drift_risk": F.col("drift_risk_score") >= risk,
                "failure_model": F.col("failure_probability") >= probability}
    degraded = F.col("performance_drop") >= drop_threshold
    counts = batches.agg(F.count("*").alias("n"), F.count_if(degraded).alias("n_degraded"), *[
        F.struct(F.count_if(flag).alias("flagged"), F.count_if(flag & degraded).alias("found")).alias(name)
        for name, flag in policies.items()])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("policy"), F.col(name).alias("c")) for name in policies])).alias("p")
    flagged, found = F.col("p.c.flagged"), F.col("p.c.found")
    return counts.select("n", "n_degraded", each).select(
        "p.policy", "n", flagged.alias("n_flagged"), (flagged - found).alias("n_false_alarms"),
        (F.col("n_degraded") - found).alias("n_missed"), safe_divide(found, flagged).alias("precision"),
        safe_divide(found, F.col("n_degraded")).alias("recall"))


def explain_failure_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each metric moves a batch's log-odds of failure against a batch with average metrics.

    A batch's contributions add up to its log-odds less those of the average batch.
    """
    aligned = write_and_read(spark, churn_drift.align_failure_features(spark, data_dir).drop("present"),
                             fresh_path(spark, "failure", "aligned"))
    # One row for each feature of the model.
    weights = read_table(spark, data_dir, "failure_weights").where(F.col("feature") != INTERCEPT).select("feature", "coefficient")
    model = aligned.groupBy("feature").agg(F.avg("value").alias("average_value")).join(weights, "feature")
    return aligned.join(F.broadcast(model), "feature").select(
        "batch_id", "feature", "value", "average_value",
        (F.col("coefficient") * (F.col("value") - F.col("average_value"))).alias("contribution"))


def seven_day_failure_outlook(spark: SparkSession, data_dir: str, lookahead_days: float = 7,
                              baseline_accuracy: float = BASELINE_ACCURACY, drop_threshold: float = DROP_THRESHOLD) -> DataFrame:
    """Each batch's failure probability beside the churn model's accuracy in the days after the batch was created.

    A window holds the labeled, scored rows of all batches that arrive after the batch's creation and up to
    ``lookahead_days`` later. ``degraded`` tells whether accuracy fell by ``drop_threshold`` or more; it is null
    without rows.
    """
    rows = read_table(spark, data_dir, "batch_rows")
    scored = ev.labeled_scored_rows(rows, read_table(spark, data_dir, "model_scores"), keep=("arrived_at",)).select(
        F.unix_micros("arrived_at").alias("at"), F.lit(1).alias("n"), (F.col("label") == F.col("predicted")).cast("int").alias("hits"))
    begin = F.unix_micros("created_at")
    windows = (read_table(spark, data_dir, "batch_meta").join(rows.select("batch_id").distinct(), "batch_id", "left_semi")
               .select(F.col("batch_id").alias("id"), begin.alias("start"),
                       (begin + F.lit(int(lookahead_days * 86_400_000_000))).alias("end")))
    failures = churn_drift.predict_batch_failure(spark, data_dir).select(F.col("batch_id").alias("id"), "failure_probability")
    accuracy = F.try_divide("hits", "n")
    drop = F.when(F.col("accuracy").isNotNull(), F.greatest(F.lit(0.0), F.lit(baseline_accuracy) - F.col("accuracy")))
    return (totals_in_windows(scored, windows, ["n", "hits"]).withColumn("accuracy", accuracy).withColumn("performance_drop", drop)
            .join(failures, "id", "left")
            .select(F.col("id").alias("batch_id"), "failure_probability", "n", "accuracy", "performance_drop",
                    (F.col("performance_drop") >= drop_threshold).alias("degraded")))
