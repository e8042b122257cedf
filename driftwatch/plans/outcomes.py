"""What became of scored customers: late labels, expected accuracy, weak segments and retention offers."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions.cleaning import encode_known_label
from driftwatch.operators import evaluate as ev
from driftwatch.operators.ranking import totals_in_windows
from driftwatch.plans import churn_drift
from driftwatch.plans.churn_explore import tenure_cohort
from driftwatch.sources.tables import CATEGORICAL_COLUMNS, read_table

_DAY = 86_400_000_000
# Before any moment that a timestamp can hold.
_EVER = -(1 << 63)


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row once, labeled or not, with its latest score and ``at``, its arrival in microseconds."""
    rows = (read_table(spark, data_dir, "batch_rows")
            .select("row_id", "batch_id", "customerID", F.unix_micros("arrived_at").alias("at"),
                    encode_known_label(F.col("Churn")).alias("label"))
            .dropDuplicates(["row_id"]))
    return rows.join(ev.latest_scores(read_table(spark, data_dir, "model_scores")).drop("scored_at"), "row_id")


def match_delayed_labels(spark: SparkSession, data_dir: str, max_days: float = 30) -> DataFrame:
    """Every scored row with its churn label, taken from the customer's later rows where its own is unknown.

    Later rows are the labeled ones, scored or not, that arrive after the row and at most ``max_days`` later. The
    customer churned if any of them says so. ``source`` is ``own``, ``later`` or ``unknown``.
    """
    scored = _scored_rows(spark, data_dir)
    known = (read_table(spark, data_dir, "batch_rows").where("Churn is not null and customerID is not null")
             .select("customerID", F.unix_micros("arrived_at").alias("at"), F.lit(1).alias("n"),
                     encode_known_label(F.col("Churn")).alias("churned")))
    open_rows = scored.where("label is null and customerID is not null").select("customerID", "at").distinct()
    windows = open_rows.select("customerID", F.col("at").alias("id"), F.col("at").alias("start"),
                               (F.col("at") + F.lit(int(max_days * _DAY))).alias("end"))
    # Resent rows add to the counts, but only whether these are zero matters.
    later = (totals_in_windows(known, windows, ["n", "churned"], by=("customerID",)).where("n > 0")
             .select("customerID", F.col("id").alias("at"), (F.col("churned") > 0).cast("int").alias("later")))
    own = F.col("label").isNotNull()
    return scored.join(later, ["customerID", "at"], "left").select(
        "row_id", "batch_id", "predicted", F.coalesce("label", "later").alias("churn"),
        F.when(own, "own").when(F.col("later").isNotNull(), "later").otherwise("unknown").alias("source"))


def estimate_batch_accuracy(spark: SparkSession, data_dir: str, label_delay_days: float = 30) -> DataFrame:
    """The accuracy to expect of each batch's predictions when it is created, beside the accuracy that it turned out to have.

    Scores fall into ten equal bins. How often customers in a bin churned is taken from the rows of all batches whose
    labels were known by then, which is ``label_delay_days`` after a row's arrival. A bin without such rows
    takes the scores themselves as chances.
    """
    # Comparing with the edges themselves puts a score on an edge into the bin that begins there.
    score_bin = reduce(lambda a, b: a + b, [(F.col("churn_score") >= k / 10).cast("int") for k in range(1, 10)])
    scored = _scored_rows(spark, data_dir).withColumn("bin", score_bin)
    created = read_table(spark, data_dir, "batch_meta").select("batch_id", F.unix_micros("created_at").alias("created"))
    flagged = F.col("predicted") == 1
    bins = scored.groupBy("batch_id", "bin").agg(
        F.count("*").alias("n"), F.count_if(flagged).alias("n_flagged"),
        F.sum(F.when(flagged, F.col("churn_score")).otherwise(1 - F.col("churn_score"))).alias("by_score"),
        F.count("label").alias("n_labeled"), F.count_if(F.col("label") == F.col("predicted")).alias("hits")
    ).join(created, "batch_id")
    known = scored.where("label is not null").select(
        "bin", (F.col("at") + F.lit(int(label_delay_days * _DAY))).alias("at"), F.lit(1).alias("n"), F.col("label").alias("churned"))
    windows = bins.select("bin", F.col("batch_id").alias("id"), F.lit(_EVER).alias("start"), F.col("created").alias("end"))
    shares = totals_in_windows(known, windows, ["n", "churned"], by=("bin",)).select(
        "bin", F.col("id").alias("batch_id"), F.try_divide("churned", "n").alias("share"))
    by_share = F.col("share") * F.col("n_flagged") + (1 - F.col("share")) * (F.col("n") - F.col("n_flagged"))
    return (bins.join(shares, ["batch_id", "bin"]).groupBy("batch_id")
            .agg(F.sum("n").alias("n"), F.sum(F.coalesce(by_share, "by_score")).alias("right"),
                 F.sum("n_labeled").alias("n_labeled"), F.sum("hits").alias("hits"))
            .select("batch_id", "n", (F.col("right") / F.col("n")).alias("estimated_accuracy"),
                    F.try_divide("hits", "n_labeled").alias("actual_accuracy")))


def find_weak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of the deployed churn model in every segment: one attribute's value, or two attributes' values.

    ``lift`` is the segment's error rate over that of all rows. A null is a value like any other. Tasks add up
    their own rows first, so the shuffle carries one row per segment and task.
    """
    attributes = sorted([*CATEGORICAL_COLUMNS, "tenure_cohort"])
    rows = (ev.labeled_scored_rows(read_table(spark, data_dir, "batch_rows"), read_table(spark, data_dir, "model_scores"),
                                   keep=(*CATEGORICAL_COLUMNS, "tenure"))
            .withColumn("tenure_cohort", tenure_cohort(F.col("tenure"))))
    nothing = F.lit(None).cast("string")
    segments = [(a, None) for a in attributes] + list(combinations(attributes, 2))
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.col(a).alias("value_a"), (F.lit(b) if b else nothing).alias("column_b"),
                 (F.col(b) if b else nothing).alias("value_b")) for a, b in segments]))
    counts = (rows.select((F.col("predicted") != F.col("label")).alias("wrong"), cells.alias("s"))
              .groupBy("s.column_a", "s.value_a", "s.column_b", "s.value_b")
              .agg(F.count("*").alias("n"), F.count_if("wrong").alias("n_errors")))
    # The segments of one attribute, or of one pair, hold all rows together.
    everything = Window.partitionBy("column_a", "column_b")
    overall = F.sum("n_errors").over(everything) / F.sum("n").over(everything)
    rate = F.col("n_errors") / F.col("n")
    return counts.select("column_a", "value_a", "column_b", "value_b", "n", "n_errors", rate.alias("error_rate"),
                         F.try_divide(rate, overall).alias("lift"))


def retention_targets(spark: SparkSession, data_dir: str, max_failure_probability: float = 0.5) -> DataFrame:
    """The customers whose latest scored row is predicted to churn, and whether the model is reliable on its batch."""
    latest = (_scored_rows(spark, data_dir).where("customerID is not null").groupBy("customerID")
              .agg(F.max(F.struct("at", "row_id", "batch_id", "predicted", "churn_score")).alias("r"))
              .where("r.predicted = 1").select("customerID", "r.row_id", "r.batch_id", "r.churn_score"))
    failures = churn_drift.predict_batch_failure(spark, data_dir).select("batch_id", "failure_probability")
    reliable = F.coalesce(F.col("failure_probability") < max_failure_probability, F.lit(False))
    return latest.join(failures, "batch_id", "left").select(
        "customerID", "row_id", "batch_id", "churn_score", "failure_probability", reliable.alias("reliable"))
