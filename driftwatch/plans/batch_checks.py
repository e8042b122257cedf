"""Checks of arriving batch rows before they are scored: faulty cells and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.cleaning import decimal_outcome
from driftwatch.operators import drift
from driftwatch.operators.prepare import Vocabulary
from driftwatch.plans.churn_drift import BATCH, baseline_vocabulary
from driftwatch.session import fresh_path
from driftwatch.sources.tables import read_table


def cell_faults(vocabulary: Vocabulary) -> Column:
    """``array<struct<column_name, value, reason>>`` of a raw row's cells that preparation would silently lose.

    ``unseen_level``: a text that the baseline never holds in this column, so that all its indicators would
    be false. ``not_a_number``: a total charge that would become 0. Nulls and blank charges are no faults.
    """
    def fault(column: str, wrong: Column, reason: str) -> Column:
        return F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(reason).alias("reason")))

    cells = [fault(column, F.col(column).isNotNull() & ~F.coalesce(F.col(column).isin(list(levels)), F.lit(False)), "unseen_level")
             for column, levels in zip(vocabulary.columns, vocabulary.levels)]
    cells.append(fault("TotalCharges", decimal_outcome(F.col("TotalCharges")) == "junk", "not_a_number"))
    return F.array_compact(F.array(*cells))


def validate_batch_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per faulty cell of the arriving rows; the rows are dealt to a quarantine and an accepted table.

    One pass writes both: ``output`` is partitioned by ``quarantined``, so ``quarantined=true`` is the quarantine and
    ``quarantined=false`` holds the accepted rows. Together they hold each row_id once, with its raw
    columns and its ``faults``.
    """
    output = output or fresh_path(spark, "churn", "validated")
    rows = (read_table(spark, data_dir, "batch_rows").dropDuplicates(["row_id"])
            .withColumn("faults", cell_faults(baseline_vocabulary(spark, data_dir)))
            .withColumn("quarantined", F.size("faults") > 0))
    rows.write.mode("overwrite").partitionBy("quarantined").parquet(output)
    return (spark.read.schema(rows.schema).parquet(output).where("quarantined")
            .select("row_id", "batch_id", F.explode("faults").alias("f")).select("row_id", "batch_id", "f.*"))


def batch_arrival_lateness(spark: SparkSession, data_dir: str, grace: float = 0.0) -> DataFrame:
    """Per batch, the share of rows that arrive over ``grace`` seconds after it was created, and their delays.

    Mean, interpolated percentiles and maximum cover the late rows, in seconds. A batch without metadata has
    its number of rows alone.
    """
    rows = read_table(spark, data_dir, "batch_rows").select("row_id", "batch_id", "arrived_at").dropDuplicates(["row_id"])
    created = read_table(spark, data_dir, "batch_meta").select("batch_id", "created_at")
    # Differences of the stored microseconds don't depend on the session's time zone.
    delay = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1e6)
    delays = rows.join(created, "batch_id", "left").select("batch_id", delay.alias("x"))
    counts = delays.groupBy("batch_id", F.lit("delay").alias("feature"), "x").agg(F.count("*").alias("cnt"))
    late = F.col("x") > grace
    totals = counts.groupBy("batch_id").agg(
        F.sum("cnt").alias("n_rows"), F.count("x").alias("_known"),
        F.sum(F.when(late, F.col("cnt")).otherwise(0)).alias("n_late"),
        F.sum(F.when(late, F.col("x") * F.col("cnt"))).alias("_sum"), F.max(F.when(late, F.col("x"))).alias("max_delay"))
    picked = drift.interpolated_quantiles(drift.cumulative_counts(counts.where(late), BATCH), BATCH,
                                          [(1, 2), (9, 10), (99, 100)])
    known = F.col("_known") > 0
    return totals.join(picked, "batch_id", "left").select(
        "batch_id", "n_rows", F.when(known, F.col("n_late")).alias("n_late"),
        F.when(known, F.col("n_late") / F.col("n_rows")).alias("late_share"),
        F.try_divide("_sum", "n_late").alias("mean_delay"), F.col("q0").alias("p50_delay"), F.col("q1").alias("p90_delay"),
        F.col("q2").alias("p99_delay"), "max_delay")
