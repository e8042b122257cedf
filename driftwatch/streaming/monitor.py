"""Streaming monitors: drift summaries, daily PSI and churn scores as rows arrive.

Each job reads a folder of Parquet files as a stream and handles every
micro-batch with ``foreachBatch``:

1. the micro-batch is reduced to counts, which are stored under the group (batch, day) they
   belong to: ``counts/slot=<hash of the group>/epoch=<id>``;
2. the groups it touches are compared anew from the sums of their counts, against a
   baseline profile that was fixed before the stream began. Only the slots of these groups
   are read, so a micro-batch costs the same however much the stream has seen of other groups;
3. the new results go to ``<result>/epoch=<id>``.

Writes are keyed by the epoch id and overwrite only that epoch's folders, so a
micro-batch replayed after a failure rewrites exactly what it wrote before.
With the checkpoint, a stop and restart neither loses nor repeats rows, and the
result table is the latest epoch's row per key (an upsert, read on demand).
Which rows were scored before is the stream's own keyed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.cleaning import zoneless
from driftwatch.operators import drift
from driftwatch.operators.failure import align_features, failure_probability, metric_rows, weight_list
from driftwatch.operators.models import ChurnModel
from driftwatch.operators.prepare import Vocabulary, customer_counts, prepare_customers, split_counts
from driftwatch.operators.stats import feature_stats
from driftwatch.session import path_exists
from driftwatch.sources.sinks import write_and_read
from driftwatch.sources.tables import SCHEMAS

# Folders that the groups' counts are dealt to.
SLOTS = 1024


def _epoch_path(root: str, name: str, epoch: int) -> str:
    return f"{root}/{name}/epoch={epoch}"


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest epoch's row for each key of an epoch-partitioned result folder."""
    df = spark.read.parquet(path)
    value_cols = [c for c in df.columns if c not in (*keys, "epoch")]
    newest = F.max_by(F.struct(*value_cols), F.col("epoch"))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def _run(spark: SparkSession, source: str, schema_name: str, root: str, handle, max_files: int | None,
         available_now: bool = True, once_per: list[str] | None = None):
    """Hand every micro-batch to ``handle``; of rows that agree in ``once_per`` only the first ever seen."""
    reader = spark.readStream.schema(SCHEMAS[schema_name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    if once_per:
        stream = stream.dropDuplicates(once_per)
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stored_counts(spark: SparkSession, root: str, slots: list[int], schema: T.StructType) -> DataFrame:
    """The counts stored in these slots, and in no other."""
    if not slots:
        return spark.createDataFrame([], schema)
    # An interrupted write can leave a folder without data, which has no schema of its own.
    folder = f"{root}/counts"
    return spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/slot={slot}" for slot in slots])


def _add_counts(spark: SparkSession, root: str, epoch: int, counts: DataFrame, keys: list[str],
                amounts: list[str]) -> DataFrame:
    """Store a micro-batch's counts; return the sums over all epochs for the groups that it touched.

    The first of ``keys`` names the group. A repeated epoch replaces its own counts, so none
    is added twice, and no row that arrived before is read again.
    """
    slot = F.pmod(F.xxhash64(keys[0]), F.lit(SLOTS)).cast("int")
    counts = counts.persist()
    try:
        # Ranges keep a slot in few files, yet spread a group with very many values over several.
        (counts.withColumn("slot", slot).withColumn("epoch", F.lit(epoch)).repartitionByRange("slot", *keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", "epoch")
         .parquet(f"{root}/counts"))
        touched = counts.select(keys[0]).distinct()
        slots = [row[0] for row in touched.select(slot).distinct().collect()]  # SLOTS numbers at most
        sums = (stored_counts(spark, root, slots, counts.schema).join(touched, keys[0], "left_semi").groupBy(*keys)
                .agg(*[F.sum(c).alias(c) for c in amounts]))
        return write_and_read(spark, sums, _epoch_path(root, "touched", epoch))
    finally:
        counts.unpersist()


# --------------------------------------------------------------------------- batch drift summaries


def batch_summaries(counts: DataFrame, levels: DataFrame, profile: drift.BaselineProfile,
                    weights: DataFrame) -> DataFrame:
    """``(batch_id, mean_psi, max_psi, mean_js, drift_risk_score, failure_probability)`` from customer counts."""
    numbers, indicators = split_counts(counts, levels, ["batch_id"])
    rep = drift.drift_report(profile, ["batch_id"], numbers, indicators)
    summary = drift.risk_summary(rep, ["batch_id"])
    metrics = metric_rows(rep, summary, feature_stats(numbers, ["batch_id"]))
    _, pairs = weight_list(weights)
    prob = failure_probability(align_features(metrics, summary, [n for n, _ in pairs]), weights)
    return (summary.join(prob.select("batch_id", "failure_probability"), "batch_id", "left")
            .select("batch_id", "mean_psi", "max_psi", "mean_js", "drift_risk_score", "failure_probability"))


def stream_batch_summaries(spark: SparkSession, source: str, root: str, vocabulary: Vocabulary,
                           profile: drift.BaselineProfile, weights: DataFrame,
                           max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep a per-batch drift summary and failure probability over rows arriving at ``source``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        counts = _add_counts(spark, root, epoch, customer_counts(batch, ["batch_id"]),
                             ["batch_id", "feature", "x", "category"], ["cnt"])
        batch_summaries(counts, levels, profile, weights).write.mode("overwrite").parquet(
            _epoch_path(root, "summary", epoch))

    levels = vocabulary.to_frame(spark)
    _run(spark, source, "batch_rows", root, handle, max_files, available_now)
    return latest_by_key(spark, f"{root}/summary", ["batch_id"])


# --------------------------------------------------------------------------- daily PSI of events


def stream_daily_psi(spark: SparkSession, source: str, root: str, profile: drift.BaselineProfile,
                     baseline_end, max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep each day's PSI of the event value (days from ``baseline_end`` on) as events arrive."""

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("ts") >= zoneless(baseline_end)).withColumn("day", F.to_date("ts"))
        new = drift.bin_table(drift.numeric_long(rows, ["day"], ["value"]), profile.edges, ["day"])
        bins = _add_counts(spark, root, epoch, new, ["day", "feature", "bin"], ["n", "rows", "nonnull", "in_range"])
        totals = bins.where((F.col("bin") == 0) & (F.col("nonnull") > 0)).select("day", "feature", "nonnull")
        (totals.join(drift.numeric_divergence(bins, profile, ["day"]), ["day", "feature"])
         .select("day", F.col("nonnull").alias("n_rows"), "psi")
         .write.mode("overwrite").parquet(_epoch_path(root, "daily_psi", epoch)))

    _run(spark, source, "events", root, handle, max_files, available_now)
    if not path_exists(spark, f"{root}/daily_psi"):
        return spark.createDataFrame([], "day date, n_rows long, psi double")
    return latest_by_key(spark, f"{root}/daily_psi", ["day"])


# --------------------------------------------------------------------------- churn scores


def stream_scores(spark: SparkSession, source: str, root: str, vocabulary: Vocabulary, model: ChurnModel,
                  max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Score arriving batch rows once each; a row_id already scored is never written again."""

    def handle(rows: DataFrame, epoch: int) -> None:
        prepared = prepare_customers(rows, vocabulary, keep_columns=["row_id", "batch_id", "arrived_at"],
                                     unknown_label_null=True, indicators=vocabulary.indicator_list())
        model.score(prepared, keep=["row_id", "batch_id", "arrived_at"], given=vocabulary.keys()).write.mode("overwrite").parquet(
            _epoch_path(root, "scores", epoch))

    _run(spark, source, "batch_rows", root, handle, max_files, available_now, once_per=["row_id"])
    if not path_exists(spark, f"{root}/scores"):
        return spark.createDataFrame([], "row_id long, batch_id string, arrived_at timestamp, "
                                         "probability double, predicted int")
    return spark.read.parquet(f"{root}/scores").drop("epoch")
