"""The streaming monitors as jobs over a data folder.

The baseline profile, vocabulary and model are prepared once before the stream
starts; the stream then reads the arriving table's files. A stream's state (stored
counts, checkpoint, results) lives in the run folder under a key of its data folder, so
a second call on the same folder resumes it and a call on another folder starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwatch.operators import drift
from driftwatch.plans import churn_drift, modeling, tables_drift
from driftwatch.sources.tables import read_table, stream_path
from driftwatch.streaming import monitor


def stream_monitor(spark: SparkSession, data_dir: str, root: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Per-batch drift summary and failure probability, kept up to date as batch rows arrive."""
    inputs = churn_drift.churn_inputs(spark, data_dir)
    weights = read_table(spark, data_dir, "failure_weights")
    root = root or churn_drift.folder_path(spark, data_dir, "streams", "batch_monitor")
    return monitor.stream_batch_summaries(spark, stream_path(data_dir, "batch_rows"), root,
                                          inputs.vocabulary, inputs.profile, weights, max_files)


def events_stream_daily_psi(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Each day's PSI of the event value, kept up to date as events arrive."""
    baseline, _ = tables_drift._events_split(spark, data_dir)
    root = root or churn_drift.folder_path(spark, data_dir, "streams", "events_daily_psi")
    profile = drift.profile_baseline(drift.numeric_long(baseline, [], ["value"]), None,
                                     path=f"{root}/profile")
    return monitor.stream_daily_psi(spark, stream_path(data_dir, "events"), root, profile,
                                    tables_drift.EVENTS_BASELINE_END, max_files)


def stream_score_arrivals(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Churn scores of arriving batch rows, each row_id scored once across restarts."""
    model = modeling.saved_churn_model(spark, data_dir)
    vocab = churn_drift.baseline_vocabulary(spark, data_dir)
    root = root or churn_drift.folder_path(spark, data_dir, "streams", "scores")
    return monitor.stream_scores(spark, stream_path(data_dir, "batch_rows"), root, vocab, model, max_files)
