"""Data that arrives while a session is running: nothing computed before may hide it."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from driftwatch.functions.cleaning import encode_label
from driftwatch.operators import drift
from driftwatch.plans import churn_drift, churn_evaluation, streaming_jobs
from driftwatch.sources.tables import read_table
from driftwatch.streaming import monitor

TABLES = ("churn_records", "batch_rows", "batch_meta", "model_scores", "failure_weights")


@pytest.fixture
def arriving(spark, sf0001, tmp_path):
    """A data folder whose batches arrive in two parts; ``add_rest`` brings the second."""
    for name in TABLES:
        if name != "batch_rows":
            # Without the permissions of the original, which may be read-only.
            shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = read_table(spark, sf0001, "batch_rows")
    late = F.substring(F.md5("batch_id"), 1, 1) < "8"
    both = (F.col("row_id") % 3 == 0) & ~late
    path = str(tmp_path / "batch_rows.parquet")
    rows.where(~late & ~both).coalesce(1).write.parquet(path)

    def add_rest():
        # New batches, and more rows of batches that are there already.
        rows.where(late | both).repartition(2).write.mode("append").parquet(path)

    return str(tmp_path), add_rest


def test_queries_see_batches_that_arrive_later(spark, sf0001, arriving):
    folder, add_rest = arriving
    jobs = [churn_drift.drift_risk_score, churn_drift.feature_stats, churn_drift.psi_categorical,
            churn_drift.predict_batch_failure, churn_evaluation.threshold_sweep]
    before = [job(spark, folder).collect() for job in jobs]
    add_rest()
    for job, old in zip(jobs, before):
        def found(rows):
            return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}
        assert found(job(spark, folder).collect()) == found(job(spark, sf0001).collect()) != found(old), job.__name__


def test_a_changed_baseline_is_profiled_anew(spark, arriving):
    folder, _ = arriving
    old = churn_drift.baseline_quantile_edges(spark, folder).collect()
    read_table(spark, folder, "churn_records").where(encode_label(F.col("Churn")) == 1).coalesce(1) \
        .write.parquet(f"{folder}/part")
    shutil.copy(next(Path(folder, "part").glob("*.parquet")), f"{folder}/churn_records.parquet")
    new = churn_drift.baseline_quantile_edges(spark, folder).collect()
    assert {r["n"] for r in new}.isdisjoint(r["n"] for r in old)


def test_stream_monitor_equals_the_batch_jobs_after_a_restart(spark, arriving):
    folder, add_rest = arriving
    state = f"{folder}/state"
    first = streaming_jobs.stream_monitor(spark, folder, state, max_files=1).count()
    add_rest()
    found = {r["batch_id"]: r for r in streaming_jobs.stream_monitor(spark, folder, state, max_files=1).collect()}
    scores = {r["batch_id"]: r for r in churn_drift.drift_risk_score(spark, folder).collect()}
    failures = {r["batch_id"]: r for r in churn_drift.predict_batch_failure(spark, folder).collect()}
    assert found.keys() == scores.keys() and len(found) > first > 0
    for batch, row in found.items():
        for column in ("mean_psi", "max_psi", "mean_js", "drift_risk_score"):
            assert row[column] == pytest.approx(scores[batch][column], abs=1e-9)
        assert row["failure_probability"] == pytest.approx(failures[batch]["failure_probability"], abs=1e-9)


def test_a_micro_batch_reads_only_the_groups_that_it_touches(spark, tmp_path):
    def counts(groups):
        return spark.createDataFrame([(g, "f", 1) for g in groups], "batch_id string, feature string, cnt long")

    keys = ["batch_id", "feature"]
    monitor._add_counts(spark, str(tmp_path), 0, counts(["a", "b", "c"]), keys, ["cnt"])
    slots = {g: spark.range(1).select(F.pmod(F.xxhash64(F.lit(g)), F.lit(monitor.SLOTS))).first()[0] for g in "abc"}
    assert len(set(slots.values())) == 3
    # Unreadable counts of the other groups do no harm, since they are not opened.
    for group in "bc":
        for file in (tmp_path / "counts" / f"slot={slots[group]}" / "epoch=0").glob("*.parquet"):
            file.write_text("not a table")
            (file.parent / f".{file.name}.crc").unlink()
    for _ in range(2):  # a repeated epoch adds nothing twice
        sums = monitor._add_counts(spark, str(tmp_path), 1, counts(["a"]), keys, ["cnt"])
        assert [tuple(r) for r in sums.collect()] == [("a", "f", 2)]


def test_categories_that_a_batch_lacks_are_summed_by_frequency(spark):
    base = spark.createDataFrame([("f", f"text {i}") for i in range(500)] + [("f", "common")] * 30, "feature string, category string")
    batch = spark.createDataFrame([(g, "f", c) for g in "xy" for c in ("text 1", "common", "new", None)],
                                  "g string, feature string, category string")
    profile = drift.profile_baseline(None, base)
    counts = drift.category_counts(batch, ["g"])
    pairs = drift.category_share_pairs(counts.counts, counts.totals, profile, ["g"])
    assert pairs.count() == 2 * 4  # per batch: the three it holds, and all that it lacks
    table = drift.category_table(batch, profile, ["g"])
    assert table.count() == 2 * 502
    for column in ("p", "q"):
        listed, summed = table.agg(F.sum(column)).first()[0], pairs.agg(F.sum(F.col(column) * F.col("n"))).first()[0]
        assert listed == pytest.approx(summed, rel=1e-12)
    psi = table.groupBy("g").agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))
    expected = {r["g"]: r["psi"] for r in psi.collect()}
    for row in drift.categorical_divergence(counts, profile, ["g"]).collect():
        assert row["psi"] == pytest.approx(expected[row["g"]], rel=1e-9)
