"""Densities, overlapping windows, quarantined rows, explained predictions and retrained models."""

from __future__ import annotations

import datetime as dt
import math
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators.explore import density_curve
from driftwatch.operators.ranking import totals_in_windows
from driftwatch.plans import batch_checks, churn_drift, failure_insight


def test_density_matches_the_formula_and_sends_one_sum_per_point(spark):
    rng = np.random.default_rng(8)
    values = {0: rng.normal(5, 2, 300).round(1), 1: rng.gamma(2, 3, 200), None: np.full(5, 4.0)}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [(0, None)], "churn int, v double")
    found = density_curve(rows, "v", "churn", grid_points=21)
    curve = {(r["churn"], round(r["x"], 6)): r["density"] for r in found.collect()}
    assert len(curve) == 63
    for (label, x), density in curve.items():
        h = values[label].std(ddof=1) * len(values[label]) ** -0.2
        if h == 0:
            assert density is None
        else:
            expected = np.exp(-((x - values[label]) / h) ** 2 / 2).mean() / (h * math.sqrt(2 * math.pi))
            assert density == pytest.approx(expected, rel=1e-4, abs=1e-12)


def test_window_totals_match_a_plain_loop(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(60), 1, rng.randrange(5)) for _ in range(300)]
    windows = [(f"w{i}", start := rng.randrange(-5, 65), start + rng.choice([0, 1, 7, 100])) for i in range(40)]
    found = totals_in_windows(spark.createDataFrame(rows, "at long, n int, hits int"),
                              spark.createDataFrame(windows, "id string, start long, end long"), ["n", "hits"])
    assert {r["id"]: (r["n"], r["hits"]) for r in found.collect()} == {
        name: (sum(start < at <= end for at, _, _ in rows), sum(h for at, _, h in rows if start < at <= end))
        for name, start, end in windows}


def test_outlook_counts_the_rows_of_the_days_after_each_batch(spark, sf0001):
    found = {r["batch_id"]: r for r in failure_insight.seven_day_failure_outlook(spark, sf0001).collect()}
    rows = {r["row_id"]: r for r in spark.read.parquet(f"{sf0001}/batch_rows.parquet").where("Churn is not null").collect()}
    scores = {}
    for r in spark.read.parquet(f"{sf0001}/model_scores.parquet").orderBy("scored_at", "model_version").collect():
        scores[r["row_id"]] = r["predicted"]
    judged = [(r["arrived_at"], int(r["Churn"].strip() == "Yes") == scores[i]) for i, r in rows.items() if i in scores]
    meta = {r["batch_id"]: r["created_at"] for r in spark.read.parquet(f"{sf0001}/batch_meta.parquet").collect()}
    assert found
    for batch, row in found.items():
        hits = [hit for at, hit in judged if meta[batch] < at <= meta[batch] + dt.timedelta(days=7)]
        assert row["n"] == len(hits)
        assert row["accuracy"] == (pytest.approx(sum(hits) / len(hits)) if hits else None)
        assert row["degraded"] == (max(0, 0.7956 - sum(hits) / len(hits)) >= 0.02 if hits else None)


def test_quarantine_and_accepted_rows_together_are_all_rows(spark, sf0001, tmp_path):
    for name in ("churn_records", "batch_rows"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    faults = batch_checks.validate_batch_rows(spark, str(tmp_path), output=str(tmp_path / "checked"))
    quarantine, accepted = [{r["row_id"] for r in spark.read.parquet(str(tmp_path / "checked" / f"quarantined={flag}")).collect()}
                            for flag in ("true", "false")]
    ids = [r["row_id"] for r in spark.read.parquet(str(tmp_path / "checked")).select("row_id").collect()]
    assert quarantine == {r["row_id"] for r in faults.collect()} != set()
    assert len(ids) == len(set(ids)) and set(ids) == quarantine | accepted and not quarantine & accepted
    assert set(ids) == {r["row_id"] for r in spark.read.parquet(f"{sf0001}/batch_rows.parquet").select("row_id").collect()}


def test_delays_do_not_depend_on_the_time_zone(spark, sf0001):
    here = sorted(map(tuple, batch_checks.batch_arrival_lateness(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, batch_checks.batch_arrival_lateness(spark, sf0001).collect())) == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_contributions_add_up_to_the_log_odds(spark, sf0001):
    odds = {r["batch_id"]: math.log(p / (1 - p)) for r in churn_drift.predict_batch_failure(spark, sf0001).collect()
            if (p := r["failure_probability"])}
    average = sum(odds.values()) / len(odds)
    parts = failure_insight.explain_failure_predictions(spark, sf0001).groupBy("batch_id").agg(F.sum("contribution").alias("sum"))
    found = {r["batch_id"]: r["sum"] for r in parts.collect()}
    assert found == {batch: pytest.approx(z - average, abs=1e-6) for batch, z in odds.items()}


def test_alerts_are_the_metrics_beyond_their_thresholds(spark, sf0001):
    found = {(r["batch_id"], r["feature"], r["metric"]): (r["value"], r["threshold"])
             for r in failure_insight.drift_alerts(spark, sf0001, psi=0.1).collect()}
    expected = {}
    for r in churn_drift.drift_report(spark, sf0001).collect():
        for metric, limit, sign in (("psi", 0.1, 1), ("ks_p", 0.05, -1), ("js", 0.1, 1)):
            if r[metric] is not None and sign * r[metric] > sign * limit:
                expected[r["batch_id"], r["feature"], metric] = (r[metric], limit)
    assert found == expected != {}
