"""Incidents, alert policies, retention offers and labels that arrive late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftwatch.plans import churn_drift, churn_evaluation, failure_insight, outcomes
from driftwatch.sources.tables import SCHEMAS


def _write(spark, folder, name, rows):
    """A table of rows made up for the test; columns that a row lacks are null."""
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_incidents_end_where_a_batch_has_no_alert(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    # b2 and b3 were created at the same moment.
    batches = [("b1", day(1)), ("b3", day(2)), ("b2", day(2)), ("b4", day(3)), ("b5", day(4))]
    alerts = [("b1", "x", 0.3), ("b2", "x", 0.9), ("b4", "x", 0.5), ("b5", "x", 0.4), ("b3", "y", 0.7), ("gone", "y", 0.8)]
    found = failure_insight.incidents(spark.createDataFrame(alerts, "batch_id string, feature string, psi double"),
                                      spark.createDataFrame(batches, "batch_id string, created_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        ("x", "b1", "b2", day(1), day(2), 2, 0.9, False),
        ("x", "b4", "b5", day(3), day(4), 2, 0.5, True),
        ("y", "b3", "b3", day(2), day(2), 1, 0.7, False)]


def test_incidents_hold_every_alert_once(spark, sf0001):
    found = failure_insight.drift_incidents(spark, sf0001, psi=0.1).agg(F.sum("n_batches")).first()[0]
    meta = spark.read.parquet(f"{sf0001}/batch_meta.parquet")
    assert found == churn_drift.drift_report(spark, sf0001).where("psi > 0.1").join(meta, "batch_id", "left_semi").count() > 0


def test_policies_count_false_alarms_and_misses(spark, sf0001):
    drops = {r["batch_id"]: r["performance_drop"] >= 0.02 for r in churn_evaluation.performance_drop(spark, sf0001).collect()}
    report = churn_drift.drift_report(spark, sf0001).where("psi > 0.2").select("batch_id").distinct().collect()
    scores = churn_drift.predict_batch_failure(spark, sf0001).collect()
    flagged = {"feature_psi": {r["batch_id"] for r in report},
               "drift_risk": {r["batch_id"] for r in scores if (r["drift_risk_score"] or 0) >= 0.1},
               "failure_model": {r["batch_id"] for r in scores if (r["failure_probability"] or 0) >= 0.5}}
    found = {r["policy"]: r for r in failure_insight.alert_policy_comparison(spark, sf0001).collect()}
    assert set(found) == set(flagged)
    for policy, row in found.items():
        hits = [drops[b] for b in flagged[policy] if b in drops]
        assert (row["n"], row["n_flagged"], row["n_false_alarms"]) == (len(drops), len(hits), hits.count(False))
        assert row["n_missed"] == sum(drops.values()) - sum(hits)
        assert row["precision"] == pytest.approx(sum(hits) / len(hits) if hits else 0)
        assert row["recall"] == pytest.approx(sum(hits) / sum(drops.values()) if any(drops.values()) else 0)


def test_a_later_score_clears_a_customer(spark, sf0001):
    rows = {r["row_id"]: r for r in spark.read.parquet(f"{sf0001}/batch_rows.parquet").collect()}
    scores = {}
    for r in spark.read.parquet(f"{sf0001}/model_scores.parquet").orderBy("scored_at", "model_version").collect():
        scores[r["row_id"]] = r
    latest = {}
    for i, r in sorted(rows.items(), key=lambda item: (item[1]["arrived_at"], item[0])):
        if i in scores and r["customerID"] is not None:
            latest[r["customerID"]] = i
    failures = {r["batch_id"]: r["failure_probability"] for r in churn_drift.predict_batch_failure(spark, sf0001).collect()}
    found = {r["customerID"]: r for r in outcomes.retention_targets(spark, sf0001).collect()}
    assert {c: r["row_id"] for c, r in found.items()} == {c: i for c, i in latest.items() if scores[i]["predicted"] == 1} != {}
    for r in found.values():
        assert r["failure_probability"] == pytest.approx(failures[r["batch_id"]]) and r["reliable"] == (failures[r["batch_id"]] < 0.5)


def test_later_rows_label_a_customer_within_thirty_days(spark, tmp_path):
    start = dt.datetime(2026, 3, 1)
    arrivals = [  # row, customer, days after the start, label
        (1, "a", 0, None), (2, "a", 30, " Yes "), (3, "a", 31, "No"),
        (4, "b", 0, None), (5, "b", 30.1, "Yes"), (6, "b", 0, "Yes"),
        (7, "c", 0, "No"), (8, "c", 1, "Yes"), (9, None, 0, None), (10, None, 1, "Yes"), (11, "a", 5, None), (11, "a", 5, None)]
    _write(spark, tmp_path, "batch_rows", [
        {"row_id": i, "batch_id": "b", "customerID": c, "arrived_at": start + dt.timedelta(days=d), "Churn": y} for i, c, d, y in arrivals])
    _write(spark, tmp_path, "model_scores", [
        {"row_id": i, "model_version": v, "scored_at": start, "churn_score": 0.5, "predicted": p}
        for i, v, p in [(1, "m1", 0), (1, "m2", 1), (4, "m1", 0), (7, "m1", 0), (9, "m1", 0), (11, "m1", 0)]])
    found = {r["row_id"]: (r["predicted"], r["churn"], r["source"]) for r in outcomes.match_delayed_labels(spark, str(tmp_path)).collect()}
    assert found == {1: (1, 1, "later"), 4: (0, None, "unknown"), 7: (0, 0, "own"), 9: (0, None, "unknown"), 11: (0, 1, "later")}


def test_no_rows_give_no_segments_and_no_estimates(spark, tmp_path):
    for name in ("batch_rows", "model_scores", "batch_meta"):
        _write(spark, tmp_path, name, [])
    for job in (outcomes.match_delayed_labels, outcomes.estimate_batch_accuracy, outcomes.find_weak_segments):
        assert job(spark, str(tmp_path)).collect() == []
