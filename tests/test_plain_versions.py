"""Jobs over a whole data folder against plain Python or pandas versions of what they promise."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from driftwatch.plans import churn_drift, churn_evaluation, churn_explore


def _raw(folder, table="churn_records"):
    return pd.read_parquet(f"{folder}/{table}.parquet")


def _labels(raw):
    return [int(isinstance(v, str) and v.strip() == "Yes") for v in raw["Churn"]]


def _auc(labels, scores):
    ones = [s for s, y in zip(scores, labels) if y == 1]
    zeros = [s for s, y in zip(scores, labels) if y == 0]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


# --------------------------------------------------------------------------- exploration


def test_shapes_and_missing_values(spark, sf0001):
    shapes = {r["table_name"]: (r["rows"], r["columns"]) for r in churn_explore.table_shape(spark, sf0001).collect()}
    assert shapes == {name: _raw(sf0001, name).shape for name in ("churn_records", "batch_rows", "batch_meta", "model_scores")}
    found = {(r["table_name"], r["column_name"]): (r["n_missing"], r["share"]) for r in churn_explore.missing_counts(spark, sf0001).collect()}
    expected = {(name, column): (n, n / len(_raw(sf0001, name)))
                for name in ("churn_records", "batch_rows") for column, n in _raw(sf0001, name).isna().sum().items() if n}
    assert found == expected and expected


def test_class_tables_match_plain_counts(spark, sf0001):
    raw = _raw(sf0001)
    labels = _labels(raw)
    balance = {r["churn"]: (r["n"], r["share"]) for r in churn_explore.class_balance(spark, sf0001).collect()}
    assert balance == {k: (n, n / len(raw)) for k, n in Counter(labels).items()}

    contracts = [None if pd.isna(v) else v for v in raw["Contract"]]
    of_category, pairs = Counter(contracts), Counter(zip(contracts, labels))
    rates = {(r["category"], r["churn"]): r["share"] for r in churn_explore.category_churn_rate(spark, sf0001).collect()}
    assert rates == pytest.approx({k: n / of_category[k[0]] for k, n in pairs.items()})

    def bins(column, n):
        x = raw[column].astype(float)
        lo, hi = x.min(), x.max()
        return [None if math.isnan(v) else min(int((v - lo) / ((hi - lo) / n)), n - 1) for v in x]

    charges = bins("MonthlyCharges", 30)
    histogram = {(r["bin"], r["churn"]): r["n"] for r in churn_explore.class_histogram(spark, sf0001).collect()}
    assert histogram == Counter((b, y) for b, y in zip(charges, labels) if b is not None)
    both = raw["tenure"].notna() & raw["MonthlyCharges"].notna()
    raw, labels = raw[both], [y for y, ok in zip(labels, both) if ok]
    grid = {(r["x_bin"], r["y_bin"], r["churn"]): r["n"] for r in churn_explore.charge_tenure_grid(spark, sf0001).collect()}
    assert grid == Counter(zip(bins("tenure", 20), bins("MonthlyCharges", 20), labels))


# --------------------------------------------------------------------------- failures


def test_failure_tables_follow_from_risk_and_accuracy(spark, sf0001):
    risks = {r["batch_id"]: r["drift_risk_score"] for r in churn_drift.drift_risk_score(spark, sf0001).collect()}
    drops = {r["batch_id"]: r["performance_drop"] for r in churn_evaluation.performance_drop(spark, sf0001).collect()}
    types = {r.batch_id: "none" if pd.isna(r.drift_type) else r.drift_type for r in _raw(sf0001, "batch_meta").itertuples()}
    high = {b: (risks[b] >= 0.1, (drops.get(b) or 0) >= 0.02) for b in risks if b in types}

    table = {r["batch_id"]: r for r in churn_evaluation.build_failure_training_table(spark, sf0001).collect()}
    assert {b: (r["drift_type"], r["failure_label"]) for b, r in table.items()} == {b: (types[b], int(all(h))) for b, h in high.items()}
    quadrants = {(r["high_risk"], r["high_drop"]): (r["n"], r["n_failure"])
                 for r in churn_evaluation.drift_vs_performance_quadrants(spark, sf0001).collect()}
    assert quadrants == {h: (n, n * all(h)) for h, n in Counter(high.values()).items()}
    sweep = {r["threshold"]: (r["n_flagged"], r["share"]) for r in churn_evaluation.threshold_sweep(spark, sf0001).collect()}
    above = {k / 10: sum(risk > k / 10 for risk in risks.values()) for k in range(1, 10)}
    assert sweep == {t: (n, pytest.approx(n / len(risks))) for t, n in above.items()}

    impact = {r["drift_type"]: r for r in churn_evaluation.drift_type_impact(spark, sf0001).collect()}
    for kind, row in impact.items():
        values = [drops[b] for b in high if types[b] == kind and drops.get(b) is not None]
        assert row["n"] == len(values)
        assert [row[c] for c in ("mean", "min", "q1", "median", "q3", "max")] == pytest.approx(
            [np.mean(values), *np.percentile(values, [0, 25, 50, 75, 100])])


def test_failure_probability_is_the_logistic_sum_of_the_metrics(spark, sf0001):
    metrics = {}
    for r in churn_drift.drift_report(spark, sf0001).collect():
        metrics.setdefault(r["batch_id"], {}).update(
            {f"{r['feature']}_psi": r["psi"], f"{r['feature']}_ks": r["ks_p"], f"{r['feature']}_js": r["js"]})
    for r in churn_drift.drift_risk_score(spark, sf0001).collect():
        metrics[r["batch_id"]].update({n: r[n] for n in ("mean_psi", "max_psi", "mean_js", "drift_risk_score")})
    for r in churn_drift.feature_stats(spark, sf0001).collect():
        metrics[r["batch_id"]].update({f"{r['feature']}_{n}": r[n] for n in ("mean", "std", "min", "max", "q25", "q75")})
    found = {r["batch_id"]: r["metrics"] for r in churn_drift.batch_feature_vector(spark, sf0001).collect()}
    assert found.keys() == metrics.keys()
    for batch, values in metrics.items():
        assert found[batch].keys() == values.keys()
        assert all(found[batch][k] == (None if v is None else pytest.approx(v, abs=1e-9)) for k, v in values.items())

    weights = dict(_raw(sf0001, "failure_weights")[["feature", "coefficient"]].itertuples(index=False))
    for r in churn_drift.predict_batch_failure(spark, sf0001).collect():
        z = sum(w * (1.0 if name == "(intercept)" else metrics[r["batch_id"]].get(name) or 0.0) for name, w in weights.items())
        assert r["failure_probability"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)


# --------------------------------------------------------------------------- stand-in batches


# --------------------------------------------------------------------------- churn model
