"""Worked examples of the drift metrics on tiny hand-built tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from driftwatch.functions.ks_exact import exact_ks_pvalue
from driftwatch.operators import drift

CASES = {
    # name: (baseline, batch, psi, js, d, exact p, asymptotic p, risk with exact p)
    "identical": (list(range(1, 11)), list(range(1, 11)), 0.0, 0.0, 0.0, 1.0, 1.0, 0.0),
    "half_out": (list(range(1, 11)), list(range(6, 16)), 3.450424, 0.464501, 0.5, 0.167821, 0.110840, 1.769174),
    "all_out": (list(range(1, 11)), list(range(101, 111)), 6.900848, None, 1.0, 0.000011, 0.000019, None),
    "constant": ([5, 5, 5, 5], [5, 5, 6, 6], 0.346574, 0.0, 0.5, 0.771429, 0.534416, 0.207201),
}


def _numeric(spark, values, batch=None):
    rows = [((batch,) if batch is not None else ()) + ("f", float(v)) for v in values]
    schema = ("batch_id string, " if batch is not None else "") + "feature string, x double"
    return spark.createDataFrame(rows, schema)


def _close(a, b, tol=1e-6):
    if b is None:
        return a is None
    return a is not None and abs(a - b) <= tol


@pytest.fixture(scope="module")
def numeric_results(spark):
    out = {}
    for name, (base, batch, *_rest) in CASES.items():
        profile = drift.profile_baseline(_numeric(spark, base), None)
        batch_df = _numeric(spark, batch, batch=name)
        rep = drift.drift_report(profile, ["batch_id"], numeric=batch_df, ks_method="exact").collect()[0]
        asym = drift.drift_report(profile, ["batch_id"], numeric=batch_df).collect()[0]
        stat = drift.ks_statistic(batch_df, profile, ["batch_id"]).collect()[0]
        risk = drift.risk_summary(
            drift.drift_report(profile, ["batch_id"], numeric=batch_df, ks_method="exact"),
            ["batch_id"]).collect()[0]
        js_max = drift.drift_report(profile, ["batch_id"], numeric=batch_df, ks_method="exact",
                                    undefined_js="max")
        risk_max = drift.risk_summary(js_max, ["batch_id"]).collect()[0]
        out[name] = (rep, asym, stat, risk, risk_max)
    return out


@pytest.mark.parametrize("name", list(CASES))
def test_numeric_case(numeric_results, name):
    _, _, psi, js, d, p_exact, p_asym, risk = CASES[name]
    rep, asym, stat, summary, _ = numeric_results[name]
    assert _close(rep["psi"], psi)
    assert _close(rep["js"], js)
    assert _close(stat["d"], d)
    assert _close(rep["ks_p"], p_exact)
    assert _close(asym["ks_p"], p_asym)
    assert _close(summary["drift_risk_score"], risk)


def test_undefined_js_max(numeric_results):
    rep, _, _, _, risk_max = numeric_results["all_out"]
    assert rep["js"] is None
    assert _close(risk_max["mean_js"], math.sqrt(math.log(2)))
    assert _close(risk_max["drift_risk_score"], 3.310102)


def test_out_of_range_share(numeric_results):
    rep, *_ = numeric_results["half_out"]
    assert _close(rep["out_of_range_share"], 0.5)


def test_lost_and_new_category(spark):
    base = spark.createDataFrame([("f", c) for c in "aabb"], "feature string, category string")
    batch = spark.createDataFrame([("b", "f", c) for c in "aaac"],
                                  "batch_id string, feature string, category string")
    profile = drift.profile_baseline(None, base)
    rep = drift.drift_report(profile, ["batch_id"], categorical=batch)
    row = rep.collect()[0]
    assert _close(row["psi"], 6.314340)
    assert _close(row["js"], 0.521191)
    assert row["ks_p"] == 1.0
    risk = drift.risk_summary(rep, ["batch_id"]).collect()[0]
    assert _close(risk["drift_risk_score"], 2.682093)
    shares = {r["category"]: (r["p"], r["q"])
              for r in drift.category_table(batch, profile, ["batch_id"]).collect()}
    assert shares["a"] == (0.5, 0.75)
    assert shares["b"] == (0.5, 1e-4)
    assert shares["c"] == (1e-4, 0.25)


def test_bin_index_duplicate_edges(spark):
    edges = spark.createDataFrame([("f", [0.0, 0.0, 0.0, 0.5, 1.0, 1.0], 5)],
                                  "feature string, edges array<double>, n long")
    batch = _numeric(spark, [-1, 0, 0.5, 1, 2], batch="b")
    bins = drift.shares_view(drift.bin_table(batch, edges, ["batch_id"], buckets=5), ["batch_id"])
    got = {r["bin"]: r["share"] for r in bins.collect()}
    assert got == {0: 0.0, 1: 0.0, 2: 0.2, 3: 0.2, 4: 0.2}
    indexes = batch.select(drift.bin_index(F.col("x"), F.array(*[F.lit(e) for e in
                                                              [0.0, 0.0, 0.0, 0.5, 1.0, 1.0]]), 5)
                           .alias("b")).collect()
    assert [r["b"] for r in indexes] == [-1, 2, 3, 4, -1]


def test_exact_ks_matches_enumeration():
    """Exact p-values equal a brute-force count over all lattice paths."""
    from itertools import combinations
    for n, m in [(3, 2), (4, 4), (5, 3)]:
        total = 0
        hits = {}
        paths = list(combinations(range(n + m), n))
        for bound in range(1, n * m + 1):
            hits[bound] = 0
        for steps in paths:
            i = j = 0
            worst = 0
            for s in range(n + m):
                if s in steps:
                    i += 1
                else:
                    j += 1
                worst = max(worst, abs(i * m - j * n))
            for bound in hits:
                if worst >= bound:
                    hits[bound] += 1
            total += 1
        for bound, count in hits.items():
            d = bound / (n * m)
            assert abs(exact_ks_pvalue(d, n, m) - count / total) < 1e-12
