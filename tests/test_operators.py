"""Operators on small tables built here, with odd rows, against brute-force answers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from driftwatch.functions import cleaning
from driftwatch.functions.keyed_random import uniform, uniform_py
from driftwatch.operators import evaluate as ev
from driftwatch.operators import explore
from driftwatch.operators.drift import cumulative_counts, interpolated_quantiles, value_counts
from driftwatch.operators.prepare import Vocabulary, split_quotas
from driftwatch.operators.ranking import number_copies, running_sum
from driftwatch.operators.stats import feature_stats


def test_running_sum_matches_brute_force_under_skew(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500)), rng.randint(1, 3)) for _ in range(3000)]
    rows += [(f"g{i}", float(rng.randint(0, 5)), 1) for i in range(40) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "g string, v double, w long").groupBy("g", "v").agg(F.sum("w").alias("w"))
    got = {(r["g"], r["v"]): (r["cum"], r["total"])
           for r in running_sum(df.repartition(5), ["g"], ["v"], "w", num_partitions=6).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        pairs = sorted((v, w) for (gg, v), w in {(r["g"], r["v"]): r["w"] for r in df.collect()}.items() if gg == g)
        total = sum(w for _, w in pairs)
        acc = 0
        for v, w in pairs:
            acc += w
            expected[(g, v)] = (acc, total)
    assert got == expected


def test_interpolated_quantiles_match_numpy(spark):
    import numpy as np
    values = [1.0, 2.0, 3.0, 4.0, 100.0, 2.0, 2.0, 7.5]
    long = spark.createDataFrame([("f", v) for v in values], "feature string, x double")
    cum = cumulative_counts(value_counts(long, []), [])
    row = interpolated_quantiles(cum, [], [(k, 10) for k in range(11)]).collect()[0]
    expected = np.percentile(values, [10 * k for k in range(11)])
    assert all(abs(row[f"q{k}"] - expected[k]) < 1e-12 for k in range(11))


def test_feature_stats_example(spark):
    long = spark.createDataFrame([("b", "f", float(v)) for v in [1, 2, 3, 4, 100]] + [("one", "f", 5.0)],
                                 "batch_id string, feature string, x double")
    got = {r["batch_id"]: r for r in feature_stats(long, ["batch_id"]).collect()}
    b = got["b"]
    assert (b["mean"], b["min"], b["max"], b["q25"], b["q75"]) == (22.0, 1.0, 100.0, 2.0, 4.0)
    assert abs(b["std"] - 43.617657) < 1e-6
    assert got["one"]["std"] is None


def test_label_and_number_cleaning(spark):
    # Made-up raw label and charge texts, dirty on purpose.
    df = spark.createDataFrame([("Yes", "29.85"), ("\tYes ", " "), ("No", "abc"), ("yes", "NaN"), (None, None)],
                               "c string, t string")
    out = df.select(cleaning.encode_label(F.col("c")).alias("y"),
                    cleaning.parse_decimal(F.col("t")).alias("v")).collect()
    assert [r["y"] for r in out] == [1, 1, 0, 0, 0]
    assert [r["v"] for r in out] == [29.85, 0.0, 0.0, 0.0, 0.0]


def test_vocabulary_drops_first_level(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), (None,)], "c string")
    vocab = Vocabulary.fit(df, ["c"])
    assert vocab.keys() == ["c_a", "c_b"]
    rows = df.select(vocab.indicator_map().alias("m")).collect()
    assert [r["m"] for r in rows] == [{"c_a": False, "c_b": True}, {"c_a": True, "c_b": False},
                                      {"c_a": False, "c_b": False}, {"c_a": False, "c_b": False}]


def test_split_quotas_example():
    q = split_quotas({0: 70, 1: 30})
    assert q["train"] == {0: 42, 1: 18}
    assert q["validation"] == {0: 14, 1: 6}
    assert q["test"] == {0: 14, 1: 6}


def test_stratified_split_sizes_and_repeatability(spark):
    from driftwatch.operators.prepare import stratified_split
    rows = [(f"id{i}", 0) for i in range(70)] + [(f"id{i}", 1) for i in range(70, 100)] + [("id0", 0)]
    df = spark.createDataFrame(rows, "customerID string, churn int")
    a = stratified_split(df, "churn").groupBy("split", "churn").count().collect()
    counts = {(r["split"], r["churn"]): r["count"] for r in a}
    assert sum(counts.values()) == 101
    assert counts[("test", 0)] + counts[("test", 1)] == math.ceil(0.2 * 101)
    first = sorted(map(tuple, stratified_split(df, "churn").collect()))
    second = sorted(map(tuple, stratified_split(df.repartition(7), "churn").collect()))
    assert first == second


def test_copies_are_numbered(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)], "k string")
    got = sorted((r["k"], r["_copy"]) for r in number_copies(df, chunk=2).collect())
    assert got == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 0)]


def test_keyed_uniform_matches_python(spark):
    row = spark.range(1).select(uniform(42, "split", F.lit(7)).alias("u")).collect()[0]
    assert row["u"] == uniform_py(42, "split", 7)
    assert abs(row["u"] - 0.5374163932087755) < 1e-15


def test_classification_and_auc_examples(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 0)], "label int, predicted int")
    m = ev.classification_metrics(df.withColumn("g", F.lit(1)), ["g"]).collect()[0]
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == (0.6, 0.5, 0.5, 0.5)
    s = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, churn_score double")
    assert ev.roc_auc(s.withColumn("g", F.lit(1)), ["g"]).collect()[0]["auc"] == 0.875
    one = spark.createDataFrame([(1, 0.3)], "label int, churn_score double").withColumn("g", F.lit(1))
    assert ev.roc_auc(one, ["g"]).collect()[0]["auc"] is None


def test_failure_label_examples(spark):
    df = spark.createDataFrame([(0.1, 0.02), (0.09, 0.5), (0.5, 0.01), (None, 0.5)],
                               "drift_risk_score double, performance_drop double")
    assert [r[0] for r in df.select(ev.failure_label()).collect()] == [1, 0, 0, 0]


def test_box_stats_and_fences(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 100]], "g int, x double")
    b = explore.box_stats(df, "x", "g").collect()[0]
    assert (b["whisker_lo"], b["whisker_hi"], b["n_outliers"]) == (1.0, 4.0, 1)
    f = explore.fences(df, "x").collect()[0]
    assert (f["lower_fence"], f["upper_fence"]) == (-1.0, 7.0)


def test_tenure_cohorts(spark):
    from driftwatch.plans.churn_explore import tenure_cohort
    df = spark.createDataFrame([(12.0,), (13.0,), (48.0,), (49.0,), (None,)], "t double")
    assert [r[0] for r in df.select(tenure_cohort(F.col("t"))).collect()] == [
        "0-1 Year", "1-2 Years", "2-4 Years", "4+ Years", "4+ Years"]


@pytest.mark.parametrize("values", [[1.0, 2.0, 2.0, 3.0], [5.0], [0.0, 0.0, 1.0]])
def test_correlation_is_symmetric_with_unit_diagonal(spark, values):
    rows = [(v, v * 2 + (i % 2), None if i == 0 else float(i)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["x"], r["y"]): r["corr"] for r in explore.pairwise_correlation(df, ["a", "b", "c"]).collect()}
    for (x, y), c in got.items():
        assert c == got[(y, x)] or (c is not None and abs(c - got[(y, x)]) < 1e-12)
    if len(set(values)) > 1:
        assert got[("a", "a")] == 1.0


def test_correlation_matches_pairwise_complete_pandas(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(7)
    n = 500
    base = rng.normal(size=n)
    pdf = pd.DataFrame({
        # a large offset with a small spread: raw sums of squares would lose the digits
        "big": 1e9 + base,
        "near": 1e9 + base + rng.normal(scale=0.1, size=n),
        "flag": (base > 0).astype(float),
        "const": np.full(n, 3.0),
        "sparse": np.where(rng.random(n) < 0.7, np.nan, rng.normal(size=n)),
    })
    pdf.loc[::17, "near"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "big double, near double, flag double, const double, sparse double")
    got = explore.pairwise_correlation(df.repartition(5), list(pdf.columns)).toPandas()
    expected = pdf.corr(min_periods=2)
    for r in got.itertuples():
        if "const" in (r.x, r.y):
            assert pd.isna(r.corr)
        elif r.x == r.y:
            assert r.corr == 1.0
        else:
            # doubles near 1e9 resolve about 1e-7, which bounds any method's agreement
            assert abs(r.corr - expected.loc[r.x, r.y]) < 1e-7, (r.x, r.y, r.corr)
    assert len(got) == len(pdf.columns) ** 2


def test_indicator_counts_match_the_long_form(spark):
    from driftwatch.operators import drift
    rows = [("b1", {"a": True, "b": False}), ("b1", {"a": True, "b": None}), ("b1", {"a": False, "b": False}),
            ("b2", {"a": None, "b": True}), ("b2", {"a": None, "b": True}), ("b3", {"a": False, "b": False})]
    df = spark.createDataFrame(rows, "batch_id string, indicators map<string,boolean>")
    wide = drift.indicator_counts(df, ["batch_id"], ["a", "b"])
    long = drift.category_counts(drift.indicator_long(df, ["batch_id"]), ["batch_id"])

    def as_set(frame):
        return {tuple(r) for r in frame.collect()}

    assert as_set(wide.counts) == as_set(long.counts.select(*wide.counts.columns))
    assert as_set(wide.totals) == as_set(long.totals.select(*wide.totals.columns))
    assert ("b2", "a", 2, 0) in as_set(wide.totals)
