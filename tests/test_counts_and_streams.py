"""Counts that several metrics share, and streams that add up stored counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import drift
from driftwatch.plans.tables_drift import daily_psi
from driftwatch.sources.tables import SCHEMAS
from driftwatch.streaming import monitor


def test_level_counts_match_indicator_counts(spark):
    rows = [("b1", "x"), ("b1", "y"), ("b1", None), ("b2", "unseen"), ("b2", "y"), ("b2", "y")]
    df = spark.createDataFrame(rows, "batch_id string, kind string")
    levels = spark.createDataFrame([("kind", "x", "kind_x"), ("kind", "y", "kind_y")],
                                   "column string, value string, output_column string")
    texts = drift.column_counts(df, ["batch_id"], [], ["kind"]).drop("x")
    flags = df.select("batch_id", F.create_map(*[part for level in "xy" for part in (
        F.lit(f"kind_{level}"), F.coalesce(F.col("kind") == level, F.lit(False)))]).alias("indicators"))

    got = drift.level_counts(texts, levels, ["batch_id"]).all_counts
    expected = drift.indicator_counts(flags, ["batch_id"], ["kind_x", "kind_y"]).all_counts
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}


def test_values_are_binned_before_they_move(spark, tmp_path):
    spark.range(1000).select(F.lit("b").alias("batch_id"), (F.col("id") / 10).alias("v")).write.parquet(f"{tmp_path}/v")
    edges = spark.createDataFrame([("v", [10.0 * k for k in range(11)])], "feature string, edges array<double>")
    long = drift.numeric_long(spark.read.parquet(f"{tmp_path}/v"), ["batch_id"], ["v"])
    bins = drift.bin_table(long, edges, ["batch_id"])
    plan = bins._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert {(r["bin"], r["n"], r["rows"]) for r in bins.collect()} == {(k, 100, 1000) for k in range(10)}


@pytest.fixture
def events(spark):
    """Made-up events: ten days of values that move upwards, some of them null."""
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(hours=h), None if h % 17 == 0 else float(h % 24 + h // 48)) for h in range(240)]
    small = spark.createDataFrame(rows, "ts timestamp_ntz, value double")
    return small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["events"].fields])


def test_daily_stream_matches_the_batch_job_after_a_restart(spark, events, tmp_path):
    source, root, begin = f"{tmp_path}/events", f"{tmp_path}/state", dt.datetime(2024, 1, 4)
    baseline = events.where(F.col("ts") < F.lit(begin).cast("timestamp_ntz"))
    profile = drift.profile_baseline(drift.numeric_long(baseline, [], ["value"]), None)
    # Days are spread over all files, so each file changes days that earlier ones began.
    parts = [events.where(F.hour("ts") % 4 == k).coalesce(1) for k in range(4)]
    for part in parts[:2]:
        part.write.mode("append").parquet(source)
    # What a write that was cut off leaves behind: a folder without data.
    os.makedirs(f"{root}/counts/slot=0/epoch=0")
    monitor.stream_daily_psi(spark, source, root, profile, begin, max_files=1)
    for part in parts[2:]:
        part.write.mode("append").parquet(source)
    got = monitor.stream_daily_psi(spark.newSession(), source, root, profile, begin, max_files=1)

    days = events.where(F.col("ts") >= F.lit(begin).cast("timestamp_ntz")).withColumn("day", F.to_date("ts"))
    expected = {r["day"]: (r["n_rows"], r["psi"]) for r in daily_psi(baseline, days).collect()}
    found = {r["day"]: (r["n_rows"], r["psi"]) for r in got.collect()}
    assert found.keys() == expected.keys() and len(found) == 7
    for day, (n_rows, psi) in expected.items():
        assert found[day] == (n_rows, pytest.approx(psi, abs=1e-12))
