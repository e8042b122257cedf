"""Drift jobs over other tables: daily event values, line items per ship year, and a
churn-style customer view built from customers and orders.

They reuse the same profile-once, compare-all-batches operators as the customer
monitor, with the batch key being a day or a year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.cleaning import encode_label, zoneless
from driftwatch.functions.keyed_random import uniform
from driftwatch.operators import drift
from driftwatch.operators import evaluate as ev
from driftwatch.session import fresh_path
from driftwatch.sources.sinks import write_and_read
from driftwatch.sources.tables import read_table

# Events before this day form the baseline period; each later day is a batch.
EVENTS_BASELINE_END = dt.datetime(2024, 1, 11)

LINEITEM_NUMERIC = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
LINEITEM_FLAGS = ["l_returnflag", "l_linestatus"]

# The customer view's reference date and churn cut-off.
VIEW_END = dt.date(2001, 8, 1)
CHURN_CUTOFF = dt.date(2000, 11, 1)


# --------------------------------------------------------------------------- events


def _events_split(spark: SparkSession, data_dir: str):
    events = read_table(spark, data_dir, "events")
    before = F.col("ts") < zoneless(EVENTS_BASELINE_END)
    baseline = events.where(before)
    batches = events.where(~before & F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    return baseline, batches


def daily_psi(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """``(day, n_rows, psi)`` of the event value per day against a baseline of events."""
    profile = drift.profile_baseline(drift.numeric_long(baseline, [], ["value"]), None)
    batch_num = drift.numeric_long(batches, ["day"], ["value"])
    bins = drift.bin_table(batch_num, profile.edges, ["day"])
    div = drift.numeric_divergence(bins, profile, ["day"])
    # The bin table already carries each day's non-null count: no second pass over the rows.
    totals = (bins.groupBy("day", "feature").agg(F.max("nonnull").alias("nonnull"))
              .where(F.col("nonnull") > 0))
    return totals.join(div, ["day", "feature"]).select("day", F.col("nonnull").alias("n_rows"), "psi")


def events_daily_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which days drifted: PSI of the event value on each day after the baseline period."""
    baseline, batches = _events_split(spark, data_dir)
    return daily_psi(baseline, batches)


def _report_since(counts: DataFrame, period: str, start, numeric: list[str]) -> DataFrame:
    """Drift report of each ``period`` from ``start`` on against all earlier ones, from stored column counts."""
    earlier = (counts.where(F.col(period) < F.lit(start)).groupBy("feature", "x", "category")
               .agg(F.sum("cnt").alias("cnt")))
    spark = counts.sparkSession
    earlier = write_and_read(spark, earlier, fresh_path(spark, "periods", "baseline"))
    profile = drift.profile_baseline(*drift.counts_by_kind(earlier, [], numeric))
    later = counts.where(F.col(period) >= F.lit(start))
    return drift.drift_report(profile, [period], *drift.counts_by_kind(later, [period], numeric))


def events_daily_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift of the event value and event type, with the day's risk score. Reads ``events`` once."""
    events = read_table(spark, data_dir, "events").where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    counts = write_and_read(spark, drift.column_counts(events, ["day"], ["value"], ["event_type"]),
                            fresh_path(spark, "periods", "events"))
    rep = _report_since(counts, "day", EVENTS_BASELINE_END.date(), ["value"])
    risk = drift.risk_summary(rep, ["day"]).select("day", "drift_risk_score")
    return rep.join(risk, "day").select("day", "feature", "psi", "ks_p", "js", "drift_risk_score")


# --------------------------------------------------------------------------- line items


def lineitem_ship_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every line-item measure and flag per ship year against the earliest year. Reads ``lineitem`` once."""
    items = (read_table(spark, data_dir, "lineitem").where(F.col("l_shipdate").isNotNull())
             .withColumn("ship_year", F.year("l_shipdate")))
    counts = write_and_read(spark, drift.column_counts(items, ["ship_year"], LINEITEM_NUMERIC, LINEITEM_FLAGS),
                            fresh_path(spark, "periods", "lineitem"))
    first = counts.agg(F.min("ship_year")).collect()[0][0]
    if first is None:
        return spark.createDataFrame(
            [], "ship_year int, feature string, psi double, ks_p double, js double, out_of_range_share double")
    rep = _report_since(counts, "ship_year", first + 1, LINEITEM_NUMERIC)
    return rep.select("ship_year", "feature", "psi", "ks_p", "js", "out_of_range_share")


# --------------------------------------------------------------------------- customer view


def tpch_churn_view(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A churn-style customer table from customers and their orders.

    One row per customer with orders: months between first and last order, order
    count, balance and segment; an idle time with keyed noise; total charges as text
    (a blank for every 97th customer); and a Yes/No churn label (padded for every 11th).
    """
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_totalprice", "o_orderdate")
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("o_orderdate").alias("_first"),
        F.max("o_orderdate").alias("_last"), F.sum("o_totalprice").alias("_total"))
    joined = customers.join(per_customer, customers.c_custkey == per_customer.o_custkey)
    first, last = F.to_date("_first"), F.to_date("_last")
    months = (F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first))
    idle_days = F.datediff(F.lit(VIEW_END), last)
    noise = F.lit(0.5) * (uniform(seed, "idle", F.col("c_custkey")) - F.lit(0.5))
    total_text = F.col("_total").cast("decimal(18,2)").cast("string")
    churned = F.when(last < F.lit(CHURN_CUTOFF), F.lit("Yes")).otherwise(F.lit("No"))
    padded = F.col("c_custkey") % 11 == 0
    return joined.select(
        F.col("c_custkey").alias("row_id"),
        months.cast("long").alias("tenure"),
        F.col("n_orders").cast("long"),
        F.col("c_acctbal").alias("balance"),
        F.col("c_mktsegment").alias("segment"),
        (idle_days / F.lit(365.0) + noise).alias("idle_years"),
        F.when(F.col("c_custkey") % 97 == 0, F.lit(" ")).otherwise(total_text).alias("total_charges"),
        F.when(padded, F.concat(F.lit(" "), churned, F.lit(" "))).otherwise(churned).alias("churned"))


def tpch_churn_rule_accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    """Accuracy of the rule ``idle_years > threshold`` as a churn scorer on the customer view."""
    view = tpch_churn_view(spark, data_dir)
    rows = view.select(encode_label(F.col("churned")).alias("label"),
                       F.when(F.col("idle_years") > F.lit(threshold), 1).otherwise(0).alias("predicted"),
                       F.lit(1).alias("_all"))
    metrics = ev.classification_metrics(rows, ["_all"])
    rate = rows.groupBy("_all").agg(F.avg("label").alias("churn_rate"))
    return metrics.join(rate, "_all").select("n", "churn_rate", "accuracy", "precision", "recall")
