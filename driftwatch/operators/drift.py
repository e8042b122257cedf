"""Drift of many batches against one baseline, all batches and features at once.

Tables are kept in long form: one row per ``(batch keys..., feature, value)``.
The baseline is profiled once (:class:`BaselineProfile`): quantile edges,
bin and category counts, and value counts for the KS test. Batches are then
compared in grouped aggregations whose shuffles carry partial counts, never
raw rows:

- numeric features: shares in the baseline's ten quantile bins, PSI and JS;
- categorical features: shares over the union of categories, PSI and JS;
- numeric features: the two-sample KS statistic and its p-value.

Batch keys are any grouping columns the caller names (a batch id, a day, a
ship year), and the empty list compares one table as a whole.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.statistics import (
    EMPTY_SHARE, ks_asymptotic_pvalue, replace_zero, xlogy_ratio)
from driftwatch.functions.cleaning import to_double
from driftwatch.operators.ranking import running_sum
from driftwatch.session import run_path
from driftwatch.sources.sinks import write_and_read

BUCKETS = 10
JS_MAX = math.sqrt(math.log(2.0))

# --------------------------------------------------------------------------- long form


def numeric_long(df: DataFrame, group_cols: list[str], features: list[str]) -> DataFrame:
    """``(group..., feature, x)`` with ``x`` a double, NaN as null; nulls are kept."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), to_double(F.col(f)).alias("x")) for f in features]))
    return df.select(*group_cols, stacked.alias("_kv")).select(*group_cols, "_kv.feature", "_kv.x")


def indicator_long(df: DataFrame, group_cols: list[str], map_col: str = "indicators") -> DataFrame:
    """``(group..., feature, category)`` from a map of boolean indicators; categories 'true'/'false'."""
    return (df.select(*group_cols, F.explode(F.col(map_col)).alias("feature", "_v"))
            .select(*group_cols, "feature", F.col("_v").cast("string").alias("category")))


@dataclass
class ValueCounts:
    """Counts ``(group..., feature, x, cnt)`` of every numeric value, null included.

    ``counts`` leaves out the nulls; ``totals`` is ``(group..., feature, rows, nonnull)``.
    """

    all_counts: DataFrame

    @property
    def counts(self) -> DataFrame:
        return non_null_counts(self.all_counts)

    @property
    def totals(self) -> DataFrame:
        return totals_from_counts(self.all_counts, self.group_cols)

    @property
    def group_cols(self) -> list[str]:
        return [c for c in self.all_counts.columns if c not in ("feature", "x", "cnt")]


@dataclass
class CategoryCounts:
    """Counts ``(group..., feature, category, cnt)`` of every observed category, null included.

    ``counts`` leaves out the null category; ``totals`` is ``(group..., feature, rows,
    nonnull)``. Both derive from the one table, so its input is read once. ``stored`` tells that
    the table is read from storage, not computed anew by each reader.
    """

    all_counts: DataFrame
    stored: bool = False

    @property
    def counts(self) -> DataFrame:
        return non_null_counts(self.all_counts, "category")

    @property
    def totals(self) -> DataFrame:
        return totals_from_counts(self.all_counts, self.group_cols, "category")

    @property
    def group_cols(self) -> list[str]:
        return [c for c in self.all_counts.columns if c not in ("feature", "category", "cnt")]


def indicator_counts(df: DataFrame, group_cols: list[str], keys: list[str],
                     map_col: str = "indicators") -> CategoryCounts:
    """:class:`CategoryCounts` of boolean indicators, categories 'true'/'false'.

    One grouped aggregation sums every indicator per group (partial sums combine
    map-side), and only the small result is unpivoted: the rows are never exploded
    into one row per indicator. A null indicator counts as missing.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, k in enumerate(keys):
        flag = F.col(map_col)[k]
        aggs.append(F.sum(flag.cast("long")).alias(f"_t{i}"))
        aggs.append(F.count(flag).alias(f"_nn{i}"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("nonnull"),
                 F.coalesce(F.col(f"_t{i}"), F.lit(0)).alias("_true"))
        for i, k in enumerate(keys)]))
    per_feature = wide.select(*group_cols, cells.alias("_c")).select(*group_cols, "_c.*")
    cells3 = F.explode(F.array(
        F.struct(F.lit("true").alias("category"), F.col("_true").alias("cnt")),
        F.struct(F.lit("false").alias("category"), (F.col("nonnull") - F.col("_true")).alias("cnt")),
        F.struct(F.lit(None).cast("string").alias("category"), (F.col("rows") - F.col("nonnull")).alias("cnt"))))
    counts = (per_feature.select(*group_cols, "feature", cells3.alias("_p"))
              .select(*group_cols, "feature", "_p.category", F.col("_p.cnt").cast("long").alias("cnt"))
              .where(F.col("cnt") > 0))
    return CategoryCounts(counts)


def column_counts(df: DataFrame, group_cols: list[str], numeric: list[str], categorical: list[str]) -> DataFrame:
    """``(group..., feature, x, category, cnt)`` of every value of the named columns, null included.

    Numbers stand in ``x``, texts in ``category``. All columns are counted in one pass.
    """
    no_number, no_text = F.lit(None).cast("double").alias("x"), F.lit(None).cast("string").alias("category")
    cells = [F.struct(F.lit(c).alias("feature"), to_double(F.col(c)).alias("x"), no_text) for c in numeric]
    cells += [F.struct(F.lit(c).alias("feature"), no_number, F.col(c).alias("category")) for c in categorical]
    return (df.select(*group_cols, F.explode(F.array(*cells)).alias("_c")).select(*group_cols, "_c.*")
            .groupBy(*group_cols, "feature", "x", "category").agg(F.count(F.lit(1)).alias("cnt")))


def counts_by_kind(counts: DataFrame, group_cols: list[str], numeric: list[str]) -> tuple[ValueCounts, CategoryCounts]:
    """The numbers' and the texts' part of stored :func:`column_counts`."""
    is_number = F.col("feature").isin(numeric)
    return (ValueCounts(counts.where(is_number).select(*group_cols, "feature", "x", "cnt")),
            CategoryCounts(counts.where(~is_number).select(*group_cols, "feature", "category", "cnt"), stored=True))


def level_counts(texts: DataFrame, levels: DataFrame, group_cols: list[str]) -> CategoryCounts:
    """:class:`CategoryCounts` of one true/false indicator per level, from counts of raw texts.

    ``texts``: ``(group..., feature, category, cnt)``; ``levels``: ``(column, value, output_column)``.
    A row whose text is null or another level counts as false.
    """
    rows = texts.groupBy(*group_cols, F.col("feature").alias("column")).agg(F.sum("cnt").alias("rows"))
    hits = texts.select(*group_cols, F.col("feature").alias("column"), F.col("category").alias("value"), "cnt")
    found = (rows.join(levels.select("column", "value", F.col("output_column").alias("feature")), "column")
             .join(hits, [*group_cols, "column", "value"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0))))
    flags = F.explode(F.array(F.struct(F.lit("true").alias("category"), F.col("cnt")),
                              F.struct(F.lit("false").alias("category"), (F.col("rows") - F.col("cnt")).alias("cnt"))))
    return CategoryCounts(found.select(*group_cols, "feature", flags.alias("_f"))
                          .select(*group_cols, "feature", "_f.*").where(F.col("cnt") > 0))


def category_counts(long: DataFrame, group_cols: list[str]) -> CategoryCounts:
    """:class:`CategoryCounts` of a long ``(group..., feature, category)`` table."""
    return CategoryCounts(counts_with_nulls(long, group_cols, "category"))


def categorical_long(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """``(group..., feature, category)`` from string columns, exact text; nulls are kept."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in columns]))
    return df.select(*group_cols, stacked.alias("_kv")).select(*group_cols, "_kv.feature", "_kv.category")


def value_counts(long: DataFrame, group_cols: list[str], value_col: str = "x") -> DataFrame:
    """``(group..., feature, value, cnt)`` of the non-null values; repeats collapse map-side."""
    return (long.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, "feature", value_col).agg(F.count(F.lit(1)).alias("cnt")))


def counts_with_nulls(long: DataFrame, group_cols: list[str], value_col: str = "x") -> DataFrame:
    """``(group..., feature, value, cnt)`` of every value, null included; one pass gives
    both :func:`non_null_counts` and :func:`totals_from_counts`."""
    return long.groupBy(*group_cols, "feature", value_col).agg(F.count(F.lit(1)).alias("cnt"))


def non_null_counts(all_counts: DataFrame, value_col: str = "x") -> DataFrame:
    """:func:`value_counts` from :func:`counts_with_nulls`."""
    return all_counts.where(F.col(value_col).isNotNull())


def totals_from_counts(all_counts: DataFrame, group_cols: list[str], value_col: str = "x") -> DataFrame:
    """``(group..., feature, rows, nonnull)`` from :func:`counts_with_nulls`."""
    present = F.when(F.col(value_col).isNotNull(), F.col("cnt")).otherwise(F.lit(0))
    return all_counts.groupBy(*group_cols, "feature").agg(
        F.sum("cnt").cast("long").alias("rows"), F.sum(present).cast("long").alias("nonnull"))


def cumulative_counts(counts: DataFrame, group_cols: list[str], value_col: str = "x") -> DataFrame:
    """Add ``cum`` (values <= this one) and ``total`` within each ``(group..., feature)``."""
    return running_sum(counts, [*group_cols, "feature"], [value_col], weight_col="cnt",
                       cum_col="cum", total_col="total")


# --------------------------------------------------------------------------- quantiles


def interpolated_quantiles(cum: DataFrame, group_cols: list[str], fractions: list[tuple[int, int]],
                           value_col: str = "x") -> DataFrame:
    """Linearly interpolated quantiles from cumulative counts.

    For a fraction ``a/b`` and ``n`` values sorted ascending (0-based), the quantile
    is ``x[lo] + f*(x[lo+1] - x[lo])`` with ``lo = (n-1)*a div b`` and
    ``f = ((n-1)*a mod b)/b``, in exact integer arithmetic. Returns
    ``(group..., feature, n, q0, q1, ...)`` in the order of ``fractions``. Each value's
    ranks are ``[cum - cnt, cum - 1]``; the picks are conditional aggregates, so
    no group is ever collected into one place.
    """
    lo_rank = F.col("cum") - F.col("cnt")
    hi_rank = F.col("cum") - F.lit(1)
    aggs = [F.max("total").alias("n")]
    for i, (a, b) in enumerate(fractions):
        lo = F.expr(f"((total - 1) * {int(a)}) div {int(b)}")
        aggs.append(F.max(F.when((lo >= lo_rank) & (lo <= hi_rank), F.col(value_col))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((lo + 1 >= lo_rank) & (lo + 1 <= hi_rank), F.col(value_col))).alias(f"_hi{i}"))
    picked = cum.groupBy(*group_cols, "feature").agg(*aggs)
    out = [*group_cols, "feature", "n"]
    for i, (a, b) in enumerate(fractions):
        rem = ((F.col("n") - 1) * F.lit(a)) % F.lit(b)
        f = rem.cast("double") / F.lit(float(b))
        value = F.when(rem == 0, F.col(f"_lo{i}")).otherwise(
            F.col(f"_lo{i}") + f * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
        out.append(value.alias(f"q{i}"))
    return picked.select(*out)


def quantile_edges_from_counts(counts: DataFrame, features_df: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(feature, edges, n)``: the ``buckets + 1`` interpolated quantile edges of each feature.

    ``features_df`` lists every feature (``feature`` column) so that a feature with
    no values still gets a row, with null edges and n = 0.
    """
    cum = cumulative_counts(counts, [])
    qs = interpolated_quantiles(cum, [], [(k, buckets) for k in range(buckets + 1)])
    edges = qs.select("feature", "n", F.array(*[F.col(f"q{k}") for k in range(buckets + 1)]).alias("edges"))
    return (features_df.select("feature").distinct().join(edges, "feature", "left")
            .select("feature", F.when(F.col("n") > 0, F.col("edges")).alias("edges"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def approximate_edges(long: DataFrame, eps: float = 0.001, buckets: int = BUCKETS) -> DataFrame:
    """``(feature, edges, n)`` from Spark's Greenwald-Khanna sketch with rank error ``eps``.

    Memory per feature is bounded by the sketch, not by the data; the first and last
    edges are the exact minimum and maximum.
    """
    accuracy = max(1, int(math.ceil(1.0 / eps)))
    inner = [k / buckets for k in range(1, buckets)]
    agg = long.groupBy("feature").agg(
        F.count("x").alias("n"), F.min("x").alias("_min"), F.max("x").alias("_max"),
        F.percentile_approx("x", inner, accuracy).alias("_inner"))
    edges = F.concat(F.array(F.col("_min")), F.col("_inner"), F.array(F.col("_max")))
    return agg.select("feature", F.when(F.col("n") > 0, F.array_sort(edges)).alias("edges"), "n")


# --------------------------------------------------------------------------- bins


def bin_index(x: Column, edges: Column, buckets: int = BUCKETS) -> Column:
    """Bin of ``x`` among ``buckets + 1`` sorted edges; -1 when outside [first, last].

    Bins are ``[lo, hi)`` and the last is closed; duplicate edges give empty bins.
    The edge comparisons are unrolled so the expression stays in generated code.
    """
    count_le = None
    for k in range(buckets + 1):
        term = F.when(x >= edges[k], F.lit(1)).otherwise(F.lit(0))
        count_le = term if count_le is None else count_le + term
    inside = (x >= edges[0]) & (x <= edges[buckets])
    return F.when(inside, F.least(count_le, F.lit(buckets)) - F.lit(1)).otherwise(F.lit(-1))


def bin_table(values: DataFrame, edges: DataFrame, group_cols: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``(group..., feature, bin, n, rows, nonnull, in_range)`` on the full 0..buckets-1 grid.

    ``values`` is ``(group..., feature, x)``, or value counts with a column ``cnt``; nulls
    included. ``edges`` is the small ``(feature, edges, n)`` profile; it is broadcast and values
    are binned before they move, so a task sends one row per group and feature.
    """
    weight = F.col("cnt") if "cnt" in values.columns else F.lit(1)
    placed = (values.join(F.broadcast(edges.select("feature", F.col("edges").alias("_e"))), "feature")
              .select(*group_cols, "feature", "x", weight.cast("long").alias("_w"),
                      bin_index(F.col("x"), F.col("_e"), buckets).alias("_bin")))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_w"))), F.lit(0))

    return (placed.groupBy(*group_cols, "feature").agg(
                F.sum("_w").alias("rows"), rows_where(F.col("x").isNotNull()).alias("nonnull"),
                rows_where(F.col("_bin") >= 0).alias("in_range"),
                F.array(*[rows_where(F.col("_bin") == k) for k in range(buckets)]).alias("_n"))
            .select(*group_cols, "feature", F.posexplode("_n").alias("bin", "n"), "rows", "nonnull", "in_range"))


def shares_view(bins: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group..., feature, bin, n, share, out_of_range_share)`` from :func:`bin_table`."""
    nonnull = F.col("nonnull")
    return bins.select(
        *group_cols, "feature", F.col("bin").cast("int"), "n",
        F.when(nonnull > 0, F.try_divide(F.col("n"), nonnull)).alias("share"),
        F.when(nonnull > 0, F.try_divide(nonnull - F.col("in_range"), nonnull)).alias("out_of_range_share"))


# --------------------------------------------------------------------------- baseline profile


@dataclass
class BaselineProfile:
    """Everything a batch is compared with, computed once from the baseline.

    ``edges``: (feature, edges, n); ``bins``: bin_table of the baseline; ``category_counts``: its
    :class:`CategoryCounts`; ``values``: (feature, x, cnt) numeric value counts, absent from an
    approximate profile.
    """

    edges: DataFrame
    bins: DataFrame
    category_counts: CategoryCounts
    values: DataFrame | None
    buckets: int = BUCKETS

    @property
    def numeric_totals(self) -> DataFrame:
        """(feature, rows, nonnull) of the numeric features."""
        return self.bins.where(F.col("bin") == 0).select("feature", "rows", "nonnull")

    @property
    def categories(self) -> DataFrame:
        """(feature, category, cnt)."""
        return self.category_counts.counts

    @property
    def categorical_totals(self) -> DataFrame:
        """(feature, rows, nonnull) of the categorical features."""
        return self.category_counts.totals

    @classmethod
    def load(cls, spark: SparkSession, path: str, values: DataFrame | None) -> "BaselineProfile":
        """The profile stored at ``path``; the value counts stay where they are stored."""
        edges, bins, categories = [spark.read.parquet(f"{path}/{part}") for part in ("edges", "bins", "categories")]
        return cls(edges, bins, CategoryCounts(categories), values)


def profile_baseline(numeric: "DataFrame | ValueCounts | None", categorical: "DataFrame | CategoryCounts | None",
                     buckets: int = BUCKETS, approximate_eps: float | None = None,
                     path: str | None = None) -> BaselineProfile:
    """Profile baseline long tables (group columns none) and store the profile at ``path``.

    ``numeric``: ``(feature, x)``, or its stored :class:`ValueCounts`; ``categorical``:
    ``(feature, category)`` or its :class:`CategoryCounts`. Later parts are computed from the
    written ones, so the baseline is scanned once. With ``approximate_eps`` the edges come
    from a bounded-memory sketch of the ``(feature, x)`` rows and no values are counted, so
    such a profile has no KS test. Without ``path`` the profile goes to a scratch folder of the run.
    """
    spark = (_frame(numeric) if numeric is not None else _frame(categorical)).sparkSession
    stored = path is not None
    path = path or run_path(spark, "scratch", f"profile-{uuid.uuid4().hex[:12]}")

    def keep(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(spark, df, f"{path}/{name}")

    def absent(schema: str, name: str) -> DataFrame:
        empty = spark.createDataFrame([], schema)
        return keep(empty, name) if stored else empty

    values = None
    if numeric is None:
        edges = absent("feature string, edges array<double>, n long", "edges")
        bins = absent("feature string, bin int, n long, rows long, nonnull long, in_range long", "bins")
    elif approximate_eps is None:
        if not isinstance(numeric, ValueCounts):
            numeric = ValueCounts(keep(counts_with_nulls(numeric, []), "values"))
        values = numeric.counts
        edges = keep(quantile_edges_from_counts(values, numeric.all_counts, buckets), "edges")
        bins = keep(bin_table(numeric.all_counts, edges, [], buckets), "bins")
    else:
        edges = keep(approximate_edges(numeric, approximate_eps, buckets), "edges")
        bins = keep(bin_table(numeric, edges, [], buckets), "bins")
    if categorical is None:
        categories = CategoryCounts(absent("feature string, category string, cnt long", "categories"))
    else:
        categories = categorical if isinstance(categorical, CategoryCounts) else category_counts(categorical, [])
        if stored or not categories.stored:
            categories = CategoryCounts(keep(categories.all_counts, "categories"), stored=True)
    return BaselineProfile(edges, bins, categories, values, buckets)


# --------------------------------------------------------------------------- numeric PSI / JS


def numeric_divergence(batch_bins: DataFrame, profile: BaselineProfile, group_cols: list[str],
                       undefined_js: str = "null") -> DataFrame:
    """``(group..., feature, psi, js)`` over the baseline's quantile bins.

    PSI: shares over all non-null rows (out-of-range rows stay in the denominator),
    exact zeros replaced by 1e-4. JS: in-range shares renormalized, no replacement;
    null (or ``sqrt(ln 2)`` with ``undefined_js='max'``) when no batch value is in range.
    """
    base = profile.bins.select("feature", "bin", F.col("n").alias("_np"),
                               F.col("nonnull").alias("_nn_p"), F.col("in_range").alias("_in_p"))
    joined = batch_bins.join(F.broadcast(base), ["feature", "bin"], "left")
    p = F.try_divide(F.col("_np"), F.col("_nn_p"))
    q = F.try_divide(F.col("n"), F.col("nonnull"))
    psi_term = (replace_zero(q) - replace_zero(p)) * F.log(replace_zero(q) / replace_zero(p))
    pn = F.try_divide(F.col("_np"), F.col("_in_p"))
    qn = F.try_divide(F.col("n"), F.col("in_range"))
    a = (pn + qn) / F.lit(2.0)
    js_term = xlogy_ratio(pn, a) + xlogy_ratio(qn, a)
    agg = joined.groupBy(*group_cols, "feature").agg(
        F.sum(psi_term).alias("_psi"), F.sum(js_term).alias("_js"),
        F.max("nonnull").alias("_nn_q"), F.max("in_range").alias("_in_q"),
        F.max("_nn_p").alias("_nn_p"), F.max("_in_p").alias("_in_p"))
    defined = (F.col("_nn_q") > 0) & (F.col("_nn_p") > 0)
    js_defined = (F.col("_in_q") > 0) & (F.col("_in_p") > 0)
    js_value = F.sqrt(F.greatest(F.col("_js") / F.lit(2.0), F.lit(0.0)))
    js_fallback = F.lit(JS_MAX) if undefined_js == "max" else F.lit(None).cast("double")
    return agg.select(
        *group_cols, "feature",
        F.when(defined, F.col("_psi")).alias("psi"),
        F.when(js_defined, js_value).when(F.col("_nn_q") > 0, js_fallback).alias("js"))


# --------------------------------------------------------------------------- categorical


def category_table(batch: "DataFrame | CategoryCounts", profile: BaselineProfile,
                   group_cols: list[str]) -> DataFrame:
    """``(group..., feature, category, p, q, nonnull_p, nonnull_q)`` over the union of categories.

    ``batch`` is a long ``(group..., feature, category)`` table or its counts. Shares
    are over non-null rows; a category absent on one side gets 1e-4 there.
    """
    cc = batch if isinstance(batch, CategoryCounts) else category_counts(batch, group_cols)
    return category_table_counts(cc.counts, cc.totals, profile, group_cols)


def category_table_counts(counts: DataFrame, totals: DataFrame, profile: BaselineProfile,
                          group_cols: list[str]) -> DataFrame:
    """:func:`category_table` from category counts ``(group..., feature, category, cnt)``."""
    base = (profile.categories.join(profile.categorical_totals, "feature")
            .select("feature", "category", F.try_divide(F.col("cnt"), F.col("nonnull")).alias("_p")))
    base_nn = profile.categorical_totals.select("feature", F.col("nonnull").alias("nonnull_p"))
    expected = totals.select(*group_cols, "feature").join(base, "feature")
    observed = counts.join(totals.select(*group_cols, "feature", "nonnull"), [*group_cols, "feature"])
    observed = observed.select(*group_cols, "feature", "category",
                               F.try_divide(F.col("cnt"), F.col("nonnull")).alias("_q"))
    union = expected.join(observed, [*group_cols, "feature", "category"], "full_outer")
    return (union.join(totals.select(*group_cols, "feature", F.col("nonnull").alias("nonnull_q")),
                       [*group_cols, "feature"], "left")
            .join(F.broadcast(base_nn), "feature", "left")
            .select(*group_cols, "feature", "category",
                    F.coalesce(F.col("_p"), F.lit(EMPTY_SHARE)).alias("p"),
                    F.coalesce(F.col("_q"), F.lit(EMPTY_SHARE)).alias("q"),
                    F.coalesce(F.col("nonnull_p"), F.lit(0)).alias("nonnull_p"),
                    F.coalesce(F.col("nonnull_q"), F.lit(0)).alias("nonnull_q")))


def category_share_pairs(counts: DataFrame, totals: DataFrame, profile: BaselineProfile,
                         group_cols: list[str]) -> DataFrame:
    """``(group..., feature, p, q, nonnull_p, nonnull_q, n)``: how many categories have these shares.

    Holds what :func:`category_table_counts` lists one by one. All categories that a batch lacks and
    that the baseline has equally often are one row, so a batch never gets a row for each
    category of the baseline. That matters where nearly every text is its own category.
    """
    keys = [*group_cols, "feature"]
    base = profile.categories.select("feature", "category", F.col("cnt").alias("base_cnt"))
    seen = (counts.select(*keys, "category", "cnt").join(base, ["feature", "category"], "left")
            .groupBy(*keys, "base_cnt", "cnt").agg(F.count("*").alias("n")))
    known = seen.where(F.col("base_cnt").isNotNull()).groupBy(*keys, "base_cnt").agg(F.sum("n").alias("_known"))
    alike = base.groupBy("feature", "base_cnt").agg(F.count("*").alias("_alike"))
    lacking = (totals.select(*keys).join(alike, "feature").join(known, [*keys, "base_cnt"], "left")
               .select(*keys, "base_cnt", F.lit(None).cast("long").alias("cnt"),
                       (F.col("_alike") - F.coalesce("_known", F.lit(0))).alias("n")).where(F.col("n") > 0))
    base_nn = profile.categorical_totals.select("feature", F.col("nonnull").alias("nonnull_p"))
    return (seen.unionByName(lacking)
            .join(totals.select(*keys, F.col("nonnull").alias("nonnull_q")), keys)
            .join(F.broadcast(base_nn), "feature", "left")
            .select(*keys, F.coalesce(F.try_divide("base_cnt", "nonnull_p"), F.lit(EMPTY_SHARE)).alias("p"),
                    F.coalesce(F.try_divide("cnt", "nonnull_q"), F.lit(EMPTY_SHARE)).alias("q"),
                    F.coalesce("nonnull_p", F.lit(0)).alias("nonnull_p"), "nonnull_q", "n"))


def categorical_divergence(batch: CategoryCounts, profile: BaselineProfile, group_cols: list[str],
                           undefined_js: str = "null", totals: DataFrame | None = None) -> DataFrame:
    """``(group..., feature, psi, js)`` over the union of the categories of batch and baseline."""
    pairs = category_share_pairs(batch.counts, totals or batch.totals, profile, group_cols)
    keys = [*group_cols, "feature"]
    # Joined sums, not a window: a feature with very many categories stays spread over tasks.
    sums = pairs.groupBy(*keys).agg(F.sum(F.col("p") * F.col("n")).alias("_sum_p"),
                                    F.sum(F.col("q") * F.col("n")).alias("_sum_q"))
    terms = pairs.join(sums, keys).select(
        *keys, "nonnull_p", "nonnull_q", "n",
        ((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("_psi"),
        F.try_divide("p", "_sum_p").alias("_pn"), F.try_divide("q", "_sum_q").alias("_qn"))
    a = (F.col("_pn") + F.col("_qn")) / F.lit(2.0)
    agg = (terms.withColumn("_js", xlogy_ratio(F.col("_pn"), a) + xlogy_ratio(F.col("_qn"), a))
           .groupBy(*keys)
           .agg(F.sum(F.col("_psi") * F.col("n")).alias("_psi"), F.sum(F.col("_js") * F.col("n")).alias("_js"),
                F.max("nonnull_p").alias("_nn_p"), F.max("nonnull_q").alias("_nn_q")))
    defined = (F.col("_nn_p") > 0) & (F.col("_nn_q") > 0)
    js_value = F.sqrt(F.greatest(F.col("_js") / F.lit(2.0), F.lit(0.0)))
    fallback = F.lit(JS_MAX) if undefined_js == "max" else F.lit(None).cast("double")
    return agg.select(*keys, F.when(defined, F.col("_psi")).alias("psi"),
                      F.when(defined, js_value).when(F.col("_nn_q") > 0, fallback).alias("js"))


# --------------------------------------------------------------------------- KS


def ks_statistic(batch: "DataFrame | ValueCounts", profile: BaselineProfile, group_cols: list[str]) -> DataFrame:
    """``(group..., feature, d, n, m)``: the largest gap between the baseline and batch ECDFs.

    ``batch`` is ``(group..., feature, x)`` or its stored :class:`ValueCounts`.
    """
    if not isinstance(batch, ValueCounts):
        batch = ValueCounts(counts_with_nulls(batch, group_cols))
    return ks_statistic_counts(batch.counts, batch.totals, profile, group_cols)


def ks_statistic_counts(batch_counts: DataFrame, totals: DataFrame, profile: BaselineProfile,
                        group_cols: list[str]) -> DataFrame:
    """:func:`ks_statistic` from batch value counts ``(group..., feature, x, cnt)``.

    The gap is largest at a batch value or just below one, so only the distinct batch
    values are evaluated. Their baseline ECDF comes from one running count over the
    baseline values merged with the distinct batch values, so the baseline is never
    copied per batch; both running counts are skew-safe (see ``running_sum``).
    """
    batch_cum = cumulative_counts(batch_counts, group_cols).select(
        *group_cols, "feature", "x", F.col("cnt").alias("cnt_a"),
        F.col("cum").alias("cum_a"), F.col("total").alias("m"))
    probes = batch_counts.select("feature", "x").distinct().withColumn("cnt", F.lit(0).cast("long"))
    merged = (profile.values.select("feature", "x", F.col("cnt").cast("long"))
              .unionByName(probes).groupBy("feature", "x").agg(F.sum("cnt").alias("cnt")))
    base_cum = cumulative_counts(merged, []).select(
        "feature", "x", F.col("cnt").alias("cnt_b"), F.col("cum").alias("cum_b"),
        F.col("total").alias("n"))
    joined = batch_cum.join(base_cum, ["feature", "x"])
    n = F.col("n").cast("double")
    m = F.col("m").cast("double")
    gap_le = F.abs(F.try_divide(F.col("cum_b"), n) - F.try_divide(F.col("cum_a"), m))
    gap_lt = F.abs(F.try_divide(F.col("cum_b") - F.col("cnt_b"), n)
                   - F.try_divide(F.col("cum_a") - F.col("cnt_a"), m))
    stat = joined.groupBy(*group_cols, "feature").agg(
        F.max(F.greatest(gap_le, gap_lt)).alias("d"), F.max("m").alias("m"))
    base_n = profile.numeric_totals.select("feature", F.col("nonnull").alias("n"))
    return (totals.select(*group_cols, "feature").join(stat, [*group_cols, "feature"], "left")
            .join(F.broadcast(base_n), "feature", "left")
            .select(*group_cols, "feature",
                    F.when((F.col("n") > 0) & (F.col("m") > 0), F.col("d")).alias("d"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.col("m"), F.lit(0)).cast("long").alias("m")))


def ks_pvalues(stat: DataFrame, method: str = "asymptotic") -> DataFrame:
    """Add ``ks_p`` to a ``(…, d, n, m)`` table.

    ``asymptotic``: the Kolmogorov series (pure SQL). ``exact``: the lattice-path
    probability, computed by a vectorized pandas UDF over the aggregated rows
    (one row per batch and feature, never raw data). Its time grows with ``n * m``, so
    it is meant for small samples.
    """
    asym = ks_asymptotic_pvalue(F.col("d"), F.col("n"), F.col("m"))
    if method == "asymptotic":
        return stat.withColumn("ks_p", asym)
    if method != "exact":
        raise ValueError(f"unknown KS method {method!r}")
    from driftwatch.functions.ks_exact import exact_ks_pvalue_udf

    return stat.withColumn(
        "ks_p", F.when(F.col("d").isNotNull(), exact_ks_pvalue_udf(F.col("d"), F.col("n"), F.col("m"))))


# --------------------------------------------------------------------------- report and summary


def drift_report(profile: BaselineProfile, group_cols: list[str], numeric: "DataFrame | ValueCounts | None" = None,
                 categorical: "DataFrame | CategoryCounts | None" = None, ks_method: str = "asymptotic",
                 undefined_js: str = "null") -> DataFrame:
    """``(group..., feature, kind, psi, ks_p, js, out_of_range_share, null_share)``.

    ``numeric``: batch ``(group..., feature, x)`` or its stored :class:`ValueCounts`; ``categorical``:
    batch ``(group..., feature, category)`` or its :class:`CategoryCounts`. Categorical rows get ``ks_p = 1`` and an
    out-of-range share of 0. The batches are reduced once to value counts and
    totals, written to the run's scratch folder; every metric is computed from those
    counts, so the input is scanned once whatever the number of metrics.
    """
    spark = (_frame(numeric) if numeric is not None else _frame(categorical)).sparkSession
    scratch = run_path(spark, "scratch", f"counts-{uuid.uuid4().hex[:12]}")
    keys = [*group_cols, "feature"]
    parts = []
    if numeric is not None:
        if not isinstance(numeric, ValueCounts):
            numeric = ValueCounts(write_and_read(spark, counts_with_nulls(numeric, group_cols), f"{scratch}/numeric"))
        bins = write_and_read(spark, bin_table(numeric.all_counts, profile.edges, group_cols, profile.buckets),
                              f"{scratch}/bins")
        totals = bins.where(F.col("bin") == 0).select(*keys, "rows", "nonnull")
        div = numeric_divergence(bins, profile, group_cols, undefined_js)
        oor = shares_view(bins, group_cols).groupBy(*keys).agg(
            F.max("out_of_range_share").alias("out_of_range_share"))
        ks = ks_pvalues(ks_statistic_counts(numeric.counts, totals, profile, group_cols), ks_method)
        parts.append(
            totals.join(div, keys, "left").join(ks.select(*keys, "ks_p"), keys, "left")
            .join(oor, keys, "left")
            .select(*keys, F.lit("numeric").alias("kind"), "psi", "ks_p", "js",
                    "out_of_range_share",
                    F.try_divide(F.col("rows") - F.col("nonnull"), F.col("rows")).alias("null_share")))
    if categorical is not None:
        cc = categorical if isinstance(categorical, CategoryCounts) else category_counts(categorical, group_cols)
        if not cc.stored:
            cc = CategoryCounts(write_and_read(spark, cc.all_counts, f"{scratch}/categorical"), stored=True)
        totals = write_and_read(spark, cc.totals, f"{scratch}/categorical_totals")
        div = categorical_divergence(cc, profile, group_cols, undefined_js, totals)
        parts.append(
            totals.join(div, keys, "left")
            .select(*keys, F.lit("categorical").alias("kind"), "psi", F.lit(1.0).alias("ks_p"), "js",
                    F.lit(0.0).alias("out_of_range_share"),
                    F.try_divide(F.col("rows") - F.col("nonnull"), F.col("rows")).alias("null_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _frame(values: "DataFrame | ValueCounts | CategoryCounts") -> DataFrame:
    return values if isinstance(values, DataFrame) else values.all_counts


def _strict_mean(c: str) -> Column:
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def risk_summary(report: DataFrame, group_cols: list[str],
                 weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """``(group..., mean_psi, max_psi, mean_js, mean_ks_p, drift_risk_score)``.

    The means cover every feature; a null metric anywhere makes its mean (and the
    score) null rather than being skipped. The score is
    ``w_psi*mean_psi + w_js*mean_js + w_ks*(1 - mean_ks_p)``, not capped.
    """
    w_psi, w_js, w_ks = weights
    agg = report.groupBy(*group_cols).agg(
        _strict_mean("psi").alias("mean_psi"),
        F.when(F.count("psi") == F.count(F.lit(1)), F.max("psi")).alias("max_psi"),
        _strict_mean("js").alias("mean_js"),
        _strict_mean("ks_p").alias("mean_ks_p"))
    score = (F.lit(w_psi) * F.col("mean_psi") + F.lit(w_js) * F.col("mean_js")
             + F.lit(w_ks) * (F.lit(1.0) - F.col("mean_ks_p")))
    return agg.withColumn("drift_risk_score", score)
