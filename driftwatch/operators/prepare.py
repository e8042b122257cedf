"""Cleaning, encoding and splitting of customer tables.

A raw customer row becomes a prepared row: the 0/1 ``churn`` label, four
numeric features as doubles, and one boolean indicator per categorical level
held in the ``indicators`` map. The indicator vocabulary is fitted once on the
baseline and stored, so every later table gets exactly the same keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions import cleaning
from driftwatch.functions.keyed_random import uniform
from driftwatch.operators import drift
from driftwatch.operators.ranking import number_copies, row_hash, running_sum, stored_rows
from driftwatch.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_FEATURES, require_columns

LABEL = "churn"


# --------------------------------------------------------------------------- vocabulary

def vocabulary_table(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Distinct non-null values of each categorical column, sorted by code point.

    Columns: column, value, position (0-based), kept (false for position 0),
    output_column ('{column}_{value}' when kept).
    """
    levels = (df.select(*columns)
              .unpivot([], columns, "column", "value")
              .where(F.col("value").isNotNull())
              .distinct())
    order = Window.partitionBy("column").orderBy("value")
    return (levels.withColumn("position", (F.row_number().over(order) - 1).cast("int"))
            .withColumn("kept", F.col("position") > 0)
            .withColumn("output_column",
                        F.when(F.col("kept"), F.concat_ws("_", "column", "value"))))


@dataclass(frozen=True)
class Vocabulary:
    """Sorted levels of every categorical column; the first level of each is dropped."""

    columns: tuple[str, ...]
    levels: tuple[tuple[str, ...], ...]

    @classmethod
    def from_table(cls, table: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> "Vocabulary":
        rows = table.select("column", "value", "position").collect()
        by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
        for r in rows:
            by_col.setdefault(r["column"], []).append((r["position"], r["value"]))
        return cls(tuple(columns), tuple(tuple(v for _, v in sorted(by_col[c])) for c in columns))

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> "Vocabulary":
        return cls.from_table(vocabulary_table(df, columns), columns)

    def entries(self) -> list[tuple[str, str, str]]:
        """(column, level, key) of every kept level, in column then level order."""
        return [(c, level, f"{c}_{level}")
                for c, lv in zip(self.columns, self.levels) for level in lv[1:]]

    def keys(self) -> list[str]:
        return [key for _, _, key in self.entries()]

    def indicator_map(self) -> Column:
        """``map<string, boolean>`` of every kept level; null and unseen levels are false."""
        pairs: list[Column] = []
        for column, level, key in self.entries():
            pairs.append(F.lit(key))
            pairs.append(F.coalesce(F.col(column).eqNullSafe(F.lit(level)), F.lit(False)))
        if not pairs:
            return F.create_map().cast("map<string,boolean>")
        return F.create_map(*pairs)

    def indicator_list(self) -> Column:
        """The indicators of :meth:`indicator_map` as an array in the order of :meth:`keys`.

        Rows that are scored are made faster this way; for single indicators take the map.
        """
        def compared(column: str, levels: tuple[str, ...]) -> Column:
            return F.transform(F.array(*[F.lit(level) for level in levels]), lambda level: F.col(column).eqNullSafe(level))

        kept = [compared(column, levels[1:]) for column, levels in zip(self.columns, self.levels) if len(levels) > 1]
        return F.concat(*kept) if kept else F.array().cast("array<boolean>")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, v, i, i > 0, f"{c}_{v}" if i > 0 else None)
                for c, lv in zip(self.columns, self.levels) for i, v in enumerate(lv)]
        return spark.createDataFrame(
            rows, "column string, value string, position int, kept boolean, output_column string")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: list[str] = CATEGORICAL_COLUMNS) -> "Vocabulary":
        return cls.from_table(spark.read.parquet(path), columns)


# --------------------------------------------------------------------------- preparation

def prepare_customers(df: DataFrame, vocabulary: Vocabulary, keep_columns: list[str] = ("customerID",),
                      label_col: str = "Churn", unknown_label_null: bool = False,
                      indicators: Column | None = None) -> DataFrame:
    """Clean and encode raw customer rows.

    ``churn`` is 1 for a stripped ``Yes`` and 0 otherwise (null as well, unless
    ``unknown_label_null``, where a null label stays null). TotalCharges texts
    become numbers (junk and blanks 0); the other numeric features become
    doubles with NaN as null. A baseline column missing from ``df`` is an error.
    ``indicators`` is the vocabulary's map unless another form of it is given.
    """
    require_columns(df, [*keep_columns, label_col, *NUMERIC_FEATURES, *vocabulary.columns],
                    "customer table")
    label = (cleaning.encode_known_label if unknown_label_null else cleaning.encode_label)(F.col(label_col))
    return df.select(
        *keep_columns,
        label.alias(LABEL),
        cleaning.to_double(F.col("SeniorCitizen")).alias("SeniorCitizen"),
        cleaning.to_double(F.col("tenure")).alias("tenure"),
        cleaning.to_double(F.col("MonthlyCharges")).alias("MonthlyCharges"),
        cleaning.parse_decimal(F.col("TotalCharges")).alias("TotalCharges"),
        (vocabulary.indicator_map() if indicators is None else indicators).alias("indicators"),
    )


def customer_counts(raw: DataFrame, group_cols: list[str], numeric: bool = True, categorical: bool = True) -> DataFrame:
    """Counts of every value of raw customer rows, as :func:`drift.column_counts` gives them, in one pass."""
    rows = prepare_customers(raw, Vocabulary((), ()), keep_columns=[*group_cols, *CATEGORICAL_COLUMNS])
    return drift.column_counts(rows, group_cols, NUMERIC_FEATURES if numeric else [],
                               CATEGORICAL_COLUMNS if categorical else [])


def split_counts(counts: DataFrame, levels: DataFrame,
                 group_cols: list[str]) -> tuple[drift.ValueCounts, drift.CategoryCounts]:
    """The numbers' and the indicators' part of stored :func:`customer_counts`.

    ``levels`` is the stored vocabulary; each of its kept levels gives one indicator.
    """
    is_number = F.col("feature").isin(NUMERIC_FEATURES)
    numbers = counts.where(is_number).select(*group_cols, "feature", "x", "cnt")
    texts = counts.where(~is_number).select(*group_cols, "feature", "category", "cnt")
    return drift.ValueCounts(numbers), drift.level_counts(texts, levels.where("kept"), group_cols)


def unmapped_label_count(df: DataFrame, label_col: str = "Churn") -> int:
    """Rows whose label is neither ``Yes`` nor ``No`` after stripping (null included)."""
    return df.where(~cleaning.label_is_mapped(F.col(label_col))).count()


def indicator_columns(df: DataFrame, keys: list[str], map_col: str = "indicators") -> list[Column]:
    """The indicator map's entries as separate boolean columns."""
    return [F.col(map_col)[k].alias(k) for k in keys]


# --------------------------------------------------------------------------- splitting

def largest_remainder(total: int, class_counts: dict, cut: int) -> dict:
    """Share ``cut`` rows among classes in proportion to ``class_counts``, by largest remainder."""
    if total == 0:
        return {c: 0 for c in class_counts}
    exact = {c: cut * n / total for c, n in class_counts.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    left = cut - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - base[c]), str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def split_quotas(class_counts: dict, test_size: float = 0.2, val_size: float = 0.2) -> dict:
    """Per-class row counts of the test, validation and train cuts.

    Test takes ``ceil(test_size * N)`` rows; validation takes
    ``ceil(val_size / (1 - test_size) * rest)`` of the rest; train keeps the others.
    """
    total = sum(class_counts.values())
    n_test = math.ceil(test_size * total)
    test = largest_remainder(total, class_counts, n_test)
    rest = {c: class_counts[c] - test[c] for c in class_counts}
    n_rest = total - n_test
    n_val = math.ceil(round(val_size / (1.0 - test_size), 12) * n_rest)
    val = largest_remainder(n_rest, rest, n_val)
    train = {c: rest[c] - val[c] for c in class_counts}
    return {"test": test, "validation": val, "train": train}


def stratified_split(df: DataFrame, label_col: str = LABEL, key_cols: list[str] = ("customerID",),
                     test_size: float = 0.2, val_size: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` (train, validation, test) with exact stratified sizes.

    Rows are ordered within each class by a keyed uniform number of
    ``(key_cols, copy index)``, so the result is the same under any partitioning,
    and repeated rows are separate rows. ``df`` must hold only primitive columns
    (split the raw table, then prepare it). Only the ordering columns are ranked; the rows
    are then compared with the last one of each cut.
    """
    counts = {r[label_col]: r["count"] for r in df.groupBy(label_col).count().collect()}
    quotas = split_quotas(counts, test_size, val_size)
    numbered = number_copies(df)
    rows = stored_rows(numbered
                       .withColumn("_u", uniform(seed, "split", *[F.col(c) for c in key_cols], F.col("_copy")))
                       .withColumn("_h", row_hash(numbered)))
    order = ["_u", "_h", "_copy", "_row"]
    ends = {(c, name): quotas["test"][c] + (quotas["validation"][c] if name == "validation" else 0)
            for name in ("test", "validation") for c in counts}
    ranked = running_sum(rows.select(label_col, *order), [label_col], order, cum_col="_rank", total_col=None)
    last = {(r[label_col], r["_rank"]): r for r in ranked.where(F.col("_rank").isin(list(ends.values()))).collect()}
    split = F.lit("train")
    for name in ("validation", "test"):
        for c in counts:
            if end := last.get((c, ends[c, name])):
                upto = F.struct(*[F.lit(end[k]).cast(rows.schema[k].dataType).alias(k) for k in order])
                split = F.when(F.col(label_col).eqNullSafe(F.lit(c)) & (F.struct(*order) <= upto), F.lit(name)).otherwise(split)
    return rows.withColumn(split_col, split).drop(*order)
