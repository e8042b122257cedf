"""Which settings the churn model should have, and which customer attributes it relies on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions.keyed_random import uniform_py
from driftwatch.operators import evaluate as ev
from driftwatch.operators.models import ChurnModel, next_version, publish
from driftwatch.operators.prepare import LABEL, Vocabulary
from driftwatch.operators.sampling import dense_index, keyed_rows
from driftwatch.plans import churn_drift
from driftwatch.plans.modeling import customer_splits, saved_churn_model
from driftwatch.session import fresh_path
from driftwatch.sources.sinks import write_and_read
from driftwatch.sources.tables import NUMERIC_FEATURES

DEPTHS = (3, 5)
TREE_COUNTS = (10, 20)


def cross_validate(rows: DataFrame, keys: list[str], folds: int = 3, depths: tuple[int, ...] = DEPTHS,
                   tree_counts: tuple[int, ...] = TREE_COUNTS, seed: int = 42, given: list[str] | None = None) -> DataFrame:
    """``(fold, max_depth, n_trees, auc)``: how well models of the other folds' rows rank those of each fold.

    Rows with one ``customerID`` share a fold, so a model never meets a copy of a row that it is
    judged on. One fit with the most trees serves all smaller tree counts. ``auc`` is null where a fold
    has one class only; a fold that holds all rows or none is left out. With ``given``, ``indicators`` is an
    array of the indicators of these names instead of a map.
    """
    spark = rows.sparkSession
    rows = write_and_read(spark, rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "customerID"), F.lit(folds)).cast("int")),
                          fresh_path(spark, "churn", "folds"))
    filled = [r["fold"] for r in rows.select("fold").distinct().collect()]
    scored = [ChurnModel.fit(rows.where(F.col("fold") != fold), NUMERIC_FEATURES, keys, max_iter=max(tree_counts), max_depth=depth, given=given)
              .score_by_size(rows.where(F.col("fold") == fold), ["fold", LABEL], list(tree_counts), given)
              .withColumn("max_depth", F.lit(depth))
              for fold in sorted(filled) for depth in depths if len(filled) > 1]
    if not scored:
        return spark.createDataFrame([], "fold int, max_depth int, n_trees int, auc double")
    return ev.roc_auc(reduce(DataFrame.unionByName, scored), ["fold", "max_depth", "n_trees"], label=LABEL, score="margin")


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    """The folder of all versions of the tuned churn model for this data."""
    return churn_drift.folder_path(spark, data_dir, "models", "churn-tuned")


def tune_churn_model(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Mean AUC of each pair of tree settings over the folds of the train split; the best one is ``chosen``.

    Equal settings are decided by fewer trees, then by the smaller depth. The model fitted with the chosen
    ones on the whole train split is saved with them, apart from the model in use.
    """
    vocab, splits = customer_splits(spark, data_dir, listed=True)
    keys = vocab.keys()
    train = splits.where(F.col("split") == "train")
    means = {(r["max_depth"], r["n_trees"]): r["auc"] for r in cross_validate(train, keys, folds, given=keys)
             .groupBy("max_depth", "n_trees").agg(F.avg("auc").alias("auc")).collect()}
    settings = [(depth, trees) for trees in sorted(TREE_COUNTS) for depth in sorted(DEPTHS)]
    best = max(settings, key=lambda s: -1.0 if means.get(s) is None else means[s])
    table = spark.createDataFrame([(*s, means.get(s), s == best) for s in settings],
                                  "max_depth int, n_trees int, mean_auc double, chosen boolean")
    path = next_version(spark, tuned_model_path(spark, data_dir))
    ChurnModel.fit(train, NUMERIC_FEATURES, keys, max_iter=best[1], max_depth=best[0], given=keys).save(spark, path)
    table = write_and_read(spark, table, f"{path}/settings")
    publish(spark, path)
    return table


def feature_reliance(model: ChurnModel, rows: DataFrame, vocab: Vocabulary, shuffles: int = 5, seed: int = 42) -> DataFrame:
    """``(rank, column_name, auc, shuffled_auc, auc_loss)``: what the model loses when a column is shuffled.

    The rows are put into one random order. In each shuffle a row takes the column's value from the row a
    random distance further on, so every value, nulls included, is used once, and one join serves all
    columns. A text column's indicators move together. Without rows of both classes the AUCs are null.
    """
    spark = rows.sparkSession
    keys = vocab.keys()
    # A text column's indicators stand side by side: from one place up to another.
    places_of, start = {}, 0
    for column, levels in zip(vocab.columns, vocab.levels):
        places_of[column] = (start, start + len(levels[1:]))
        start = places_of[column][1]
    columns = places_of | {name: (0, 0) for name in NUMERIC_FEATURES}
    # Maps can't be grouped, and copies of a row are told apart by grouping, so indicators travel as a list.
    flat = rows.select("customerID", LABEL, *NUMERIC_FEATURES, F.array(*[F.col("indicators")[k] for k in keys]).alias("flags"))
    order = write_and_read(spark, dense_index(keyed_rows(flat, ["customerID"], seed, "reliance")).select(
        "_idx", LABEL, F.struct(*NUMERIC_FEATURES, "flags").alias("own")), fresh_path(spark, "churn", "shuffled"))
    n = order.count()
    steps = [1 + int(uniform_py(seed, "reliance-step", i) * (n - 1)) for i in range(shuffles)] if n > 1 else [0] * shuffles
    places = F.explode(F.array(*[F.struct(F.lit(i).alias("shuffle"), F.pmod(F.col("_idx") - F.lit(step), F.lit(max(n, 1))).alias("_idx"))
                                 for i, step in enumerate(steps)]))
    donors = order.select(places.alias("to"), F.col("own").alias("other")).select("to.*", "other")

    def move(name: str, start: int, end: int):
        return F.struct(F.lit(name).alias("column_name"), F.lit(start).alias("start"), F.lit(end).alias("end"))

    moved = F.explode(F.array(*[move(name, *held) for name, held in columns.items()]))
    pairs = order.join(donors, "_idx").select("shuffle", LABEL, "own", "other", moved.alias("moved"))
    # The untouched rows are scored in the same way, as shuffle -1 of no column.
    untouched = order.select(F.lit(-1).alias("shuffle"), LABEL, "own", F.col("own").alias("other"), move("", 0, 0).alias("moved"))
    both = pairs.unionByName(untouched)
    flags = F.concat(F.slice("own.flags", F.lit(1), F.col("moved.start")),
                     F.slice("other.flags", F.col("moved.start") + 1, F.col("moved.end") - F.col("moved.start")),
                     F.slice("own.flags", F.col("moved.end") + 1, F.lit(len(keys))))
    mixed = both.select(
        "shuffle", "moved.column_name", LABEL,
        *[F.when(F.col("moved.column_name") == f, F.col(f"other.{f}")).otherwise(F.col(f"own.{f}")).alias(f) for f in NUMERIC_FEATURES],
        flags.alias("indicators"))
    scored = model.score(mixed, keep=["shuffle", "column_name", LABEL], given=keys)
    aucs = write_and_read(spark, ev.roc_auc(scored, ["shuffle", "column_name"], label=LABEL, score="probability"),
                          fresh_path(spark, "churn", "shuffled_auc"))
    whole = next((r["auc"] for r in aucs.where("shuffle = -1").collect()), None)
    auc = F.lit(whole).cast("double")
    # The mean of the differences is exactly 0 for a column that the model never uses.
    losses = aucs.where("shuffle >= 0").groupBy("column_name").agg(F.avg(auc - F.col("auc")).alias("auc_loss"))
    names = spark.createDataFrame([(name,) for name in columns], "column_name string")
    # One row per customer attribute, so the global window is small.
    place = F.row_number().over(Window.orderBy(F.col("auc_loss").desc_nulls_last(), "column_name"))
    return names.join(losses, "column_name", "left").select(
        place.alias("rank"), "column_name", auc.alias("auc"), (auc - F.col("auc_loss")).alias("shuffled_auc"), "auc_loss")


def rank_feature_reliance(spark: SparkSession, data_dir: str, shuffles: int = 5) -> DataFrame:
    """Customer attributes by the AUC that the saved churn model loses on the test split without them."""
    model = saved_churn_model(spark, data_dir)
    vocab, splits = customer_splits(spark, data_dir)
    return feature_reliance(model, splits.where(F.col("split") == "test"), vocab, shuffles)
