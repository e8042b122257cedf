"""Helpers shared by the operators: durable cuts of a plan and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import storage_root


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder.

    Later reads survive lost executors, and Spark removes the files once the frame is
    no longer used (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def packed(df: DataFrame) -> DataFrame:
    """``df`` as columns ``row`` (a struct of all its columns), ``key1`` and ``key2``.

    The keys are two hashes of the whole row. Keeping the row in one struct lets an operator
    add columns of its own without clashing with any name in ``df``; ``select("row.*")``
    brings the columns back.
    """
    columns = [df[c] for c in df.columns]
    return df.select(F.struct(*columns).alias("row"), F.xxhash64(*columns).alias("key1"),
                     F.xxhash64(F.lit("second"), *columns).alias("key2"))


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the given links with the smallest node it reaches through them.

    However many links come in, at most one goes out for each node.
    """
    if not len(left):
        return left, right
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label, new.copy())
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns ``a`` and ``b``) that is not
    the smallest of its component; ``component`` is that smallest node.

    Alternates the large-star and small-star steps, which end in a number of rounds that
    grows with the logarithm of the graph. A node with very many links is only ever
    aggregated (combined before the shuffle) and joined, never gathered in one task.
    """
    current = durable(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct())
        current = durable(small)
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == mark:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = state
