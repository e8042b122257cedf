"""How document filters interact: what each removes in every order in which they can run.

A document fails some of the filters, so it belongs to one of 2^n cells (a bit for each filter
that it fails). Everything that an order of filters does follows from the sizes of these cells:
the documents left after some filters are those of the cells without any of these bits. The
sets of filters are walked in Gray-code order, in which neighbours differ in one filter. A
cell's counter holds how many active filters it fails; only when it leaves or reaches zero does
the running number of survivors change. The survivors of all 2^n sets are stored, and a step of
an order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
# The filter that drops repeated texts; unlike the others it depends on the other documents.
COPY = "E"
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself, each with the condition for failing it.

    A: under 100 words. B: fewer than 80% of the words are distinct. C: over 10% of the characters
    are capital letters A to Z. D: the text holds one of ``#$%&*|``. A null text is an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 10 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def survivor_states(cells: np.ndarray, filters: int) -> np.ndarray:
    """Documents left under each set of active filters.

    ``cells`` has a row for each combination of failed filters, as bits, and any number of
    columns of counts; so has the result, by the set of active filters.
    """
    failed = np.arange(1 << filters)
    active_failures = np.zeros(1 << filters, dtype=np.int64)
    states = np.empty_like(cells)
    left = cells.sum(axis=0)
    states[0] = left
    active = 0
    for i in range(1, 1 << filters):
        toggled = (i & -i).bit_length() - 1
        active ^= 1 << toggled
        hit = (failed >> toggled & 1).astype(bool)
        if active >> toggled & 1:
            left = left - cells[hit & (active_failures == 0)].sum(axis=0)
            active_failures[hit] += 1
        else:
            active_failures[hit] -= 1
            left = left + cells[hit & (active_failures == 0)].sum(axis=0)
        states[active] = left
    return states


def order_steps(part: str, cells: np.ndarray, names: str) -> pd.DataFrame:
    """One row for every order of the filters and every step of it, from the cells of one part.

    ``cells`` counts the documents, the good ones and the toxic ones.
    """
    n = len(names)
    states = survivor_states(cells, n)
    everything = (1 << n) - 1
    failing = [int((states[0] - states[1 << f])[0]) for f in range(n)]
    alone = [int((states[everything ^ 1 << f] - states[everything])[0]) for f in range(n)]
    # Each set of earlier filters comes first in so many orders.
    shapley = [sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int((states[s] - states[s | 1 << f])[0])
                   for s in range(1 << n) if not s >> f & 1) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        active = 0
        for step, f in enumerate(order, 1):
            removed, good, toxic = (int(x) for x in states[active] - states[active | 1 << f])
            active |= 1 << f
            rows.append((part, "".join(names[i] for i in order), step, int(states[active][0]), removed,
                         failing[f] - removed, alone[f], good, toxic, shapley[f]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang", label_id_col: str = "doc_id") -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by the filters that they fail, as bits in the order A to E.

    A document fails E when a smaller id has the same text. Only checksums of the texts are
    compared, and equal ones are counted before they move, so a text that a third of all
    documents share stays spread over all tasks. Rows with one id and text fail E together or not at
    all; a row without an id fails it when any row with an id has its text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failures = text_failures(F.col(text_col))
    own_bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    judged = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.xxhash64(text).alias("text1"), F.xxhash64(F.lit("second"), text).alias("text2"),
                         own_bits.alias("failed"))
    marks = labels.groupBy(F.col(label_id_col).alias("id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    kind = ["text1", "text2", "part", "failed", "good", "toxic"]
    counted = (judged.join(marks, "id", "left").fillna(0, ["good", "toxic"])
               .groupBy("id", *kind).agg(F.count("*").alias("n"))
               # Of each kind, the smallest id and how many rows have it: all other rows are copies.
               .groupBy(*kind).agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "n")).alias("first"),
                                   F.sum("n").alias("n")))
    # A text has at most four kinds in each part, so a window holds few rows however many copies there are.
    least = F.min(F.struct("first.none", "first.id")).over(Window.partitionBy("text1", "text2"))
    originals = F.when(F.struct("first.none", "first.id").eqNullSafe(F.col("least")), F.col("first.n")).otherwise(0)
    copy_bit = 1 << len(failures)
    cells = F.explode(F.array(F.struct(F.col("failed"), originals.alias("n")),
                              F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - originals).alias("n"))))
    return (counted.withColumn("least", least).select("part", "good", "toxic", cells.alias("cell"))
            .groupBy("part", "cell.failed").agg(
                F.sum("cell.n").alias("n"), F.sum(F.col("cell.n") * F.col("good")).alias("good"),
                F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """What each filter removes at every step of every order, for each part of the documents.

    ``labels`` marks documents as good (``quality`` 1) or toxic (``toxic`` 1); others are neither.
    Columns: ``part`` (empty for null), ``filter_order``, ``step`` from 1, and long counts within the
    part: ``kept`` after the step; ``removed`` by it; ``redundant``: failing its filter but gone
    before; ``unique_fails``: failing its filter alone; ``good_lost`` and ``toxic_lost`` among the
    removed; ``shapley``: what its filter removes, summed over all orders. An empty table gives no
    rows. ``columns`` are those of :func:`failure_cells`.
    """
    names = "".join([*text_failures(F.lit("")), COPY])

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 3), dtype=np.int64)
        table[cells["failed"].to_numpy()] = cells[["n", "good", "toxic"]].to_numpy()
        return order_steps(cells["part"].iloc[0], table, names)

    return failure_cells(docs, labels, **columns).groupBy("part").applyInPandas(audit, STEPS)
