"""Mixing sources to target weights by capped water-filling.

Each source should supply a share of the mix in proportion to its weight, but no document may
be repeated more than ``max_epochs`` times. Sources that would exceed that are clamped there
and what they can't supply goes to the others by weight, until no source is above its limit.
A source's target is then met with whole repetitions of all its documents and one fractional
repetition: the first part of its documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import durable, packed
from driftwatch.operators.ranking import number_copies

# A source's random order is cut into this many parts, so no task has to order a whole source.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, divided by blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``sources`` with a ``weight`` dealt out in turn, in code-point order with null last.

    ``sources`` has one row a source, so its ordering is a small job for one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, (turn % len(weights)).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` of each.

    Targets are ``weight`` times one common level, clamped at ``max_epochs`` times the
    source's size. A source of size or weight 0 gets 0. If all sources are clamped, the mix
    is smaller than ``total``.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    free_weight = sources.agg(F.sum("weight")).first()[0] or 0.0
    level = total / free_weight if free_weight else 0.0
    while True:
        clamped = F.col("weight") * F.lit(level) >= limit
        supplied, free_weight = sources.agg(F.sum(F.when(clamped, limit)),
                                            F.sum(F.when(~clamped, F.col("weight")))).first()
        if not free_weight:
            break
        new = (total - (supplied or 0.0)) / free_weight
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))


def _running_size(rows: DataFrame) -> DataFrame:
    """``rows`` with ``through``: the words of their source up to and with them, in random order.

    The order is cut into parts that are summed apart, so no task holds a whole source.
    """
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("source", "part").orderBy("order", "id", "size", "copy")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_run", F.sum("size").over(inside))
            .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
            .withColumn("through", F.col("before") + F.col("_run")).drop("_source", "_part", "before", "_run"))


def repetitions(docs: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Rows (id, source, size, copy) with the ``repeats`` that meet the targets.

    All documents of a source are repeated as often as its target allows in whole rounds. The
    rest is one fractional round: documents are taken in seeded random order as long as they
    fit, and the gap that stays before the first that doesn't is filled with small ones.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = (docs.join(targets.select(F.col("source").alias("_source"), "source_size", "target"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("whole", whole.cast("long"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("order", F.xxhash64(F.lit(seed), "id", "size", "copy"))
            .withColumn("part", F.shiftrightunsigned("order", 64 - PARTS.bit_length() + 1)))
    first = durable(_running_size(rows))
    fits = F.col("through") <= F.col("rest")
    gaps = first.groupBy("source").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0))).alias("gap"))
    others = first.where(~fits).join(gaps.withColumnRenamed("source", "_source"),
                                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "through")
    small = (F.col("size") > 0) & (F.col("size") <= F.col("gap") / 4)
    filled = F.col("through") - F.col("size") / 2 <= F.col("gap")
    out = ["id", "source", "size", "copy", "source_size", "target"]
    return (first.where(fits).select(*out, (F.col("whole") + 1).alias("repeats"))
            .unionByName(others.where(~small).select(*out, F.col("whole").alias("repeats")))
            .unionByName(_running_size(others.where(small)).select(
                *out, (F.col("whole") + filled.cast("long")).alias("repeats"))))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: float = 3.0, seed: int = 42) -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target, repeats.

    The size of a document is its number of words; the mix is as large as all documents
    together. A null source is a source of its own. Rows that are equal in id, source and
    size are numbered, so each has its own chance. An empty table gives an empty result.
    """
    sizes = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                        word_count(docs[text_col]).alias("size"))
    return _plan(durable(number_copies(durable(sizes), "copy")), weights, max_epochs, seed)


def _plan(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float, seed: int) -> DataFrame:
    sources = durable(cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    return repetitions(sizes, water_fill(sources, total, max_epochs), seed)


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: float = 3.0, seed: int = 42) -> DataFrame:
    """The mixed documents, each row as often as the mix takes it, with all its columns.

    Rows that are equal throughout share their repetitions: together they come as often as
    each of them was drawn.
    """
    keyed = packed(docs)
    sizes = keyed.select(F.struct("key1", "key2").alias("id"), F.col("row")[source_col].alias("source"),
                         word_count(F.col("row")[text_col]).alias("size"))
    plan = _plan(durable(number_copies(durable(sizes), "copy")), weights, max_epochs, seed)
    drawn = (plan.groupBy("id").agg(F.sum("repeats").alias("repeats"), F.count("*").alias("rows"))
             .where("repeats > 0").select("id.key1", "id.key2", "repeats", "rows"))
    joined = keyed.join(drawn, ["key1", "key2"])
    single = joined.where("rows = 1")
    repeated = joined.where("rows > 1").dropDuplicates(["key1", "key2"])
    return (single.unionByName(repeated)
            .withColumn("_again", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select("row.*"))
