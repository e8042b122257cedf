"""Removal of repeated runs of lines across documents.

Every document is a sequence of line identities, and every line starts a suffix of its document. The
suffixes are sorted by prefix doubling: first by one line, then by two, by four and so on, each time by
the ranks of the two halves. Only suffixes that share their first lines with another go on, so the work
shrinks from step to step.

Suffixes that begin with the same run of lines are neighbours in that order; they form an interval with
the run as their common prefix. All members but the first in the order of documents are later copies,
and there the run is deleted. A maximal repeated run, one that can't be made longer without losing an
occurrence, may be of any length, but need not be sorted at full length: it is covered by its shortest
parts that have enough characters themselves. One part starts at each line and goes on until it has
enough, another ends at each line and starts as late as it can. Where a part begins and ends depends on
nothing but its own lines, so copies of a run have the same parts, and a part that occurred before lies
in a run that did.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import durable, packed
from driftwatch.operators.ranking import running_sum

MIN_CHARS = 40


def _lines(rows: DataFrame, text: Column) -> DataFrame:
    """One row per line that isn't blank: its place among those lines, and its identity in two halves."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("half1"), F.xxhash64(F.lit("line"), line).alias("half2"),
        F.length(F.trim(line)).alias("chars")))
    return rows.select("doc", F.posexplode(F.filter(lines, lambda x: x["chars"] > 0)).alias("place", "x")).select(
        "doc", "place", "x.*")


def _ranked(runs: DataFrame) -> DataFrame:
    """The runs that occur more than once, with a rank in the order of their halves; equal runs rank equal."""
    halves = ["half1", "half2"]
    again = runs.groupBy(*halves).agg(F.count("*").alias("times")).where("times > 1")
    ranks = running_sum(again, [], halves, "times", "rank", None).drop("times")
    return runs.join(ranks, halves).select("doc", "place", "chars", "rank")


def suffix_ranks(lines: DataFrame, min_chars: int) -> list[DataFrame]:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines: ``doc``, ``place``, ``chars`` and ``rank``.

    Each table holds the suffixes that share so many lines with another. ``chars`` counts the characters
    of these lines. Runs of which both halves have ``min_chars`` characters lie in no shortest
    part and are left out, so the last table, an empty one, comes after a few steps.
    """
    levels = [durable(_ranked(lines).distinct())]
    while not levels[-1].isEmpty():
        half = levels[-1]
        after = half.select("doc", (F.col("place") - 2 ** (len(levels) - 1)).alias("place"),
                            F.col("chars").alias("chars2"), F.col("rank").alias("half2"))
        longer = half.withColumnRenamed("rank", "half1").join(after, ["doc", "place"]).where(F.least("chars", "chars2") < min_chars)
        levels.append(durable(_ranked(longer.withColumn("chars", F.col("chars") + F.col("chars2")))))
    return levels


def _shortest_parts(lines: DataFrame, min_chars: int) -> DataFrame:
    """Runs of neighbouring lines with ``min_chars`` characters that lose them without their last
    or without their first line: ``doc`` and the places ``start`` and ``stop``."""
    doc = Window.partitionBy("doc")
    lines = lines.withColumn("end", F.sum("chars").over(doc.orderBy("place"))).withColumn("begin", F.col("end") - F.col("chars"))
    # A line has a character at least, so these frames hold min_chars lines at most.
    from_here = doc.orderBy("begin").rangeBetween(0, max(min_chars, 1) - 1)
    up_to_here = doc.orderBy("end").rangeBetween(1 - max(min_chars, 1), 0)
    parts = lines.select("doc", "place", "begin", "end", F.last(F.struct("place", "end")).over(from_here).alias("last"),
                         F.first(F.struct("place", "begin")).over(up_to_here).alias("first"))
    # A part that is shortest from both sides is found twice.
    found = F.array(
        F.when(F.col("last.end") - F.col("begin") >= min_chars, F.struct(
            F.col("place").alias("start"), F.col("last.place").alias("stop"), (F.col("last.end") - F.col("begin")).alias("chars"))),
        F.when(F.col("end") - F.col("first.begin") >= min_chars, F.struct(
            F.col("first.place").alias("start"), F.col("place").alias("stop"), (F.col("end") - F.col("first.begin")).alias("chars"))))
    return parts.select("doc", F.explode(found).alias("part")).where("part is not null").select("doc", "part.start", "part.stop")


def repeated_lines(rows: DataFrame, text: Column, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines to delete: ``doc`` and ``place``, the line's number among those that aren't blank.

    ``rows`` has one row per document with a sortable ``doc``; the first occurrence is the one
    in the smallest ``doc``. A run counts when all its lines together hold at least
    ``min_chars`` characters, so short lines that recur by chance stay. Blank lines neither
    count nor break a run. A line may be returned more than once.
    """
    levels = suffix_ranks(_lines(rows, text), min_chars)
    ranks = reduce(DataFrame.unionByName, [
        level.select(F.lit(k).alias("level"), "doc", "place", "rank") for k, level in enumerate(levels)])
    # The first and the last 2^level lines of a part overlap or meet, so their ranks and its length tell it from others.
    size = F.col("stop") - F.col("start") + 1
    parts = _shortest_parts(levels[0], min_chars).select("doc", "start", "stop", size.alias("size"), (F.length(F.bin(size)) - 1).alias("level"))
    # A part with a line in it that occurs once has no such ranks and goes.
    tail = F.expr("stop + 1 - shiftleft(1, level)")
    parts = (parts.join(ranks.select("level", "doc", F.col("place").alias("start"), F.col("rank").alias("head")), ["level", "doc", "start"])
             .withColumn("place", tail).join(ranks.withColumnRenamed("rank", "tail"), ["level", "doc", "place"]))
    parts = durable(parts.select("doc", "start", "stop", "size", "head", "tail"))
    interval = ["size", "head", "tail"]
    first = (parts.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("first"), F.max(F.struct("doc", "start")).alias("final"))
             .where("first < final").drop("final"))
    return (parts.join(first, interval).where(F.struct("doc", "start") > F.col("first"))
            .select("doc", F.explode(F.sequence("start", "stop")).alias("place")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` as a column ``row`` with ``kept_text``, ``n_lines`` and ``n_removed``.

    Of every repeated run of lines the occurrence in the document with the smallest id stays
    (documents without an id come first) and the others are deleted. Rows that are equal
    throughout are one document delivered more than once: all of them get the same result. A
    null text stays null, with 0 lines.
    """
    text = F.col("row")[text_col]
    doc = F.struct(F.col("row")[id_col].alias("id"), "key1", "key2")
    places = repeated_lines(packed(docs).select(doc.alias("doc"), text.alias("text")), F.col("text"), min_chars)
    removed = places.groupBy("doc.key1", "doc.key2").agg(F.collect_set("place").alias("places"))
    lines = F.split(text, "\n")
    solid = F.filter(F.transform(lines, lambda line, i: F.when(F.length(F.trim(line)) > 0, i)), lambda i: i.isNotNull())
    # Exploding an array of one computes the lines once a row, after the texts have moved.
    joined = (packed(docs).join(removed, ["key1", "key2"], "left")
              .select("row", "places", F.explode(F.array(F.struct(lines.alias("lines"), solid.alias("solid")))).alias("x"))
              .select("row", "x.*", F.transform("places", lambda p: F.get("x.solid", p)).alias("gone")))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_join(F.transform(F.array_except(numbers, "gone"), lambda i: F.get("lines", i)), "\n")
    return joined.select(
        "row", F.when(F.col("gone").isNull(), text).otherwise(kept).alias("kept_text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with shortened texts; documents of which nothing but blanks is left are dropped."""
    found = dedup_lines(docs, id_col, text_col, min_chars)
    left = (F.col("n_removed") == 0) | (F.length(F.trim(F.regexp_replace("kept_text", r"\s+", " "))) > 0)
    return found.where(left).select(*[
        F.col("kept_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
