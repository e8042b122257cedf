"""The documents that share the rarest words with each of a set of queries (items).

Only an item's own terms can score, so a document matters by how often it holds these terms and
by its length. Documents that agree in both form a class: identical copies do, and so do
many different texts that hold few terms of the items. Classes are found by their hash and
verified by comparing the counts themselves, and each is scored once for all items. Of each
class the documents with the smallest ids stand for it, as many as a result can hold.

Scores are whole numbers throughout, so they don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import durable
from driftwatch.operators.ranking import running_sum

# Terms of items that are searched for in one pass over the documents, about: their table goes to every task.
ITEM_TERMS = 200_000
# Additions that a task prepares at a time.
_ADDITIONS = 2_000_000
# Letters, digits and everything beyond ASCII make up terms; capital A to Z become small letters.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class ItemTerms:
    """The terms of a block of items: ``counts`` has (item, term) pairs with the term's count in the item.

    Pairs are sorted by term; those of term t are ``begins[t]`` to ``begins[t + 1]``.
    """

    ids: list
    vocabulary: dict[bytes, int]
    begins: np.ndarray
    items: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: list) -> "ItemTerms":
        vocabulary: dict[bytes, int] = {}
        pairs = []
        for i, row in enumerate(rows):
            for term, count in Counter(terms_of(row["text"])).items():
                pairs.append((vocabulary.setdefault(term, len(vocabulary)), i, count))
        table = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 3)
        begins = np.searchsorted(table[:, 0], np.arange(len(vocabulary) + 1))
        return cls([row["id"] for row in rows], vocabulary, begins, table[:, 1], table[:, 2])


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, length, bag)`` of the documents with any term; ``bag`` packs (term, count) pairs sorted by term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("length long, bag binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        number = shared.value.get
        lengths, bags = [], []
        for text in texts:
            terms = terms_of(text)
            found = Counter(map(number, terms))
            found.pop(None, None)
            lengths.append(len(terms))
            bags.append(np.array(sorted(found.items()), dtype=np.int32).tobytes())
        return pd.DataFrame({"length": lengths, "bag": bags})

    return docs.select("id", count(F.encode("text", "UTF-8")).alias("c")).select("id", "c.*").where("length > 0")


def _pairs(bags: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bag's number, the term and the count of every pair in ``bags``."""
    sizes = bags.str.len().to_numpy(dtype=np.int64) // 8
    pairs = np.frombuffer(b"".join(bags), dtype=np.int32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def _corpus_counts(counted: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Number of documents, of all their terms, and of documents with each term of the items."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(terms + 2, dtype=np.int64)
        for batch in batches:
            sums[:terms] += np.bincount(_pairs(batch["bag"])[1], minlength=terms)
            sums[terms:] += len(batch), batch["length"].sum()
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"term": at, "n": sums[at]})

    sums = np.zeros(terms + 2, dtype=np.int64)
    for row in counted.mapInPandas(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row["term"]] = row["n"]
    return int(sums[terms]), int(sums[terms + 1]), sums[:terms]


def _best_classes(classes: DataFrame, items: ItemTerms, weights: np.ndarray, k: int) -> DataFrame:
    """``(item, score, ids)``: the ``k`` best classes of each item in each partition, equal scores by first id."""
    n_items = len(items.ids)
    shared = classes.sparkSession.sparkContext.broadcast((items.begins, items.items, items.counts * np.repeat(
        weights, np.diff(items.begins))))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begins, item_of, weight_of = shared.value
        best = None
        bar = np.zeros(n_items, dtype=np.int64)
        for batch in batches:
            row, term, times = _pairs(batch["bag"])
            value = 1_000_000_000 * times // (1000 * times + 8 * batch["m"].to_numpy()[row])
            fan = np.diff(begins)[term]
            ends = np.cumsum(np.bincount(row, weights=fan, minlength=len(batch)).astype(np.int64) + n_items)
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + _ADDITIONS, side="right")))
                a, b = np.searchsorted(row, [start, stop])
                repeat = fan[a:b]
                at = np.repeat(begins[term[a:b]] - (np.cumsum(repeat) - repeat), repeat) + np.arange(repeat.sum())
                sums = np.zeros((stop - start) * n_items, dtype=np.int64)
                np.add.at(sums, np.repeat((row[a:b] - start) * n_items, repeat) + item_of[at],
                          np.repeat(value[a:b], repeat) * weight_of[at])
                where, item = np.nonzero(sums.reshape(-1, n_items) >= np.maximum(bar, 1))
                found = pd.DataFrame({"item": item, "score": sums[where * n_items + item],
                                      "ids": batch["ids"].to_numpy()[start + where],
                                      "first": batch["first"].to_numpy()[start + where]})
                best = (found if best is None else pd.concat([best, found])).sort_values(
                    ["item", "score", "first"], ascending=[True, False, True]).groupby("item").head(k)
                # A class that scores less than an item's k-th best can't be among its results.
                last = best.groupby("item")["score"].agg(["size", "min"])
                last = last[last["size"] == k]
                bar[last.index] = last["min"]
                start = stop
        if best is not None and len(best):
            yield best[["item", "score", "ids"]]

    return classes.mapInPandas(score, "item long, score long, ids array<long>")


def _search_block(docs: DataFrame, items: ItemTerms, k: int) -> DataFrame:
    counted = durable(_term_counts(docs, items.vocabulary))
    n_docs, n_terms, holding = _corpus_counts(counted, len(items.vocabulary))
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    size = F.expr(f"25 + (cast(75 * length as decimal(19)) * cast({n_docs} as decimal(19))) div {max(n_terms, 1)}")
    members = Window.partitionBy("key", "bag", "m").orderBy("id")
    classes = (counted.where((F.length("bag") > 0) & F.col("id").isNotNull()).select("id", "bag", size.alias("m"))
               .withColumn("key", F.xxhash64("bag", "m"))
               .withColumn("place", F.row_number().over(members)).where(F.col("place") <= k)
               .groupBy("key", "bag", "m").agg(F.sort_array(F.collect_list("id")).alias("ids"))
               .select("bag", "m", "ids", F.element_at("ids", 1).alias("first")))
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")

    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("ids")[0])
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
    return (_best_classes(classes, items, weights, k)
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("item", "score", F.explode("ids").alias("doc_id"))
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest scores above 0 for each item.

    Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased. With
    N documents that hold a term, of which df hold this one, it weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A document of relative length ``m`` (25 and 75 for an average one) adds for each of the
    item's terms, repeats included, the weight times ``10^9 * tf div (1000 * tf + 8m)``.
    Equal scores rank by id.

    Null texts hold no term. A document without an id counts in the statistics but is never
    listed. Rows of ``items`` that are equal count once; different texts under one id are items
    of their own. Items are searched for in blocks of about :data:`ITEM_TERMS` terms, each against all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = (items.select(F.col(item_id_col).cast("long").alias("id"), F.encode(F.col(item_text_col), "UTF-8").alias("text"))
              .where("text is not null").distinct().withColumn("size", F.length("text") / 2 + 1))
    blocks = durable(running_sum(wanted, [], ["id", "text"], "size", "upto", None)
                     .select("id", "text", F.floor(F.col("upto") / ITEM_TERMS).alias("block")))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for row in blocks.select("block").distinct().orderBy("block").collect():
        block = ItemTerms.of(blocks.where(F.col("block") == row["block"]).orderBy("id", "text").collect())
        if block.vocabulary:
            found = found.unionByName(_search_block(docs, block, k))
    return found
