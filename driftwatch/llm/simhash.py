"""Near-duplicate documents by SimHash fingerprints of word shingles.

A document's fingerprint has a bit set when more than half of its shingle hashes have it.
Two documents link when their fingerprints differ in at most ``max_distance`` bits. To find
those links without comparing all pairs, a fingerprint is cut into so few segments that at
least one segment of a linked pair differs in at most one bit. Every segment is indexed once
for each of its bits with that bit left out, so that such a pair meets in an equality bucket,
where the whole fingerprints are compared.

Only distinct fingerprints are linked, so copies cost one row however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import connected_components, durable, packed, star_edges

SEED = 42
# Fingerprints that one task compares with each other; larger buckets are dealt out as pairs of blocks.
BLOCK = 8192
# Largest number of rows that a table of crowded buckets may have to be sent to every executor.
BROADCAST_ROWS = 100_000


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Column form of :func:`text_fingerprint`."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return compute(text)


def _linked(run: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``run`` numbers, reduced to one link a fingerprint."""
    left, right, held = [], [], 0
    last = np.searchsorted(run, run, side="right")
    at = np.arange(len(run))
    step = 1
    while len(at := at[at + step < last[at]]):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance
        left.append(prints[at[near]])
        right.append(prints[at[near] + step])
        held += int(near.sum())
        if held > 2_000_000:
            a, b = star_edges(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
        step += 1
    return star_edges(np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits."""
    segments = max_distance // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks, slots = [], []
    for s in range(segments):
        mask = ((1 << bounds[s + 1]) - 1) ^ ((1 << bounds[s]) - 1)
        masks.append(mask)
        slots += [(s, mask & ~(1 << bit)) for bit in range(bounds[s], bounds[s + 1])]

    def signed(value: int) -> Column:
        return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")

    def under(mask: int) -> Column:
        return F.col("fingerprint").bitwiseAND(signed(mask))

    # A bucket holds at most two values of its segment, so the crowded ones follow from a
    # count of segment values, which is far smaller than a count of buckets.
    crowded = (prints.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), under(m).alias("part")) for s, m in enumerate(masks)])).alias("x"))
        .groupBy("x.segment", "x.part").count().where(F.col("count") > BLOCK // 2))
    crowded = durable(crowded.select(F.explode(F.array(*[
        F.when(F.col("segment") == s, F.struct(F.lit(i).alias("slot"), F.col("part").bitwiseAND(signed(m)).alias("value"),
                                               F.col("count"))) for i, (s, m) in enumerate(slots)])).alias("x"))
        .where("x is not null").groupBy("x.slot", "x.value").agg(F.sum("x.count").alias("n"))
        .select("slot", "value", F.ceil(F.col("n") / BLOCK + 1).cast("int").alias("blocks")))
    n_crowded = crowded.count()

    index = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), under(m).alias("value")) for i, (_, m) in enumerate(slots)])).alias("x")
    ).select("fingerprint", "x.slot", "x.value")
    if n_crowded:
        if n_crowded <= BROADCAST_ROWS:
            crowded = F.broadcast(crowded)
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        index = (index.join(crowded, ["slot", "value"], "left")
                 .withColumn("own", F.coalesce(own, F.lit(0)))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - 1)))
                 .select("fingerprint", "slot", "value", F.least("own", "other").alias("i"),
                         F.greatest("own", "other").alias("j")))
    else:
        index = index.withColumns({"i": F.lit(0), "j": F.lit(0)})
    keys = ["slot", "value", "i", "j"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            changed = np.zeros(len(rows), dtype=bool)
            for key in keys:
                values = rows[key].to_numpy()
                changed[1:] |= values[1:] != values[:-1]
            run = np.cumsum(changed)
            begins = int(np.searchsorted(run, run[-1])) if len(run) else 0
            a, b = _linked(run[:begins], rows["fingerprint"].to_numpy()[:begins], max_distance)
            yield pd.DataFrame({"a": a, "b": b})
            rest = rows.iloc[begins:]
        if rest is not None and len(rest):
            a, b = _linked(np.zeros(len(rest), dtype=int), rest["fingerprint"].to_numpy(), max_distance)
            yield pd.DataFrame({"a": a, "b": b})

    return index.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def fingerprint_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Every distinct ``fingerprint`` with the ``root`` fingerprint of its group."""
    distinct = durable(prints.select("fingerprint").distinct())
    found = connected_components(fingerprint_links(distinct, max_distance))
    return distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    A null text counts as empty; texts without words have fingerprint zero and link with
    each other. A document without an id is grouped like any other but never names a group
    unless no member has an id. Repeated rows stay repeated.
    """
    prints = durable(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fingerprint")))
    groups = fingerprint_groups(prints, max_distance)
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = durable(firsts.join(groups, "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Rows without an id come last; rows with equal ids are told apart by their content, and of
    rows that are equal throughout one stays. All columns are returned as they came.
    """
    rows = packed(docs).withColumn("fingerprint", fingerprint(F.col("row")[text_col], words))
    order = F.struct(F.col("row")[id_col].isNull().alias("none"), F.col("row")[id_col].alias("id"), "key1", "key2")
    firsts = durable(rows.groupBy("fingerprint").agg(F.min(order).alias("first")))
    kept = (firsts.join(fingerprint_groups(firsts, max_distance), "fingerprint")
            .groupBy("root").agg(F.min("first").alias("first")).select("first.key1", "first.key2"))
    return (packed(docs).join(kept, ["key1", "key2"], "left_semi")
            .dropDuplicates(["key1", "key2"]).select("row.*"))
