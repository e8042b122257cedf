"""Removal of long passages that occur more than once, byte for byte.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere else, in the
same document or in another. Comparing every start with every other would move each text
hundreds of times over, so the work is narrowed down in three exact steps.

1. Each start has an anchor: the smallest hash of 16 bytes within the first ``SPREAD`` starts
   after it. Equal strings have equal anchors, and all strings of one anchor share a core of
   bytes. Starts whose core occurs once are settled: nothing repeats there.
2. Neighbouring starts with one anchor form a stretch. When a whole stretch occurs again, so
   does every string in it.
3. Of the other stretches the bytes themselves are brought together by core, one copy of each,
   and their strings are compared position by position. A core with very many stretches, such as
   one of a passage that many texts quote amid words of their own, is spread over all tasks: they
   only name the strings by hashes, which are then counted like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import durable, packed

LENGTH = 400
# Starts among which an anchor is chosen, a power of two; with 16 more it must fit into the length.
SPREAD = 256
_PLACE = np.uint64((1 << 31) - 1)
# Stretches of one core that are compared in one task at most.
CROWDED = 1024
# Stretches whose bytes are handled at a time, about.
_BATCH = 4096
_BASE = 0x5851F42D4C957F2D
_COMPARED = "f1 long, f2 long, skip int, run int, crowded boolean, core long, name long"


def stretches(text: bytes, length: int = LENGTH, spread: int = SPREAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor of each stretch of a text."""
    none = np.zeros(0, dtype=np.int64)
    if len(text) < length:
        return none, none, none
    words = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
    keys = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    # The low bits hold the place, so the first of equal hashes is the smallest.
    keys = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64)
    step = 1
    while step < spread:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    anchor = (keys[:len(text) - length + 1] & _PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    return first, np.diff(np.append(first, len(anchor))), anchor[first]


def _window_hashes(texts: list[bytes], counts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the first ``counts`` strings of ``length`` bytes of each text, one after the other."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    values = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)[data]
    powers = np.full(len(data) + 1, np.uint64(_BASE))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers[:-1], dtype=np.uint64)])
    begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
    at = np.repeat(begins - np.cumsum(np.append(0, counts[:-1])), counts) + np.arange(counts.sum())
    # Scaling each difference up to one common power, and that down to 1, makes equal strings equal anywhere.
    return (sums[at + length] - sums[at]) * powers[len(data) - at] * np.uint64(pow(_BASE, -len(data), 1 << 64))


def _repeated_starts(table: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of starts, within each stretch that occurs once, whose strings occur in another one."""
    counts = table["starts"].to_numpy().astype(np.int64)
    _, at, times = np.unique(_window_hashes(list(table["bytes"]), counts, length), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(table)), counts)
    again = (times[at] > 1) & (table["times"].to_numpy()[owner] == 1)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hits = np.flatnonzero(again)
    opens = np.ones(len(hits), dtype=bool)
    opens[1:] = (np.diff(hits) > 1) | (np.diff(owner[hits]) > 0)
    closes = np.append(opens[1:], True)[:len(hits)]
    rows = owner[hits[opens]]
    return pd.DataFrame({"f1": table["f1"].to_numpy()[rows], "f2": table["f2"].to_numpy()[rows],
                         "skip": place[hits[opens]], "run": place[hits[closes]] - place[hits[opens]] + 1,
                         "crowded": False, "core": 0, "name": 0})


def _named_starts(table: pd.DataFrame, length: int) -> pd.DataFrame:
    """Every start with a hash of its string; ``run`` is 0 in stretches that occur again as a whole."""
    counts = table["starts"].to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(table)), counts)
    return pd.DataFrame({"f1": table["f1"].to_numpy()[owner], "f2": table["f2"].to_numpy()[owner],
                         "skip": np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts),
                         "run": (table["times"].to_numpy() == 1).astype(np.int32)[owner], "crowded": True,
                         "core": table["core"].to_numpy()[owner],
                         "name": _window_hashes(list(table["bytes"]), counts, length).view(np.int64)})


def _compare(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Handles a partition sorted by core in pieces that don't cut through one core's rows.

    Rows of crowded cores are taken as they come.
    """
    held = None
    for batch in batches:
        crowded = batch[batch["crowded"]]
        for start in range(0, len(crowded), _BATCH):
            yield _named_starts(crowded.iloc[start:start + _BATCH], length)
        batch = batch[~batch["crowded"]]
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) >= _BATCH:
            cores = held["core"].to_numpy()
            end = int(np.searchsorted(cores, cores[-1]))
            for start, stop in _pieces(cores[:end]):
                yield _repeated_starts(held.iloc[start:stop], length)
            held = held.iloc[end:]
    if held is not None and len(held):
        for start, stop in _pieces(held["core"].to_numpy()):
            yield _repeated_starts(held.iloc[start:stop], length)


def _pieces(cores: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(cores):
        stop = int(np.searchsorted(cores, cores[min(start + _BATCH, len(cores)) - 1], side="right"))
        yield start, stop
        start = stop


def _dealt(parts: DataFrame) -> DataFrame:
    """``parts`` with each core in one task, except for crowded ones, which are spread over all."""
    return parts.repartition(F.when(F.col("crowded"), F.col("f1")).otherwise(F.col("core"))).sortWithinPartitions("core")


def _counted_starts(named: DataFrame) -> DataFrame:
    """Runs of starts whose strings occur more than once, from the rows of :func:`_named_starts`."""
    again = named.groupBy("core", "name").agg(F.count("*").alias("times")).where("times > 1")
    starts = (named.where("run = 1").join(again, ["core", "name"], "left_semi")
              .groupBy("f1", "f2").agg(F.sort_array(F.collect_list("skip")).alias("at")))
    opens = F.filter("at", lambda x, i: (i == 0) | (F.get("at", i - 1) < x - 1))
    closes = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) > x + 1))
    runs = F.explode(F.arrays_zip(opens.alias("first"), closes.alias("last"))).alias("x")
    return starts.select("f1", "f2", runs).select(
        "f1", "f2", F.col("x.first").alias("skip"), (F.col("x.last") - F.col("x.first") + 1).alias("run"))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` as a column ``row`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    Texts are taken as UTF-8; a null text is empty. Rows that are equal throughout count as
    so many documents, so all of their longer passages go. Strings are judged on the texts as
    they came in, not on what is left of others.
    """
    spread = SPREAD
    while spread + 16 > length:
        spread //= 2
    core_size = length - spread + 1

    def find_cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["bytes"]:
                found += [xxhash.xxh3_64_intdigest(text[a:a + core_size]) for a in stretches(text, length, spread)[2].tolist()]
            yield pd.DataFrame({"core": np.array(found, dtype=np.uint64).view(np.int64)})

    def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cores, digests, firsts, starts, owners = [], [], [], [], []
            for i, text in enumerate(batch["bytes"]):
                first, count, anchor = stretches(text, length, spread)
                cores += [xxhash.xxh3_64_intdigest(text[a:a + core_size]) for a in anchor.tolist()]
                digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
                firsts.append(first)
                starts.append(count)
                owners.append(np.full(len(first), i))
            if cores:
                owner = np.concatenate(owners)
                pair = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
                yield pd.DataFrame({
                    "key1": batch["key1"].to_numpy()[owner], "key2": batch["key2"].to_numpy()[owner],
                    "first": np.concatenate(firsts), "starts": np.concatenate(starts),
                    "core": np.array(cores, dtype=np.uint64).view(np.int64), "f1": pair[:, 0], "f2": pair[:, 1]})

    def binary(text: Column) -> Column:
        return F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))

    texts = packed(docs).select("key1", "key2", binary(F.col("row")[text_col]).alias("bytes"))
    repeated = (texts.select("bytes").mapInPandas(find_cores, "core long")
                .groupBy("core").count().where("count > 1").select("core"))
    found = durable(texts.mapInPandas(find_stretches, "key1 long, key2 long, first int, starts int, core long, f1 long, f2 long")
                    .join(repeated, "core", "left_semi"))

    distinct = durable(found.groupBy("core", "f1", "f2").agg(
        F.count("*").alias("times"), F.min(F.struct("key1", "key2", "first", "starts")).alias("at")))
    whole = distinct.where("times > 1").select("f1", "f2", F.lit(0).alias("skip"), F.lit(None).cast("int").alias("run"))
    mixed = distinct.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select(
        "core", (F.col("n") > CROWDED).alias("crowded"))
    wanted = (distinct.join(mixed, "core").groupBy("at.key1", "at.key2")
              .agg(F.collect_list(F.struct("core", "crowded", "f1", "f2", "times", "at.first", "at.starts")).alias("s")))
    parts = (texts.join(wanted, ["key1", "key2"]).dropDuplicates(["key1", "key2"])
             .select("bytes", F.explode("s").alias("s"))
             .select("s.core", "s.crowded", "s.f1", "s.f2", "s.times", "s.starts",
                     F.expr(f"substring(bytes, s.first + 1, s.starts + {length - 1})").alias("bytes")))
    compared = durable(_dealt(parts).mapInPandas(lambda b: _compare(b, length), _COMPARED))
    partial = (compared.where("not crowded").select("f1", "f2", "skip", "run")
               .unionByName(_counted_starts(compared.where("crowded"))))
    spans = (found.join(whole.unionByName(partial), ["f1", "f2"])
             .groupBy("key1", "key2").agg(F.collect_list(F.struct(
                 (F.col("first") + F.col("skip")).alias("start"),
                 (F.col("first") + F.col("skip") + F.coalesce("run", "starts") + (length - 1)).alias("end"))).alias("spans")))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            if found is None:
                out.append((0, 0, text))
                continue
            change = np.zeros(len(text) + 1, dtype=np.int32)
            for span in found:
                change[span["start"]] += 1
                change[span["end"]] -= 1
            gone = np.cumsum(change)[:-1] > 0
            runs = int(gone[0]) + int(np.count_nonzero(~gone[:-1] & gone[1:]))
            out.append((int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    text = binary(F.col("row")[text_col])
    return (packed(docs).join(spans, ["key1", "key2"], "left")
            .select("row", F.length(text).cast("long").alias("n_bytes"), cut(text, F.col("spans")).alias("c"))
            .select("row", "n_bytes", "c.*"))
