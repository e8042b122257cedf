"""Spans that the fixed rules miss, and texts with very many matches. All addresses and numbers are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from driftwatch.llm import personal_data


def test_other_ways_of_writing_are_learnt(spark):
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = []
    for i in range(400):
        texts += [f"write to user{i}.{digits(2)}@host{i % 7}.example or call me", f"phone: +49 {digits(3)} {digits(7)} at noon",
                  f"invoice {digits(9)} of lot {digits(8)}", f"the sign {digits(2)}@{digits(3)} stands for a price"]
    hidden = {len(texts): "write to jane.doe(at)host.example soon", len(texts) + 1: "phone: 030 555 1234 at noon",
              len(texts) + 2: "order 030 555 1234 at noon", len(texts) + 3: "meet me (at) noon"}
    docs = spark.createDataFrame(list(enumerate([*texts, *hidden.values()])), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    added = {i: [hidden[i][s["start"]:s["end"]] for s in found[i]["spans"]] for i in hidden}
    assert list(added.values()) == [["jane.doe(at)host.example"], ["030 555 1234"], [], []]
    # Numbers and signs that are no personal data stay as they are.
    assert not [texts[i] for i in range(len(texts)) if i % 4 > 1 and found[i]["spans"]]


def test_overlaps_are_those_of_all_pairs(spark):
    rng = random.Random(6)
    span = lambda: (start := rng.randrange(60), rng.randrange(4), start + rng.randrange(1, 9))
    rows = [(node, [span() for _ in range(rng.randrange(6))], [span() for _ in range(rng.randrange(6))]) for node in range(60)]
    kind = "array<struct<start int, kind int, end int>>"
    found = personal_data._compared(spark.createDataFrame(rows, f"node long, base {kind}, proposed {kind}"))
    expected = []
    for node, base, proposed in rows:
        for start, k, end in proposed:
            met = [b for b in base if b[0] < end and start < b[2]]
            expected.append((node, start, k, end, bool(met), any(b[1] == k for b in met)))
    columns = found.select("node", "start", "kind", "end", "overlaps", "confirmed")
    assert sorted(map(tuple, columns.collect())) == sorted(expected)


def test_every_judged_proposal_is_learnt_from(spark):
    n = 30_000
    proposals = spark.range(n).select(
        F.col("id").alias("node"), F.lit(0).alias("kind"), (F.col("id") % 3 == 0).alias("confirmed"),
        *[F.lit(1.0).alias(f) for f in personal_data._FEATURES if f != "length"], (F.col("id") % 5).cast("double").alias("length"))
    lessons = personal_data._lessons(proposals).collect()
    assert sum(r["n"] for r in lessons) == n and sum(r["n"] * r["label"] for r in lessons) == n / 3
    assert len(lessons) == 5 * 2 * 2


def test_a_text_with_very_many_addresses(spark):
    n = 40_000
    docs = spark.createDataFrame([(1, "ab@host.example " * n), (2, "none")], "doc_id long, text string")
    found = {r["doc_id"]: r["base"] for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[1]] == [(16 * i, 0, 16 * i + 15) for i in range(n)] and found[2] == []
