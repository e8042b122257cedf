"""Ranked search, against scores worked out for every document over small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from driftwatch.llm import lexical_search
from driftwatch.llm.lexical_search import search_documents

DOCS = "doc_id long, text string, item_id long, score int, ids string"
ITEMS = "item_id long, text string, doc_id long"


def _terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k=10):
    terms = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    terms = [(doc_id, tf) for doc_id, tf in terms if tf]
    n_docs, n_terms = len(terms), sum(sum(tf.values()) for _, tf in terms)
    holding = Counter(t for _, tf in terms for t in tf)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, tf in terms:
            m = 25 + (75 * sum(tf.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in _terms(text) if t in tf)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def _check(spark, docs, items, k):
    found = search_documents(spark.createDataFrame([(*d, 1, 2, "x") for d in docs], DOCS),
                             spark.createDataFrame([(*i, 3) for i in items], ITEMS), k)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_search(docs, items, k))


def _tables():
    rng = random.Random(4)
    words = [f"t{int(rng.expovariate(0.05))}" for _ in range(400)] + ["É", "é", "K", "Ab", "aB", "naïve"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.choice([1, 3, 30, 80]))) for _ in range(150)]
    texts += [None, "", "--", "t1"] + texts[:3] * 15
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, "t1 t1 t2")]
    return [(i * 11 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[0])], items


def test_results_match_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_ADDITIONS", 500)
    docs, items = _tables()
    _check(spark, docs, items, 10)


def test_items_in_many_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 100)
    docs, items = _tables()
    _check(spark, docs, items[:6], 3)


def test_empty_tables(spark):
    _check(spark, [], [(1, "a")], 10)
    _check(spark, [(1, "a")], [], 10)
    _check(spark, [(1, "b"), (2, None)], [(1, "a")], 10)
