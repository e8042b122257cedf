"""The filter audit, against filters that are run one after the other over small rows made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from driftwatch.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, good int, id long, n long"
LABELS = "doc_id long, quality int, toxic int"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(docs, labels):
    """``docs``: (doc_id, text, lang); ``labels``: doc_id to (quality, toxic)."""
    smallest = {}
    for doc_id, text, _ in docs:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))

    def fails(doc, name):
        doc_id, text, _ = doc
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": smallest[text] < doc_id}[name]

    out = {}
    for part in {lang or "" for _, _, lang in docs}:
        inside = [(doc, frozenset(f for f in "ABCDE" if fails(doc, f))) for doc in docs if (doc[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, f in enumerate(order, 1):
                gone = [doc for doc, failed in left if f in failed]
                left = [(doc, failed) for doc, failed in left if f not in failed]
                marks = [labels.get(doc[0], (None, None)) for doc in gone]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failed for _, failed in inside) - len(gone),
                    sum(failed == {f} for _, failed in inside), sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks), (total, f)]
    return {key: [*row, total[f]] for key, (*row, (total, f)) in out.items()}


def _found(rows):
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in rows.collect()}


def test_every_order_matches_filters_run_in_turn(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        vocabulary = rng.choice([60, 5000])
        words = [rng.choice(["w", "W", "Wé"]) + str(rng.randrange(vocabulary)) for _ in range(rng.choice([20, 99, 100, 140]))]
        texts.append(rng.choice([" ", "\t", "  ", "\x0b"]).join(words) + rng.choice(["", "", " %", "\n"]))
    texts += [None, "", " ", "A"] + rng.choices(texts, k=40) + texts[:1] * 20
    docs = [(i * 7 % 1009, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    labels = {doc[0]: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for doc in docs[::2]}
    found = audit_filters(spark.createDataFrame([(*doc, 5, 6, 7) for doc in docs], DOCS),
                          spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS))
    assert _found(found) == plain_audit(docs, labels)


def test_repeated_ids_fail_together_and_missing_ids_are_copies(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = [(1, text, "en", 0, 0, 0)] * 3 + [(2, text, "en", 0, 0, 0), (None, text, "en", 0, 0, 0), (None, text + " x", "en", 0, 0, 0)]
    found = _found(audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, 1, 0), (1, 1, 0)], LABELS)))
    assert found["en", "EABCD", 1] == [4, 2, 0, 2, 0, 0, 240]


def test_an_empty_table_has_no_parts(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
