"""Licence signatures: places against a plain count, and notices of texts that are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from driftwatch.llm.license_rules import all_rules
from driftwatch.llm.licenses import PHRASES, find_notices, scan_licenses


def plain_places(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", ["mit"]),
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
    ("the GNU Lesser General Public License, version 2.1", ["gpl", "lgpl-2.1"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc-4.0"]),
    ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa-3.0"]),
    ("MIT License or BSD 3-Clause", ["bsd-3-clause", "mit"]),
    ("© 2020. All rights reserved.", ["reserved"]),
    ("Er kam mit der Lizenz im Hemd; a license to drive, in general.", []),
    ("The apache helicopter and the public were mit uns.", []),
    (None, []), ("", []),
])
def test_labels(text, labels):
    found = find_notices(text and text.encode())
    assert found[3] == labels
    assert (found[4] > 0) == bool(labels)


def test_every_licence_is_found_by_its_tag():
    for rule in all_rules():
        if b"spdx" in rule.keywords:
            assert rule.label in find_notices(f"x SPDX-License-Identifier: {rule.label} y".encode())[3], rule.label


def test_places_match_a_plain_count(spark):
    rng = random.Random(5)
    words = ["cc", "by", "CC BY", "cc-by", "general public license", "All Rights Reserved!", "all rights", "reserved", "é", "x1", "K"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([0, 1, 5, 40]))) for _ in range(80)]
    texts += [None, "all rights reserved " * 20_000, "all rights reserved"]
    rows = spark.createDataFrame([(i, t, "other", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, row string, score double")
    found = {r["row"]["doc_id"]: r for r in scan_licenses(rows).collect()}
    for i, text in enumerate(texts):
        assert (found[i]["n_words"], [tuple(p)[::-1] for p in found[i]["places"]]) == plain_places(text), text
        assert {p["label"] for p in found[i]["places"]} <= set(found[i]["labels"])
    assert scan_licenses(rows.limit(0)).count() == 0
