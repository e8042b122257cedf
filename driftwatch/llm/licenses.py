"""Licences and rights notices in texts, found by ordered signatures.

A text is read as its words. Signatures are tried only where one of their keywords occurs, which
leaves most texts without any search. Where several match, an earlier one suppresses those that
lie within its words: "lesser general public license" is not also a general public license.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.license_rules import Rule, all_rules

# Phrases whose every occurrence is reported, whatever else is found there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Small letters, digits and everything beyond ASCII make up words, after A to Z became small letters.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FOUND = ("n_words long, places array<struct<label string, first_word long>>, "
         "notices array<struct<label string, first_word long, last_word long>>, labels array<string>, score double")


@cache
def _rules() -> tuple[list[Rule], dict[bytes, list[int]]]:
    rules = all_rules()
    by_keyword: dict[bytes, list[int]] = {}
    for i, rule in enumerate(rules):
        for word in rule.keywords:
            by_keyword.setdefault(word, []).append(i)
    return rules, by_keyword


@cache
def _phrases() -> list[tuple[frozenset[bytes], re.Pattern[bytes], str]]:
    return [(frozenset(phrase.encode().split()), re.compile(f"(?= {phrase} )".encode()), label)
            for phrase, label in PHRASES.items()]


def find_notices(text: bytes | None) -> tuple[int, list, list, list[str], float]:
    """Number of words, places of :data:`PHRASES`, notices that no earlier one covers, labels and score of a text."""
    words = (text or b"").translate(_WORD_BYTES).split()
    rules, by_keyword = _rules()
    known = set(words)
    line, begins = b"", None
    places, matches = [], []
    for needed, pattern, label in _phrases():
        if needed <= known:
            line = line or b" " + b" ".join(words) + b" "
            places += [(m.start(), label) for m in pattern.finditer(line)]
    for i in sorted({i for word in known & by_keyword.keys() for i in by_keyword[word]}):
        line = line or b" " + b" ".join(words) + b" "
        matches += [(m.start(), m.end(), i) for m in rules[i].pattern.finditer(line)]
    if not places and not matches:
        return len(words), [], [], [], 0.0
    begins = np.cumsum([0] + [len(w) + 1 for w in words])

    def word_at(position: int) -> int:
        return int(np.searchsorted(begins, position, side="right")) - 1

    kept = _uncovered(matches)
    score = max((rules[i].confidence for _, _, i in kept), default=0.5)
    labels = {label for _, label in places} | {rules[i].label for _, _, i in kept}
    return (len(words), [{"label": label, "first_word": word_at(at)} for at, label in sorted(places)],
            [{"label": rules[i].label, "first_word": word_at(a), "last_word": word_at(b - 1)} for a, b, i in kept],
            sorted(labels), score)


def _uncovered(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The matches (begin, end, rule) that don't lie within one of an earlier rule, by begin."""
    kept = []
    # From left to right, long ones first: only matches that begin no later can cover one.
    open_matches: list[tuple[int, int, int]] = []
    for match in sorted(matches, key=lambda m: (m[0], -m[1], m[2])):
        begin, end, rule = match
        open_matches = [m for m in open_matches if m[1] > begin]
        if not any(m[1] >= end and m[2] <= rule for m in open_matches):
            kept.append(match)
        open_matches.append(match)
    return kept


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a column ``row``, with the licences and rights notices of each whole text.

    ``n_words``: its words. ``places``: every occurrence of :data:`PHRASES`, by the number of its first
    word, from 0. ``notices``: matches of the signatures with their first and last word. ``labels``: the
    labels of both, sorted. ``score``: 0 without any, else the confidence of the surest. A null text is an empty one.
    """
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_notices(t) for t in texts], columns=["n_words", "places", "notices", "labels", "score"])

    columns = F.struct(*[docs[c] for c in docs.columns])
    return docs.select(columns.alias("row"), scan(F.encode(docs[text_col], "UTF-8")).alias("c")).select("row", "c.*")
