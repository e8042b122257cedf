"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1 that follows from its code point. An n-gram is
the product of its letters' vectors, each rotated by its place, so that the order counts. A
text is the sum of its n-grams' vectors, and so is a language: the sum over its labelled
texts. A text gets the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
# Languages a profile table may hold; it is sent to every task, so its size must be bounded.
MAX_LANGUAGES = 2000
_CODES = 0x110000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, 0 where it is no letter."""
    table = np.zeros(_CODES, dtype=np.uint32)
    for code in range(_CODES):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@lru_cache(maxsize=65536)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.RandomState(code).randint(0, 2, dimensions).astype(np.int8) * 2 - 1


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed 21 bits a letter, and their counts.

    Whatever lies between two words counts as one blank; n-grams of blanks alone don't occur.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _letters()[codes]
    padded = np.zeros(len(letters) + 2, dtype=np.uint32)
    padded[1:-1] = letters
    keep = np.ones(len(padded), dtype=bool)
    keep[1:] = (padded[1:] != 0) | (padded[:-1] != 0)
    line = padded[keep].astype(np.uint64)
    if len(line) < NGRAM:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    packed = np.zeros(len(line) - NGRAM + 1, dtype=np.uint64)
    for place in range(NGRAM):
        packed = (packed << np.uint64(21)) | line[place:len(line) - NGRAM + 1 + place]
    return np.unique(packed, return_counts=True)


class _GramVectors:
    """Vectors of n-grams, kept for the frequent case that the next text has the same ones."""

    def __init__(self, dimensions: int, most: int = 40_000) -> None:
        self.dimensions, self.most = dimensions, most
        self.vectors = np.empty((most, dimensions), dtype=np.float32)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def _add(self, new: np.ndarray) -> None:
        slots = np.arange(len(self.keys), len(self.keys) + len(new))
        self.vectors[slots] = self._build(new)
        at = np.searchsorted(self.keys, new)
        self.keys, self.slots = np.insert(self.keys, at, new), np.insert(self.slots, at, slots)

    def _build(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones((len(keys), self.dimensions), dtype=np.int8)
        for place in range(NGRAM):
            codes = ((keys >> np.uint64(21 * (NGRAM - 1 - place))) & np.uint64(0x1FFFFF)).astype(np.int64)
            distinct, at = np.unique(codes, return_inverse=True)
            table = np.stack([np.roll(_letter_vector(int(c), self.dimensions), place) for c in distinct])
            out *= table[at]
        return out

    def bundle(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the n-grams' vectors, each as often as it is counted."""
        total = np.zeros(self.dimensions)
        for start in range(0, len(keys), 8192):
            part = keys[start:start + 8192]
            new = part[~self._known(part)]
            if len(self.keys) + len(new) > self.most:
                self._forget()
                new = part
            if len(new):
                self._add(new)
            rows = self.slots[np.searchsorted(self.keys, part)]
            total += counts[start:start + 8192].astype(np.float32) @ self.vectors[rows]
        return total


def language_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The vector of each language in ``lang_col``, learnt from all rows that have one.

    Each text counts with the direction of its vector, so long texts don't outweigh short
    ones. Sums are kept in whole millionths: their order can't change the result. Raises
    when there are more than :data:`MAX_LANGUAGES` languages.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, sums = _GramVectors(dimensions), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                vector = grams.bundle(*_grams(text))
                if length := np.linalg.norm(vector):
                    scaled = np.rint(vector / length * 1e6).astype(np.int64)
                    sums[lang] = sums.get(lang, 0) + scaled
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "total": total})

    sums = (labelled.where(F.col(lang_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInPandas(add_up, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("v"))
            .select("lang", "v.total").limit(MAX_LANGUAGES + 1).collect())
    if len(sums) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang_col}")
    return {row["lang"]: np.array(row["total"], dtype=float) for row in sorted(sums)}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` as a column ``row`` (all its columns) with ``lang_pred`` and ``score``.

    ``score`` is the cosine, from 0 to 1. A null text, one without letters, and any text when
    there are no profiles get ``und`` and 0. Of languages that tie, the first by name wins.
    """
    names = sorted(profiles)
    dimensions = len(profiles[names[0]]) if names else DIMENSIONS
    table = np.array([profiles[n] for n in names]).reshape(len(names), dimensions)
    table = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams = _GramVectors(dimensions)
        for texts in batches:
            out = []
            for text in texts:
                vector = grams.bundle(*_grams(text))
                length = np.linalg.norm(vector)
                if not length or not names:
                    out.append((UNKNOWN, 0.0))
                    continue
                cosines = table @ vector / length
                best = int(np.argmax(cosines))
                out.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # Declared nondeterministic so that a later filter on the result can't make it run twice.
    return rows.withColumn("_found", predict.asNondeterministic()(F.col("row")[text_col])).select("row", "_found.*")
