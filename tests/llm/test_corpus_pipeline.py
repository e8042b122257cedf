"""The whole corpus pipeline, over documents that are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from driftwatch.llm import pieces


def test_decisions_of_all_stages_take_effect(spark, tmp_path):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), pieces.MODEL_FILE)):
        pytest.skip("TOKENIZER_DIR names no folder with the model")
    rng = random.Random(13)

    def text(words):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))

    shared = text(12)
    clean = [text(60) for _ in range(12)]
    texts = clean + [clean[0], "123 456 !!!", None, f"{text(40)}\n{shared}", f"{text(40)}\n{shared}"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    found = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found.setdefault(row["doc_id"], row["token_ids"])
    codec = pieces.PieceCodec(pieces.read_model())
    # The copy, the text without letters and the empty one are gone; a repeated line stays once.
    assert not {12, 13, 14} & found.keys() and found.keys() <= set(range(17))
    assert all(codec.decode(ids) == texts[i] for i, ids in found.items() if i < 16)
    assert 16 not in found or codec.decode(found[16]) == texts[16].split("\n")[0]
    assert len(found) >= 10
