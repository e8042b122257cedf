"""Operators on texts, against plain versions over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from driftwatch.llm import language_id, lines, main_text, mixing, passages, personal_data, pieces, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint int"


def _docs(spark, texts, sources=None, langs=None):
    sources, langs = sources or [None] * len(texts), langs or [None] * len(texts)
    return spark.createDataFrame(
        [(i, t, lang, s, None, "other", 7) for i, (t, s, lang) in enumerate(zip(texts, sources, langs))], DOCS)


def _words(rng, n, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = [_words(rng, 120) for _ in range(12)]
    texts = base + [b.replace("w1 ", "w2 ", 1) for b in base] + base[:3] + [None, "", "  \t", "One", "one", "a b"]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = [int(found[i]["fingerprint"], 16) for i in range(len(texts))]
    assert [p - (1 << 64) if p >> 63 else p for p in prints] == [simhash.text_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if bin(p ^ q).count("1") <= 3) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    kept = simhash.keep_one_of_each_group(_docs(spark, texts))
    assert kept.columns == _docs(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [v | (1 << 40) for v in range(64)]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["root"] for r in simhash.fingerprint_groups(frame).collect()}
    assert roots == {min(values)}


def test_simhash_of_an_empty_table(spark):
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    vocabulary = {"aa": ["thera", "hono", "sith", "wen"], "bb": ["zugü", "keit", "schön", "pfad"]}
    langs = ["aa", "bb"] * 20
    texts = [" ".join(rng.choice(vocabulary[lang]) for _ in range(30)) for lang in langs]
    profiles = language_id.language_profiles(_docs(spark, texts, langs=langs))
    odd = [None, "", "12 34 !", "x" * 100_000]
    rows = language_id.identify_language(_docs(spark, texts[:4] + odd), profiles).orderBy("row.doc_id").collect()
    assert [r["lang_pred"] for r in rows[:7]] == langs[:4] + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_common_letters_have_unlike_vectors():
    grams = language_id._GramVectors(language_id.DIMENSIONS)
    vectors = np.array([grams.bundle(*language_id._grams(chr(0x4E00 + i) * 3)) for i in range(200)])
    cosines = np.corrcoef(vectors)[np.triu_indices(200, 1)]
    assert np.sqrt(np.mean(cosines ** 2)) < 0.037


def test_water_filling_clamps_and_shares_the_rest(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 1.0), ("c", 1000, 2.0), (None, 0, 1.0)],
                                    "source string, source_size long, weight double")
    targets = {r["source"]: r["target"] for r in mixing.water_fill(sources, 1110.0).collect()}
    assert targets["a"] == 30 and targets[None] == 0
    assert targets["b"] == pytest.approx(300) and targets["c"] == pytest.approx(780)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = [_words(rng, rng.randrange(1, 60)) for _ in range(600)] + [None, ""]
    sources = [rng.choice(["a", "b", None]) for _ in texts]
    docs = _docs(spark, texts, sources)
    plan = mixing.mixing_plan(docs)
    taken = {}
    for r in plan.collect():
        target, got = taken.get(r["source"], (r["target"], 0))
        taken[r["source"]] = (target, got + r["size"] * r["repeats"])
        assert 0 <= r["repeats"] <= 3
    assert plan.count() == len(texts)
    assert all(abs(got - target) <= 30 for target, got in taken.values())
    assert sorted(map(tuple, mixing.mixing_plan(docs).collect()), key=str) == sorted(map(tuple, plan.collect()), key=str)
    assert mixing.mix(docs).columns == docs.columns


@pytest.fixture(scope="module")
def model():
    try:
        return pieces.read_model()
    except (KeyError, FileNotFoundError):
        pytest.skip("TOKENIZER_DIR names no folder with the model")


def test_chunked_encoding_is_as_good_as_a_whole_search(spark, model):
    rng = random.Random(4)
    texts = [_words(rng, 400), "a" * 3000, "Größe ▁ 日本語 \x00\n\n  x " * 60, "", None, " ", "short one"]
    codec = pieces.PieceCodec(model, merges=False)
    rows = pieces.encode_texts(_docs(spark, texts), model, chunk_chars=200, merges=False).orderBy("row.doc_id").collect()
    for text, row in zip(texts, rows):
        assert codec.decode(row["token_ids"]) == text
        if text:
            best = codec._search(" " + text)
            assert codec.score_of[row["token_ids"]].sum() == pytest.approx(codec.score_of[best].sum())
    library = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x12\x02\x18\x01")
    assert rows[6]["token_ids"] == library.encode(texts[6])


def test_ids_of_a_merge_model_are_the_library_s_own(spark, model):
    rng = random.Random(12)
    texts = [_words(rng, 400), "ab" * 3000, "Größe 日本語 \x00\n\n  x " * 60, "internationalisation " * 50, "", None, " ", "short one",
             "x" * 199, "y" * 200, " ".join("z" * n for n in range(40))]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for chunk_chars in (200, 10_000):
        rows = pieces.encode_texts(_docs(spark, texts), model, chunk_chars=chunk_chars).orderBy("row.doc_id").collect()
        assert [r["token_ids"] for r in rows] == [None if t is None else library.encode(t) for t in texts]
    marked = pieces.encode_texts(_docs(spark, ["a ▁ b▁"]), model)
    assert marked.select(pieces.decode_ids(marked["token_ids"], model, spark)).first()[0] == "a ▁ b▁"


def test_repeated_runs_of_lines_stay_once(spark):
    long, run = "x" * 50, "first short line\nsecond short line\nthird line\nfourth"
    texts = [f"{long}\na", f"b\n{long}\n\nc", f"{run}\nd", f"e\n{run}", "a", None, "", f"{long}\na"]
    found = {r["row"]["doc_id"]: r for r in lines.dedup_lines(_docs(spark, texts)).collect()}
    assert [found[i]["kept_text"] for i in range(8)] == [
        f"{long}\na", "b\n\nc", f"{run}\nd", "e", "a", None, "", ""]
    left = lines.drop_repeated_lines(_docs(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_suffixes_rank_equal_when_they_share_their_first_lines(spark):
    rng = random.Random(7)
    texts = [[rng.choice("pqrs") * rng.choice([1, 1, 5]) for _ in range(rng.randrange(25))] for _ in range(20)]
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc long, text string")
    levels = lines.suffix_ranks(lines._lines(rows, F.col("text")), 40)
    assert levels[-1].isEmpty() and len(levels) > 3
    for k, level in enumerate(levels):
        size, places = 2 ** k, {}
        for i, text in enumerate(texts):
            for at in range(len(text) - size + 1):
                places.setdefault(tuple(text[at:at + size]), set()).add((i, at))
        found = {}
        for r in level.collect():
            found.setdefault(r["rank"], set()).add((r["doc"], r["place"]))
        assert sorted(map(sorted, found.values())) == sorted(sorted(p) for p in places.values() if len(p) > 1)


def test_lines_of_documents_without_an_id_and_of_an_empty_table(spark):
    run = "one two three four\nfive six seven eight nine ten"
    docs = _docs(spark, [run, f"a\n{run}", run])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") == 2, F.col("doc_id"))).withColumn("fingerprint", F.length("text"))
    found = lines.dedup_lines(docs).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 2, 2]
    assert next(r for r in found if r["row"]["doc_id"] == 2)["n_removed"] == 2
    assert lines.dedup_lines(_docs(spark, [])).count() == 0


def test_repeated_runs_of_any_length_match_all_runs(spark):
    rng = random.Random(6)
    words = [f"{i}" for i in range(60)]
    texts = ["\n".join(words), "start\n" + "\n".join(words) + "\nend", "a" * 22 + "\n" + "b" * 8 + "\n" + "c" * 18,
             "x\n" + "a" * 22 + "\n\n" + "b" * 8 + "\n" + "c" * 18 + "\ny"]
    texts += ["\n".join(rng.choice("pqr") * rng.choice([1, 9, 14, 45]) for _ in range(rng.randrange(30))) for _ in range(25)]
    split = [[line for line in t.split("\n") if line] for t in texts]
    seen, expected = set(), []
    for sequence in split:
        gone = set()
        for i in range(len(sequence)):
            runs = [tuple(sequence[i:j]) for j in range(i + 1, len(sequence) + 1)]
            for run in runs:
                if run in seen and sum(map(len, run)) >= 40:
                    gone.update(range(i, i + len(run)))
            seen.update(runs)
        expected.append([line for i, line in enumerate(sequence) if i not in gone])
    assert expected[1] == ["start", "end"] and expected[3] == ["x", "y"]
    found = {r["row"]["doc_id"]: r["kept_text"] for r in lines.dedup_lines(_docs(spark, texts)).collect()}
    assert [[line for line in found[i].split("\n") if line] for i in range(len(texts))] == expected


@pytest.mark.parametrize("crowded", [passages.CROWDED, 1])
def test_repeated_passages_match_all_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    rng = random.Random(5)
    size = 40
    passage = _words(rng, 40)
    texts = [_words(rng, 60) + passage, "é" + passage + _words(rng, 9), passage[5:90], "ab" * 60, "z" * 200, None, "",
             passage[:100] + "!" + passage[101:], passage[:100] + "!" + passage[101:]]
    raw = [(t or "").encode() for t in texts]
    starts = [t[i:i + size] for t in raw for i in range(len(t) - size + 1)]
    for row in passages.remove_repeated_passages(_docs(spark, texts), length=size).collect():
        text = raw[row["row"]["doc_id"]]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - size + 1):
            if starts.count(text[i:i + size]) > 1:
                gone[i:i + size] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (bytes(row["kept"]), row["n_removed"], row["n_bytes"]) == (kept, gone.sum(), len(text))


def test_a_passage_in_very_many_texts_is_not_gathered_in_one_task(spark, monkeypatch):
    most = []
    deal = passages._dealt

    def watched(parts):
        dealt = deal(parts)
        sizes = dealt.groupBy("core", F.spark_partition_id().alias("task")).count()
        most.append(sizes.agg(F.max("count")).first()[0])
        return dealt

    monkeypatch.setattr(passages, "_dealt", watched)
    rng = random.Random(7)
    passage = _words(rng, 200)
    texts = [f"{rng.random()} {_words(rng, 60)} {passage} {_words(rng, 60)} {rng.random()}" for _ in range(3000)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # Tasks with few bytes would be merged into one.
    try:
        rows = passages.remove_repeated_passages(_docs(spark, texts)).select("n_removed", "kept").collect()
    finally:
        spark.conf.unset(merging)
    assert len(rows) == 3000 and all(r["n_removed"] >= len(passage) and passage.encode() not in bytes(r["kept"]) for r in rows)
    assert most[0] < 1000


def test_fixed_rules_for_personal_data(spark):
    # Addresses and numbers below are made up for the test.
    texts = ["Write to a.b@mail.example.com_c@d.ef or +1 (555) 555-0100.", "at 10.0.0.1 not 300.1.1.1, 4111 1111-1111 1111!",
             "4111111111111112 " + "1" * 5000, None, "", "é\U0001F600 x@y.zz", "+1 (555) 555-0100 " * 50]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == 1:
            return all(int(p) <= 255 for p in match.split("."))
        if kind == 2:
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    for row in personal_data.find_personal_data(_docs(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if passes(k, m[0]))
        assert [tuple(s) for s in row["base"]] == expected
        assert set(map(tuple, row["base"])) <= set(map(tuple, row["spans"]))


def test_spelled_out_addresses_are_proposed(spark):
    # Addresses below are made up for the test.
    addresses = ["john(at)host.com", "john[at]host.com", "john (at) host.com", "john [at] host.com", "(john@host.com)", "a(b)c@host.com"]
    frame = personal_data.base_spans(_docs(spark, [f"write to {a} now" for a in addresses]).select("doc_id", "text"), "text")
    found = {r["doc_id"]: r["proposed"] for r in personal_data._proposals(frame, "text").collect()}
    assert [[(s["start"], s["end"]) for s in found[i]] for i in range(len(addresses))] == [[(9, 9 + len(a))] for a in addresses]


def test_main_text_without_what_surrounds_it():
    body = "<p>First &amp; <b>best</b> of\n many words here.</p><p>Second one<br>follows with more words.</p>"
    around = ("<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie notice'>We use cookies</div>{}"
              "<aside>More</aside><div id='comments'><p>I liked it a lot, thanks</p></div><footer>Imprint</footer>")
    expected = "First & best of many words here.\nSecond one follows with more words."
    for page in (f"<article>{body}</article>", f"<div>{body}</div>", f"<main>{body}<div class='ad'>Buy this now</div></main>"):
        assert main_text.main_text("<html><title>T</title><script>'</p>'</script><body>" + around.format(page), main_text.PRIOR) == expected
    for odd in (None, "", "<", "<!--", "<script>", "<b>" * 5000, "</p>" * 5000, '<a title="' * 3000):
        assert isinstance(main_text.main_text(odd, main_text.PRIOR), str)


def test_long_boxes_do_not_cut_an_article():
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    lead, middle, end = words("lead", 20), words("middle", 40), words("end", 15)
    for box in ("<aside>{}</aside>", "<div class='newsletter'><p>{}</p></div>", "<form><ul>{}</ul></form>"):
        for inside in (words("box", 70), words("box", 3000), "<li><b>x</b></li>" * 500):
            left_out = box.format(inside)
            for around in ("<article>{}</article>", "<div>{}</div>"):
                page = around.format(f"<p>{lead}</p>{left_out}<p>{middle}</p>{left_out}<p>{end}</p>")
                assert main_text.main_text(f"<nav>Home</nav>{page}<footer>Imprint</footer>", main_text.PRIOR) == f"{lead}\n{middle}\n{end}"


@pytest.mark.parametrize("opening", [
    '<div class="no-sidebar">', '<div class="content has-share-buttons">', '<div class="post-with-ad">',
    '<div id="main" class="comment-count-3">', '<div class="page social"><div class="menu-open">'])
def test_articles_inside_marked_wrappers_are_kept(opening):
    words = " ".join(f"word{i}" for i in range(60))
    for body in (f"<article><h1>What the title of it says</h1><p>{words}</p></article>", f"<h1>What the title of it says</h1><p>{words}</p>"):
        page = f"<nav>Home</nav>{opening}{body}<div class='share'>Share this</div></div></div><div class='comments'><p>{words}</p></div>"
        assert main_text.main_text(page, main_text.PRIOR) == f"What the title of it says\n{words}"


def test_best_stretch_matches_all_stretches():
    rng = random.Random(11)
    for _ in range(300):
        n = rng.randrange(9)
        scores, costs = [rng.randint(-4, 4) for _ in range(n)], [rng.randint(0, 3) for _ in range(n)]

        def worth(a, b):
            return sum(scores[a:b]) - sum(costs[a + 1:b])

        a, b = main_text.best_stretch(scores, costs)
        best = max([worth(i, j) for i in range(n) for j in range(i + 1, n + 1)], default=0)
        assert (worth(a, b) if b else 0) == max(best, 0)


def test_weights_without_labelled_pages(spark):
    for rows in ([], [("<p>no mark</p>",), (None,)]):
        pages = spark.createDataFrame(rows, "html string")
        assert main_text.learn_weights(pages) == main_text.PRIOR
        assert pages.select(main_text.extract_main_text(pages["html"], main_text.PRIOR)).count() == len(rows)


def test_digest_of_nothing_found(spark):
    row = personal_data.find_personal_data(_docs(spark, ["nothing"])).select(personal_data.listed("base").alias("l")).first()
    assert hashlib.sha256(row["l"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest()
