"""Personal data in texts: fixed patterns, and further spans that a boosted model accepts.

Four kinds are found by fixed rules: e-mail addresses, IP addresses, card numbers and phone
numbers. Wide generators then propose more spans, which may overlap. Gradient-boosted trees
score them by their format and by the words around them. They learn from proposals that the rules
can judge, and from the same ones as they would look in ways of writing that the rules don't know,
such as ``(at)`` for ``@``. A proposal is taken when its score reaches its kind's threshold, which is
calibrated on documents that were held out from learning. Spans of the fixed rules always stay.

Everything runs as column expressions, and the time for a text grows about as its length and matches do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import durable

# In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
# Distinct formats of proposals that one task learns from, about.
FORMATS_A_TASK = 20_000
# Share of accepted proposals that the rules must confirm among the held-out ones.
PRECISION = 0.98

# Possessive quantifiers and the look-behinds in front keep the time linear in the text's
# length; what matches is the same as without them.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![^\s@<>,;])(?:(?![(\[]at[)\]])[^\s@<>,;]){1,64}+ ?(?:@|[(\[]at[)\]]) ?[^\s@<>,;]{1,255}+",
    "number": r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
_CUES = r"(?i)(mail|phone|tel|call|fax|mobile|contact|card|visa|account|address|host|server|\bip\b)[^a-z]*$"
_CALLS = r"(?i)(phone|tel|call|fax|mobile)[^a-z]*$"
_SPAN = "start int, kind int, end int"
_FEATURES = ("length", "digits", "dots", "dashes", "blanks", "brackets", "plus", "at", "cue", "calls", "joined", "kind_value")
# Stands for the bounds of a match while a text is taken apart; a text's own ones are changed first.
_BOUND = "\u0001"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """True when the digits pass the Luhn check."""
    backwards = F.reverse(_digits(number))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add) % 10 == 0


def _small_parts(address: Column) -> Column:
    """True when no part of a dotted number exceeds 255."""
    value = lambda part: F.regexp_replace(part, "^0+(?=.)", "")
    return F.forall(F.split(address, r"\."), lambda p: (F.length(value(p)) <= 3) & (F.substring(value(p), 1, 3).cast("int") <= 255))


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": _small_parts,
    "card": _luhn,
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _materialized(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once a row, however often it is used later."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _running_totals(values: Column, then: Callable[[Column], Column]) -> Column:
    """What ``then`` makes of the running totals of an array of integers.

    Each step adds to every total the one that lies 1, 2, 4, ... places before it, so the number of steps is
    the logarithm of the array's size.
    """
    def add(totals: Column, step: Column) -> Column:
        return F.transform(totals, lambda total, i: total + F.coalesce(F.get(totals, i - F.pow(F.lit(2), step).cast("int")), F.lit(0)))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), values, add, then)


def _found(df: DataFrame, name: str, text: str, pattern: str, needs: Column, build: Callable, schema: str) -> DataFrame:
    """``df`` with an array of what ``build`` makes of each match of ``pattern``.

    ``build(match, start, before, after)`` gives a struct of ``schema``, or null for none.
    """
    marked = F.split(F.regexp_replace(F.translate(text, _BOUND, "\u0002"), pattern, f"{_BOUND}$0{_BOUND}"), _BOUND)
    df = _materialized(df, "_parts", F.when(needs, marked))

    def build_all(ends: Column) -> Column:
        # Matches are the parts at odd places.
        return F.array_compact(F.transform("_parts", lambda part, i: F.when(i % 2 == 1, build(
            part, F.get(ends, i - 1), F.get("_parts", i - 1), F.get("_parts", i + 1)))))

    spans = _running_totals(F.transform("_parts", F.length), build_all)
    return _materialized(df, name, F.coalesce(spans, F.array().cast(f"array<struct<{schema}>>"))).drop("_parts")


def base_spans(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``base``: the fixed rules' spans (start, kind, end) in code points, in order."""
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    for i, kind in enumerate(KINDS):
        df = _found(df, f"_{kind}", text, PATTERNS[kind], needs.get(kind, F.rlike(text, F.lit(PATTERNS[kind]))),
                    lambda m, at, before, after, i=i, kind=kind: F.when(_VALID[kind](m), F.struct(
                        at.alias("start"), F.lit(i).alias("kind"), (at + F.length(m)).alias("end"))), _SPAN)
    names = [f"_{kind}" for kind in KINDS]
    return _materialized(df, "base", F.sort_array(F.concat(*names))).drop(*names)


def _proposals(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``proposed``: spans of the wide generators with their features."""
    def count(match: Column, kept: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{kept}]", "")).cast("double")

    def describe(match: Column, at: Column, before: Column, after: Column, email: bool) -> Column:
        digits = count(match, "0-9")
        kind = F.lit(0) if email else F.when(F.rlike(match, F.lit(r"^[0-9]+(\.[0-9]+){3}$")), 1).when(digits >= 13, 2).otherwise(3)
        near = F.right(before, F.lit(24))
        joined = F.rlike(near, F.lit(r"[\p{L}_=/]$")) | F.rlike(F.left(after, F.lit(1)), F.lit(r"[\p{L}_=/]"))
        values = [F.length(match).cast("double"), digits, count(match, "."), count(match, "-"), count(match, " "),
                  count(match, "()"), count(match, "+"), count(match, "@"), F.rlike(near, F.lit(_CUES)).cast("double"),
                  F.rlike(near, F.lit(_CALLS)).cast("double"), joined.cast("double"), kind.cast("double")]
        return F.struct(at.alias("start"), kind.alias("kind"), (at + F.length(match)).alias("end"),
                        *[F.coalesce(v, F.lit(0.0)).alias(f) for v, f in zip(values, _FEATURES)])

    schema = ", ".join([_SPAN, *[f"{f} double" for f in _FEATURES]])
    df = _found(df, "_mails", text, PROPOSALS["email"], F.contains(text, F.lit("@")) | F.rlike(text, F.lit(r"[(\[]at[)\]]")),
                lambda *a: describe(*a, True), schema)
    df = _found(df, "_numbers", text, PROPOSALS["number"], F.rlike(text, F.lit(PROPOSALS["number"])),
                lambda *a: describe(*a, False), schema)
    return _materialized(df, "proposed", F.concat("_mails", "_numbers")).drop("_mails", "_numbers")


def _compared(found: DataFrame) -> DataFrame:
    """One row per proposal: does it overlap a fixed span, and is one of these of its own kind (``confirmed``)?

    Of the fixed spans that begin before a proposal ends, the one that reaches furthest tells.
    """
    ruled = found.select("node", F.explode("base").alias("b")).select(
        "node", F.col("b.start").alias("at_place"), "b.kind", F.col("b.end").alias("reach"))
    offered = found.select("node", F.explode("proposed").alias("p")).select("node", F.col("p.end").alias("at_place"), "p.*")

    def overlaps(*group: str) -> Column:
        before = (Window.partitionBy(*group).orderBy("at_place", F.col("reach").isNotNull())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return F.coalesce(F.max("reach").over(before) > F.col("start"), F.lit(False))

    return (offered.unionByName(ruled, allowMissingColumns=True)
            .select("*", overlaps("node").alias("overlaps"), overlaps("node", "kind").alias("confirmed"))
            .where("start is not null").drop("at_place", "reach"))


def _with_other_writings(judged: DataFrame) -> DataFrame:
    """Proposals with their labels, and the same ones as they would look in other ways of writing.

    An address keeps its label with ``(at)`` for ``@``, but without any dot it is none. A phone number keeps its
    label without ``+`` after a word such as "phone"; without such a word, or within a longer word, it is none.
    """
    none = {"label": F.lit(0.0)}
    spelled = {"at": F.lit(0.0), "brackets": F.col("brackets") + 2, "length": F.col("length") + 3}
    undotted = {"dots": F.lit(0.0), **none}
    national = {"plus": F.lit(0.0), "length": F.col("length") - 1}
    called = {"cue": F.lit(1.0), "calls": F.lit(1.0)}
    uncalled = {"calls": F.lit(0.0), **none}
    within = {"joined": F.lit(1.0), **none}
    mails, phones = judged.where("kind = 0"), judged.where("kind = 3 and plus > 0")
    out = judged
    for source, changes in [(mails, spelled), (mails, undotted), (mails, spelled | undotted), (phones, national | called),
                            (phones, national | uncalled), (phones, national | called | within)]:
        out = out.unionByName(source.withColumns(changes))
    return out


def _lessons(proposals: DataFrame) -> DataFrame:
    """Every proposal that the rules can judge: its features, ``label`` and ``held_out``, and how often these occur (``n``).

    The rules know neither a written-out "at" nor phone numbers without "+", so their silence there says nothing.
    """
    return (proposals.where("not (kind = 0 and at = 0) and not (kind = 3 and plus = 0 and calls = 1)")
            .groupBy(*_FEATURES, "kind", F.col("confirmed").cast("double").alias("label"),
                     (F.pmod(F.xxhash64("node"), F.lit(4)) == 0).alias("held_out"))
            .agg(F.count("*").cast("double").alias("n")))


def _accepted(proposals: DataFrame, seed: int) -> DataFrame | None:
    """Proposals that no fixed span overlaps and whose score reaches their kind's threshold."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    lessons = durable(_lessons(proposals))
    # Few formats differ, however long the texts are; a learning step over nearly empty partitions is mostly overhead.
    parts = 1 + lessons.count() // FORMATS_A_TASK
    lessons = assembler.transform(_with_other_writings(lessons).coalesce(parts))
    learnt = lessons.where("not held_out")
    if learnt.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=seed, weightCol="n").fit(learnt)
    score = F.round(vector_to_array("probability")[1], 3)
    # Scores have three digits, so this table has a thousand rows a kind at most.
    steps = (model.transform(lessons.where("held_out")).withColumn("score", score).groupBy("kind", "score")
             .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect())
    limits = []
    for kind in range(len(KINDS)):
        right = n = 0
        limit = 2.0
        for row in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["score"]):
            right, n = right + row["right"], n + row["n"]
            if right >= PRECISION * n:
                limit = row["score"]
        limits.append(F.lit(float(limit)))
    scored = model.transform(assembler.transform(proposals.where("not overlaps"))).withColumn("score", score)
    return scored.where(F.col("score") >= F.get(F.array(*limits), F.col("kind"))).select("node", "start", "kind", "end", "score")


def _without_overlaps(spans: Column) -> Column:
    """Of spans that overlap the best-scored one, as an array of (start, kind, end)."""
    best_first = F.array_sort(spans, lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
                              .when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(b["end"] - a["end"]))
    kind = f"array<struct<{_SPAN}>>"

    def add(kept: Column, span: Column) -> Column:
        clash = F.exists(kept, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return F.when(clash, kept).otherwise(F.concat(kept, F.array(F.struct(
            span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))))).cast(kind)

    return F.aggregate(best_first, F.array().cast(kind), add)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """One row per document: its id, ``base`` (spans of the fixed rules) and ``spans`` (all).

    Spans are structs (start, kind, end) with ``kind`` an index into :data:`KINDS`, in code
    points with the end exclusive, ordered by start and kind. A null text counts as empty.
    """
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = durable(_proposals(base_spans(texts, "text"), "text").drop("text")
                    .withColumn("node", F.monotonically_increasing_id()))
    accepted = _accepted(_compared(found), seed)
    base = found.select("node", "id", "base")
    if accepted is None:
        return base.select(F.col("id").alias(id_col), "base", F.col("base").alias("spans"))
    # Only spans of one cluster, where each overlaps one before it, can exclude each other.
    in_order = Window.partitionBy("node").orderBy("start", "kind")
    apart = F.col("start") >= F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    clusters = (accepted.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("cluster", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy("node", "cluster").agg(F.collect_list(F.struct("start", "kind", "end", "score")).alias("more")))
    added = clusters.groupBy("node").agg(F.flatten(F.collect_list(_without_overlaps(F.col("more")))).alias("more"))
    spans = F.sort_array(F.concat("base", F.coalesce("more", F.array().cast(f"array<struct<{_SPAN}>>"))))
    return base.join(added, "node", "left").select(F.col("id").alias(id_col), "base", spans.alias("spans"))
