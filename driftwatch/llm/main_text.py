"""Main text of web pages: the stretch of a page with the largest score.

A page is a sequence of words and tags. Tags cost, and a word scores by the elements it lies
in: their weights are log-odds, learnt from pages that mark their main text themselves, of a
word in such an element being main text. One pass finds the contiguous stretch with the
largest sum. Blocks that belong to something else (an advert amid the article, a form) are left
out; they neither cost nor score, so however long they are, they don't cut an article in two.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pages that weights are learnt from, about, and elements that get a weight at most.
LABELLED_PAGES = 5000
MAX_WEIGHTS = 5000
TAG_COST = 0.5
# Log-odds that elements have before anything is learnt.
PRIOR = {"article": 2.0, "main": 1.0, "p": 1.0, "h1": 0.5, "nav": -3.0, "header": -2.0, "footer": -3.0,
         "aside": -3.0, "form": -3.0, "menu": -3.0, "ul": -0.5, "a": -1.0, "title": -3.0}
# Elements without text of their own to read.
SILENT = frozenset("script style noscript template svg math iframe object canvas select textarea button title".split())
# Elements that are never part of an article.
ASIDE = frozenset("nav footer aside form menu dialog".split())
# Words in a class, id or role that mark what isn't part of an article.
MARKERS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion sidebar comment comments disqus "
    "cookie cookies consent notice notices banner menu nav navbar navigation footer breadcrumb breadcrumbs share "
    "social related newsletter subscribe signup popup modal complementary contentinfo search login".split())
MAIN = frozenset(["article", "main"])
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)[^<>]*+>?|<[!?][^<>]*+>?""")
_NAMES = re.compile(r"""(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")


# Words in a class after which the other words say what an element has or lacks, not what it is.
ATTRIBUTES = frozenset("has have with without no not hide show is".split())


class _Path:
    """The names of the open elements, each once: those of the innermost one that adds any, and the path above."""

    __slots__ = ("names", "above")

    def __init__(self, names: list[str], above: _Path | None):
        self.names, self.above = names, above


def _names_on(path: _Path | None) -> Iterator[str]:
    while path:
        yield from path.names
        path = path.above


class _Run:
    """A piece of text: the block it belongs to, the open elements, and what ends before it."""

    __slots__ = ("text", "block", "tags", "path", "apart", "main")

    def __init__(self, text, block, tags, path, apart, main):
        self.text, self.block, self.tags, self.path, self.apart, self.main = text, block, tags, path, apart, main


def _marks(attributes: str) -> set[str]:
    """The words of an element's class, id and role that say what it is: ``no-sidebar`` isn't a sidebar."""
    found = set()
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = _WORD.findall(name)
            found.update(words[:next((i for i, w in enumerate(words) if w in ATTRIBUTES), len(words))])
    return found


def _read(page: str, wrappers: frozenset[int]) -> tuple[list[_Run], frozenset[int]]:
    """The texts of a page, and which of its marked elements hold the main text.

    Marked elements are numbered in page order; those among ``wrappers`` are read like any other.
    An element holds the main text if it holds an ``article`` or ``main``, or the page's only ``h1``.
    """
    runs, stack, opened, on_path = [], [], Counter(), set()
    block = tags = at = apart = main = marked = 0
    path: _Path | None = None
    boxes: list[int] = []
    holders: set[int] = set()
    headed: set[int] = set()
    headings = 0

    def add(text: str) -> None:
        nonlocal tags
        if text:
            runs.append(_Run(html.unescape(text), block, tags, path, apart > 0, main > 0))
            tags = 0

    while token := _TOKEN.search(page, at):
        add(page[at:token.start()])
        at = token.end()
        if token[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        if not token[2]:
            continue
        name, closes = token[2].lower(), bool(token[1])
        tags += not apart
        if name in SILENT and not closes:
            if not token[3].rstrip().endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*+>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            block += name not in INLINE
            continue
        if name == "br":
            add(" ")
        elif name not in INLINE:
            block += 1
        if name in VOID:
            continue
        if closes or name == "p" and opened["p"]:
            if opened[name]:
                while stack:
                    last, above, was_apart, was_main, was_box = stack.pop()
                    if path is not above:
                        on_path.difference_update(path.names)
                        path = above
                    opened[last] -= 1
                    apart -= was_apart
                    main -= was_main
                    if was_box:
                        boxes.pop()
                    if last == name:
                        break
            if closes:
                continue
        marks = _marks(token[3])
        is_box = bool(marks & MARKERS) and name not in ("body", "html", *MAIN, *ASIDE)
        marked += is_box
        is_apart = name in ASIDE or is_box and marked not in wrappers or name == "header" and not main
        if name in MAIN:
            holders.update(boxes)
        elif name == "h1":
            headings += 1
            headed.update(boxes)
        stack.append((name, path, is_apart, name in MAIN, is_box))
        if is_box:
            boxes.append(marked)
        opened[name] += 1
        apart += is_apart
        main += name in MAIN
        if new := [n for n in (name, *sorted(f".{m}" for m in marks)) if n not in on_path]:
            on_path.update(new)
            path = _Path(new, path)
    add(page[at:])
    return runs, frozenset(holders | (headed if headings == 1 else set()))


def read_runs(page: str | None) -> list[_Run]:
    """The texts of a page in order, character references decoded.

    Works on any text: unclosed elements end with what holds them, stray end tags are ignored,
    and an unclosed comment or script runs to the end of the page. An element whose class marks it as
    something else is still read if it holds the main text.
    """
    runs, wrappers = _read(page or "", frozenset())
    return _read(page, wrappers)[0] if wrappers else runs


def best_stretch(scores: list[float], costs: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous stretch with the largest sum of ``scores`` less the ``costs`` between them.

    A cost stands before its score and doesn't count at the begin of a stretch. Empty if nothing sums to above 0.
    """
    best = total = 0.0
    begin, span = 0, (0, 0)
    for i, (score, cost) in enumerate(zip(scores, costs)):
        total -= cost
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, span = total, (begin, i + 1)
    return span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best stretch, a line for each block; empty if nothing scores above 0."""
    runs = read_runs(page)
    known: dict[_Path | None, float] = {None: 0.1}

    def weight(path: _Path | None) -> float:
        new = []
        while path not in known:
            new.append(path)
            path = path.above
        total = known[path]
        for path in reversed(new):
            total = known[path] = total + sum(weights.get(n, 0.0) for n in path.names)
        return min(max(total, -3.0), 3.0)

    span = best_stretch([0.0 if run.apart else weight(run.path) * len(run.text.split()) for run in runs],
                        [TAG_COST * run.tags for run in runs])
    blocks: dict[int, list[str]] = {}
    chosen = {run.block for run in runs[slice(*span)] if not run.apart}
    for run in runs:
        if run.block in chosen and not run.apart:
            blocks.setdefault(run.block, []).append(run.text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def learn_weights(pages: DataFrame, html_col: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Log-odds of the elements, from about ``most`` pages that mark their main text themselves.

    Where there are more, a page's checksum decides whether it is among them, so that reruns agree and no
    page moves. Without such pages the weights are those that elements start with.
    """
    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, most / max(labelled.count(), 1))
    labelled = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch["html"]:
                for run in read_runs(page):
                    words = len(run.text.split())
                    for element in ("", *_names_on(run.path)) if words else ():
                        (inside if run.main and not run.apart else outside)[element] += words
        names = sorted({*inside, *outside})
        if names:
            yield pd.DataFrame({"element": names, "inside": [inside[n] for n in names],
                                "outside": [outside[n] for n in names]})

    counts = (labelled.mapInPandas(count, "element string, inside long, outside long")
              .groupBy("element").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o"))
              .orderBy((F.col("i") + F.col("o")).desc(), "element").limit(MAX_WEIGHTS).collect())
    found = {row["element"]: (row["i"], row["o"]) for row in counts}
    main, rest = found.pop("", (0, 0))
    weights = dict(PRIOR)
    for element, (i, o) in found.items():
        odds = np.log((i + 1) / (main + 2)) - np.log((o + 1) / (rest + 2))
        weights[element] = PRIOR.get(element, 0.0) + float(np.clip(odds, -3, 3))
    return weights


def extract_main_text(page: Column, weights: dict[str, float]) -> Column:
    """Column form of :func:`main_text`; a null page gives an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(page)
