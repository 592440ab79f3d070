"""The main text of web pages, by a graphical model on their element trees.

Every element is main text or not.  How it looks (its tag, names, text and links) speaks for
either, and so does its parent: a child is mostly what its parent is.  Messages
passed up and then down the tree combine all of this into each element's exact
probability.  Both kinds of potentials are learned from labelled pages.

Pages label themselves where their author marked the main text up as ``article`` or
``main``; the model carries that over to elements and pages without such marks.  If no
page has any, everything outside menus, adverts and the like is main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import corpus_table

# About so many pages are enough to learn from.
TRAINING_PAGES = 2_000

# A tag doesn't reach over another's "<" outside quotation marks, so broken tags are passed over quickly.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr br".split())
# Elements that close an open one of the second kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_OUTER = frozenset(["", "html", "body"])
_SCOPES = frozenset("ul ol dl table body html article section div main nav aside".split())

_MAIN_TAGS = frozenset(["article", "main"])
_OTHER_TAGS = frozenset("head nav aside footer form button select dialog menu script style textarea title noscript template iframe".split())
_OTHER_NAMES = frozenset("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
                         "contentinfo cookie cookies discussion disqus footer header masthead menu nav navbar navigation newsletter "
                         "notice notices popup promo promoted related replies reply respond search share sharing sidebar signup "
                         "social sponsor sponsored subscribe subscription toolbar widget".split())
_MAIN_NAMES = frozenset("article articlebody body content entry main post story text".split())


@dataclass
class Element:
    """One element: its place in the tree and what speaks for or against it."""

    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    letters: int = 0  # in all of it
    linked: int = 0  # of these in links

    def features(self) -> tuple[str, ...]:
        named = "other" if self.names & _OTHER_NAMES else "main" if self.names & _MAIN_NAMES else "no"
        links = min(3, 4 * self.linked // self.letters) if self.letters else 0
        return f"tag {self.tag}", f"named {named}", f"letters {self.letters.bit_length() // 3}", f"links {links}"


@dataclass
class Page:
    """A page's elements, parents first, and its text as (element, block, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1)])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


class _Open:
    """The elements that are open at a place of a page, and where each tag's are among them."""

    def __init__(self):
        self.elements, self.tags = [0], [""]
        self.places: dict[str, list[int]] = {}

    def push(self, element: int, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.elements))
        self.elements.append(element)
        self.tags.append(tag)

    def last(self, tags: Iterable[str]) -> int:
        """Where the innermost element with one of these tags is; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, place: int) -> None:
        """Close everything from a place on, but never the page itself."""
        while place and len(self.elements) > place:
            self.elements.pop()
            self.places[self.tags.pop()].pop()


def parse(source: str) -> Page:
    """The element tree of a page, however badly closed, in a time that grows with its length.

    Text and inline elements that stand outside any block get a paragraph of their own.
    """
    page, open_, block, at = Page(), _Open(), 0, 0

    def add(tag: str, names: frozenset[str] = frozenset()) -> int:
        page.elements.append(Element(tag, open_.elements[-1], names))
        return len(page.elements) - 1

    while at < len(source):
        m = _MARKUP.match(source, at)
        at = m.end()
        closing, tag = m[1], (m[2] or "").lower()
        if open_.tags[-1] in _OUTER and (tag in _INLINE and not closing if tag else not m[0].startswith(("<!", "<?")) and m[0].strip()):
            open_.push(add("p"), "p")
        if not tag:
            if m[0][:2] in ("<!", "<?"):
                continue
            page.texts.append((open_.elements[-1], block, html.unescape(m[0])))
        elif closing:
            block += tag not in _INLINE
            open_.close(open_.last([tag]))
        elif tag == "br":
            page.texts.append((open_.elements[-1], block, " "))
        else:
            if tag not in _INLINE:
                block += 1
                closes = _CLOSES.get(tag, set()) | {"p"}
                while (place := open_.last(closes)) > open_.last(_SCOPES):
                    open_.close(place)
            names = frozenset(re.findall(r"[a-z]+", " ".join("".join(x) for x in _NAMES.findall(m[3])).lower())) if "=" in m[3] else frozenset()
            element = add(tag, names)
            if tag in _RAW and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag not in _VOID:
                open_.push(element, tag)
    for element, _, text in page.texts:
        page.elements[element].letters += len(text)
    for k in range(len(page.elements) - 1, 0, -1):
        own = page.elements[k]
        if own.tag == "a":
            own.linked = own.letters
        page.elements[own.parent].letters += own.letters
        page.elements[own.parent].linked += own.linked
    return page


def _is_other(e: Element) -> bool:
    return e.tag in _OTHER_TAGS or bool(e.names & _OTHER_NAMES)


def _unmarked(page: Page) -> list[bool]:
    """Which elements lie outside menus, adverts and the like, by their tags and names alone."""
    found = [True]
    for e in page.elements[1:]:
        found.append(found[e.parent] and not _is_other(e))
    return found


def own_labels(page: Page) -> list[bool] | None:
    """Which elements are main text by the author's marks; none if there are no marks."""
    if not any(e.tag in _MAIN_TAGS for e in page.elements):
        return None
    labels = [False]
    for e in page.elements[1:]:
        labels.append(not _is_other(e) and (labels[e.parent] or e.tag in _MAIN_TAGS))
    return labels


def _as_division(e: Element) -> Element:
    """The element as an author writes it who uses names instead of telling tags."""
    if e.tag in _MAIN_TAGS:
        return replace(e, tag="div", names=frozenset(["content"]))
    if e.tag in ("nav", "aside", "header", "footer", "form"):
        return replace(e, tag="div", names=frozenset(["menu"]))
    return e


class TreeModel:
    """Potentials from counts: features given a label, and labels given the parent's."""

    def __init__(self, counts: dict[str, int]):
        self.known = bool(counts)
        total = [counts.get(f"label {k}", 0) + 2 for k in (0, 1)]
        self.features: dict[str, tuple[float, float]] = {}
        for key in {k.rsplit(" ", 1)[0] for k in counts if k.startswith("has ")}:
            self.features[key[4:]] = tuple(math.log((counts.get(f"{key} {k}", 0) + 0.5) / total[k]) for k in (0, 1))
        self.step = [[(counts.get(f"step {a} {b}", 0) + 0.5) for b in (0, 1)] for a in (0, 1)]
        self.step = [[x / sum(row) for x in row] for row in self.step]

    def probabilities(self, page: Page) -> list[float]:
        """Each element's probability of being main text, given the whole tree."""
        elements, step = page.elements, self.step
        up = [[1.0, 1.0] for _ in elements]
        to_parent = [[1.0, 1.0] for _ in elements]
        for k in range(len(elements) - 1, 0, -1):
            zero = one = 0.0
            for f in elements[k].features():
                a, b = self.features.get(f, (0.0, 0.0))
                zero, one = zero + a, one + b
            top = max(zero, one)
            own = up[k]
            own[0] *= math.exp(zero - top)
            own[1] *= math.exp(one - top)
            scale = own[0] + own[1] or 1.0
            own[0], own[1] = own[0] / scale + 1e-200, own[1] / scale + 1e-200
            message = to_parent[k] = [row[0] * own[0] + row[1] * own[1] for row in step]
            above = up[elements[k].parent]
            above[0] *= message[0]
            above[1] *= message[1]
            if above[0] + above[1] < 1e-100:
                above[0], above[1] = above[0] * 1e100, above[1] * 1e100
        both = [[1.0, 0.0]] + [[0.0, 0.0]] * (len(elements) - 1)  # the page as a whole isn't main text
        for k in range(1, len(elements)):
            above, message = both[elements[k].parent], to_parent[k]
            rest = [above[0] / message[0], above[1] / message[1]]
            own = [up[k][b] * (rest[0] * step[0][b] + rest[1] * step[1][b]) for b in (0, 1)]
            scale = own[0] + own[1]
            both[k] = [own[0] / scale, own[1] / scale]
        return [x[1] for x in both]

    def main_text(self, source: str | None) -> str:
        """The blocks of main text, one empty line between them."""
        page = parse(source or "")
        chances = self.probabilities(page) if self.known else [float(x) for x in _unmarked(page)]
        for k, e in enumerate(page.elements):
            if e.tag in _INLINE:  # a link in a paragraph is part of it
                chances[k] = chances[e.parent]
        blocks: dict[int, list[str]] = {}
        for element, block, text in page.texts:
            if chances[element] > 0.5:
                blocks.setdefault(block, []).append(text)
        return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def train(pages: DataFrame) -> TreeModel:
    """Learn from all given pages (html) that mark their main text up."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in rows:
            for source in batch.column(0).to_pylist():
                page = parse(source or "")
                labels = own_labels(page)
                for k, e in enumerate(page.elements[1:] if labels else [], 1):
                    label = int(labels[k])
                    # Once as it is, and once as a page of plain, named divisions.
                    for seen in (e, _as_division(e)):
                        counts[f"label {label}"] += 1
                        counts[f"step {int(labels[e.parent])} {label}"] += 1
                        counts.update(f"has {f} {label}" for f in seen.features())
                    # And as if the mark around it weren't there, so that it lay in the page's body.
                    if page.elements[e.parent].tag in _MAIN_TAGS:
                        counts[f"step 0 {label}"] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["what", "n"])

    found = pages.select("html").mapInArrow(batches, "what string, n long").groupBy("what").agg(F.sum("n").alias("n"))
    return TreeModel({r.what: r.n for r in found.collect()})


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Every row of pages with text, the main text of its whole html (null: empty).

    A text column that is there already is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        return pd.Series([shared.value.main_text(s) for s in sources], dtype=object)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, by a model of about TRAINING_PAGES of them."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url", "html")
    share = max(1, pages.count() // TRAINING_PAGES)
    model = train(pages.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0))
    return extract_text(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
