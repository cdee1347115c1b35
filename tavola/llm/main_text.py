"""The main text of web pages by a tree-structured graphical model.

Each block element of a page is a variable: part of the main text or not.  It
has a potential from what the element looks like (its tag, the words in its class
and id, how much text and how many links it holds) and one with its parent, as
an element mostly shares its parent's fate.  Sum-product messages from the leaves
up to the root and back down give the exact marginal of every element.  All
potentials are estimated from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.labelled_pages import LABELLED_PAGES
from tavola.llm.texts import read_table

# A quote opens a value only right after the equals sign; elsewhere, as in alt=Bob's, it is a character like others.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^=>]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))""")
# Elements whose content is no markup and never text of the page; left open, they reach to its end.
RAW = {"script", "style", "noscript", "title", "textarea", "iframe"}
# Elements whose content is markup but no text of the page, unless they are left open.
SILENT = {"template", "svg", "select", "button", "object", "annotation", "annotation-xml"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp"
             " small span strike strong sub sup time tt u var wbr meta link base html head area col embed source track param hr"
             " math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt"
             " mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
# Elements that a new element of the kind ends; any other block ends an open paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table"}


@dataclass
class Page:
    """Elements in page order, each after its parent, and the page's runs of text with their element."""

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[dict[str, str]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [-1])
    linked: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Read a page as browsers do: elements left open, closed twice or cut off at the end are no errors."""
    page, open_, text, link, at = Page(), [0], [], False, 0
    # How many elements of each tag are open, so that the open ones are searched only for a tag that is among them.
    opened = Counter(["body"])
    # For each open element of SILENT, its tag and what was read before it; its end tag takes the page back to that.
    silent: list[tuple[str, int, list[str], bool, int, int, int]] = []

    def end_block() -> None:
        block = " ".join("".join(text).split())
        if block:
            page.blocks.append((open_[-1], block))
        text.clear()

    def add(raw: str) -> None:
        if raw:
            text.append(html.unescape(raw) if "&" in raw else raw)
            if link:
                page.linked[open_[-1]] += len(raw)

    def end_elements(depth: int) -> None:
        opened.subtract(page.tags[k] for k in open_[depth:])
        del open_[depth:]

    while at < len(source):
        found = MARKUP.search(source, at)
        if not found:
            add(source[at:])
            break
        add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in RAW:
            if not closing and not found[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}(?![a-z0-9])[^>]*(?:>|\\Z)", re.I).search(source, at)
                at = end.end() if end else len(source)
        elif tag in SILENT:
            if closing:
                last = max((k for k, (name, *_) in enumerate(silent) if name == tag), default=None)
                if last is not None:
                    _, depth, text[:], link, linked, elements, blocks = silent[last]
                    end_elements(depth)
                    for column in (page.tags, page.attributes, page.parents, page.linked):
                        del column[elements:]
                    page.linked[open_[-1]] = linked
                    del page.blocks[blocks:], silent[last:]
            elif not found[3].endswith("/"):
                if tag in ("button", "select"):  # These never hold another one: it ends the first.
                    silent = [before for before in silent if before[0] != tag]
                silent.append((tag, len(open_), text[:], link, page.linked[open_[-1]], len(page.tags), len(page.blocks)))
        elif tag in INLINE:
            if tag == "a":
                link = not closing
            elif tag in ("br", "hr"):
                text.append(" ")
        elif closing:
            end_block()
            for depth in range(len(open_) - 1, 0, -1) if opened[tag] else ():
                if page.tags[open_[depth]] == tag:
                    end_elements(depth)
                    break
            while silent and silent[-1][1] > len(open_):
                silent.pop()
        else:
            end_block()
            ended, outer = ENDED_BY.get(tag, {"p"}), silent[-1][1] - 1 if silent else 0
            for depth in range(len(open_) - 1, outer, -1) if any(opened[t] for t in ended) else ():
                if page.tags[open_[depth]] in ended:
                    end_elements(depth)
                elif page.tags[open_[depth]] in CONTAINERS:
                    break
            attributes = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(found[3])}
            if tag == "body":
                page.attributes[0].update(attributes)
                continue
            for column, value in ((page.tags, tag), (page.attributes, attributes), (page.parents, open_[-1]), (page.linked, 0)):
                column.append(value)
            open_.append(len(page.tags) - 1)
            opened[tag] += 1
    end_block()
    return page


def looks(page: Page) -> list[list[str]]:
    """What each element looks like, as a list of traits."""
    own, ends = [0] * len(page.tags), [""] * len(page.tags)
    for element, block in page.blocks:
        own[element] += len(block)
        ends[element] = block[-1]
    traits = []
    for tag, attributes, length, linked, end in zip(page.tags, page.attributes, own, page.linked, ends):
        named = re.findall("[a-z]+", f"{attributes.get('class', '')} {attributes.get('id', '')}".lower())
        text = "no text" if not length else "sentences" if end in tuple(".!?") else "short text" if length < 60 else "text"
        links = " of links" if linked * 2 > length else ""
        traits.append([f"{tag}{links}", text, *(f"named {n}" for n in dict.fromkeys(named))])
    return traits


@dataclass(frozen=True)
class PageModel:
    """Logarithms of the potentials; state 1 is the main text."""

    traits: dict[str, tuple[float, float]]
    root: tuple[float, float]
    child: tuple[tuple[float, float], tuple[float, float]]


def train(pages: list[str], smoothing: float = 0.05) -> PageModel:
    """Estimate the potentials from pages whose elements carry ``data-main``, inherited by what is inside."""
    seen, pairs, roots = (Counter(), Counter()), Counter(), Counter()
    totals = Counter()
    for source in pages:
        page, states = parse_page(source), []
        for attributes, parent, traits in zip(page.attributes, page.parents, looks(page)):
            state = int(attributes.get("data-main", states[parent] if parent >= 0 else 0))
            states.append(state)
            totals[state] += 1
            seen[state].update(traits)
            if parent >= 0:
                pairs[states[parent], state] += 1
            else:
                roots[state] += 1
    share = lambda part, whole: math.log((part + smoothing) / (whole + 2 * smoothing))
    traits = {t: (share(seen[0][t], totals[0]), share(seen[1][t], totals[1])) for t in {*seen[0], *seen[1]}}
    child = tuple(tuple(share(pairs[a, b], pairs[a, 0] + pairs[a, 1]) for b in (0, 1)) for a in (0, 1))
    return PageModel(traits, tuple(share(roots[k], len(pages)) for k in (0, 1)), child)


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def marginals(model: PageModel, page: Page) -> list[float]:
    """The probability of every element to belong to the main text."""
    known, link = model.traits, model.child
    inner = [[sum(known[t][k] for t in traits if t in known) for k in (0, 1)] for traits in looks(page)]
    upward = [(0.0, 0.0)] * len(inner)
    for k in range(len(inner) - 1, 0, -1):
        zero, one = inner[k]
        upward[k] = tuple(_log_sum(link[p][0] + zero, link[p][1] + one) for p in (0, 1))
        above = inner[page.parents[k]]
        above[0] += upward[k][0]
        above[1] += upward[k][1]
    belief = [(inner[0][0] + model.root[0], inner[0][1] + model.root[1])]
    for k in range(1, len(inner)):
        above = belief[page.parents[k]]
        zero, one = above[0] - upward[k][0], above[1] - upward[k][1]
        belief.append(tuple(inner[k][s] + _log_sum(zero + link[0][s], one + link[1][s]) for s in (0, 1)))
    return [1 / (1 + math.exp(max(-700.0, min(700.0, zero - one)))) for zero, one in belief]


def main_text(model: PageModel, source: str | None) -> str:
    """The blocks of the main text in page order, with an empty line between them."""
    page = parse_page(source or "")
    likely = marginals(model, page)
    return "\n\n".join(block for element, block in page.blocks if likely[element] > 0.5)


def main_text_of(source: Column, model: PageModel) -> Column:
    """The main text of a page's source; empty for null, for an empty page and for one without any."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(model, page.as_py()) for page in pages], pa.string())

    return extract(source)


def extract_main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text_of(pages["html"], train(LABELLED_PAGES)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
