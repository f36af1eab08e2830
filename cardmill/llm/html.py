"""Extracting a page's main text with a tree-structured graphical model.

A page becomes a tree of its block elements; inline markup joins the text of its block.
Each element is in one of three states: frame (holds parts of any kind), main text, or
other (menus, adverts, comments and the like). What an element looks like depends on its
state, and its state on its parent's. Messages from the leaves up and from the root down
(sum-product) give the exact probability of each state, given the whole page, and
the text of elements that are most likely main text is kept. All probabilities are
counts over labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.html_pages import STATES, labelled_pages
from cardmill.llm.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\b(hidden)\b""", re.I)
LABEL = re.compile(r'\bdata-state="(\w+)"')
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SENTENCE_END = re.compile(r"[.!?。؟।][\"'”»)]?(?:\s|$)")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param track".split())
#: Elements whose content is not text of the page.
SKIPPED = {name: re.compile(rf"</{name}\s*/?>|</{name}\s[^>]*>", re.I) for name in ("iframe", "noembed", "noframes", "script", "style", "template", "textarea", "title")}
#: Formulas and drawings belong to the text around them, and so does all markup in them; these parts of theirs are words apart.
EMBEDDED = frozenset(("math", "svg"))
APART = frozenset("text desc mtd foreignobject div p li td th".split())
#: Elements that end when a sibling of these names begins, and those that such a search does not leave.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Probabilities of the root's states before looking at the page.
ROOT = (0.98, 0.015, 0.005)
KEEPS_OPEN = frozenset("ul ol dl table tr select body".split())


@dataclass
class Page:
    """Elements in page order, so that parents precede children; blocks of text with the element that holds each."""

    parents: list[int]
    tags: list[str]
    attributes: list[str]
    blocks: list[tuple[int, list[str]]]
    linked: list[int]  # characters within links, by element


def parse(html: str) -> Page:
    """The block elements of a page; unclosed and misplaced tags are put right as browsers do."""
    page = Page([-1], ["html"], [""], [], [0])
    stack, last, in_link, at, size = [0], None, 0, 0, len(html)
    still_open: Counter[str] = Counter()  # elements on the stack by tag, so that a stray end tag costs one look
    last_tag_end = html.rfind(">")

    def close(depth: int) -> None:
        nonlocal last, in_link
        still_open.subtract(page.tags[element] for element in stack[depth:])
        del stack[depth:]
        last = None
        if in_link > len(stack):
            in_link = 0

    def add(text: str) -> None:
        nonlocal last
        if last is None:
            if not text.strip():
                return
            last = []
            page.blocks.append((stack[-1], last))
        last.append(text)
        if in_link:
            page.linked[stack[-1]] += len(text)

    embedded = 0
    while at < size:
        if at > last_tag_end:  # no tag can follow, at most a comment without an end
            add(html[at:].split("<!--", 1)[0])
            break
        match = MARKUP.search(html, at)
        if not match:
            add(html[at:])
            break
        if match.start() > at:
            add(html[at:match.start()])
        at = match.end()
        ends, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            if not ends and not attributes.endswith("/"):
                end = SKIPPED[tag].search(html, at)
                at = end.end() if end else size
        elif tag == "br" or embedded and tag in APART:
            add(" ")
        elif tag in EMBEDDED:
            if ends:
                embedded = max(embedded - 1, 0)
            elif not attributes.endswith("/"):
                embedded += 1
        elif tag in INLINE:
            if tag == "a":
                in_link = 0 if ends else len(stack)
        elif embedded:
            continue
        elif tag in ("html", "body") and (ends or tag == "html"):
            if not ends:
                page.attributes[0] = attributes
        elif ends:
            for depth in () if not still_open[tag] else range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] == tag:
                    close(depth)
                    break
        else:
            siblings = ENDED_BY.get(tag, ())
            for depth in range(len(stack) - 1, 0, -1) if any(still_open[name] for name in ("p", *siblings)) else ():
                name = page.tags[stack[depth]]
                if name == "p" or name in siblings:
                    close(depth)
                    break
                if name in KEEPS_OPEN or not siblings:
                    break
            last = None
            if tag not in VOID:
                page.parents.append(stack[-1])
                page.tags.append(tag)
                page.attributes.append(attributes)
                page.linked.append(0)
                stack.append(len(page.tags) - 1)
                still_open[tag] += 1
    return page


def features(page: Page) -> list[list[str]]:
    """What each element looks like: tag, names, and the kind of text it holds directly."""
    texts: list[list[str]] = [[] for _ in page.tags]
    for element, parts in page.blocks:
        texts[element] += parts
    out = []
    for tag, attributes, parts, linked in zip(page.tags, page.attributes, texts, page.linked, strict=True):
        found = [f"<{tag}>"]
        if attributes:
            for value, hidden in NAMES.findall(attributes):
                found += {f".{word.lower()}" for word in WORD.findall(hidden or value)}
        if parts:
            text = "".join(parts)
            found.append(f"length {min(len(text), 2000).bit_length() // 2}")
            found.append(f"linked {3 * linked // max(1, len(text))}")
            found.append("sentence" if SENTENCE_END.search(text) else "phrase")
        out.append(found)
    return out


@dataclass(frozen=True)
class PageModel:
    """looks: by feature, its probability in each state; edges: by parent's state, that of each child's state."""

    looks: dict[str, tuple[float, ...]]
    edges: tuple[tuple[float, ...], ...]

    def marginals(self, page: Page) -> list[tuple[float, ...]]:
        """Each element's state probabilities by sum-product; the root is a frame unless it holds text itself."""
        states, edges = range(len(STATES)), self.edges
        own = []
        for found in features(page):
            belief = [1.0] * len(STATES)
            for feature in found:
                if look := self.looks.get(feature):
                    belief = [b * p for b, p in zip(belief, look, strict=True)]
            own.append(_normal(belief))
        own[0] = _normal([b * p for b, p in zip(own[0], ROOT, strict=True)])
        upward: list[list[float]] = [[]] * len(own)
        for element in range(len(own) - 1, 0, -1):
            belief = own[element]
            upward[element] = message = _normal([sum(edge[s] * belief[s] for s in states) for edge in edges])
            parent = page.parents[element]
            own[parent] = _normal([b * m for b, m in zip(own[parent], message, strict=True)])
        for element in range(1, len(own)):
            parent, message = own[page.parents[element]], upward[element]
            rest = [b / m for b, m in zip(parent, message, strict=True)]
            own[element] = _normal([own[element][s] * sum(r * edge[s] for r, edge in zip(rest, edges, strict=True)) for s in states])
        return own


def _normal(values: list[float]) -> list[float]:
    total = sum(values)
    return [max(value / total, 1e-30) for value in values]


def train(pages: Iterable[str]) -> PageModel:
    """Count over pages whose elements name their state in data-state; without it, the parent's holds."""
    looks = [Counter() for _ in STATES]
    edges = [Counter({child: 0.1 for child in range(len(STATES))}) for _ in STATES]
    elements = Counter()
    for html in pages:
        page, states = parse(html), []
        for element, (parent, attributes, found) in enumerate(zip(page.parents, page.attributes, features(page), strict=True)):
            label = LABEL.search(attributes)
            state = STATES.index(label[1]) if label else states[parent] if element else 0
            states.append(state)
            looks[state].update(found)
            elements[state] += 1
            if element:
                edges[states[parent]][state] += 1
    every = {feature for counts in looks for feature in counts}
    return PageModel({feature: tuple((looks[s][feature] + 0.5) / (elements[s] + 1) for s in range(len(STATES))) for feature in every},
                     tuple(tuple(row[s] / sum(row.values()) for s in range(len(STATES))) for row in edges))


def main_text(html: str, model: PageModel) -> str:
    """Blocks of main text in page order, one per line."""
    page = parse(html)
    main = STATES.index("main")
    kept = [state[main] > 0.5 for state in model.marginals(page)]
    texts = (" ".join(unescape("".join(parts)).split()) for element, parts in page.blocks if kept[element])
    return "\n".join(text for text in texts if text)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return train(labelled_pages())


def _extract(batches: Iterator[pa.RecordBatch], model: PageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "", model) for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every row of pages (page_id, url, html).

    A null or empty html, and a page without main text, give an empty text. Each row is
    read by itself, so repeated rows give repeated results. Other columns are ignored.
    """
    model = model or default_model()
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        lambda batches: _extract(batches, model), "page_id long, url string, text string, n_chars long")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
