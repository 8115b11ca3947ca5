"""Extract the main text of web pages by the text that each tag path carries.

All text under one path of tags from the root (``html/body/article/p``) is of one sort.
Text length and punctuation per path, divided by the number of text nodes, are high for
an article's paragraphs and low for menus.  Both ratios are smoothed over neighbouring
nodes and fused, and nodes above a threshold mark the content.  The article is the smallest
element around all of it, or the ``article`` or ``main`` element around that; it is returned
with its short nodes, such as headings, but without the parts that their tags or class names
declare as something else.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after "="; elsewhere, and where it is never closed, it is an ordinary character.
_ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+)*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|$)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_IN_ARTICLE = re.compile(r"/(?:article|main)(?:/|$)")
_PUNCTUATION = re.compile(r"[.,;:!?]")

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
RAW = set("script style noscript template textarea title iframe svg".split())
# Elements that stand inside a line of text; all others start a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a new element of the same group ends.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that are never part of an article, and words of class, id or role that say the same.
APART = set("nav footer aside form button select menu dialog".split())
APART_WORDS = set(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies respond share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Words that never name what holds an article: where any text stands outside, these stay apart, however long.
OTHERS_WORDS = set("ad ads advert advertisement advertising comment comments disqus replies respond sponsor sponsored".split())
# Elements that names can set apart.  On a heading or paragraph, "related-work" is what the text is about.
CONTAINERS = set("div section ul ol dl table center fieldset details figure".split())
PARAGRAPHS = set("p li dd td blockquote".split())
# Those that stay apart, however long, where an article stands beside them.
BESIDE = set("nav header footer aside button select menu dialog".split())
# Elements that are a part of a longer text, and never all of it.
PARTS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr blockquote pre figure figcaption section details".split())


@dataclass
class _Element:
    tag: str
    parent: "_Element | None"
    apart: bool
    path: str
    others: bool = False
    held: int = field(default=0)


@dataclass
class _Text:
    text: str
    element: _Element
    block: int


def _parsed(page: str) -> tuple[list[_Text], list[_Element]]:
    """The page's text nodes in order, each with its element and the number of its block, and
    all elements, parents first.  ``apart`` tells what an element's own tag and names declare."""
    element = _Element("", None, False, "")
    elements = [element]
    nodes: list[_Text] = []
    block = at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        start, end = found.span() if found else (len(page), len(page))
        if start > at:
            nodes.append(_Text(html.unescape(page[at:start]), element, block))
        at = end
        if not found or not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            block += 1
        if tag == "br":
            nodes.append(_Text(" ", element, block))
        if found[1]:
            opened = element
            while opened.parent and opened.tag != tag:
                opened = opened.parent
            if opened.parent:
                element = opened.parent
        elif tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif tag not in VOID:
            ends = CLOSED_BY_NEXT.get(tag, ())
            opened = element
            while opened.parent and (opened.tag in INLINE or opened.tag in ends):
                if opened.tag in ends:
                    element = opened.parent
                opened = opened.parent
            words = {w for groups in _NAMED.findall(found[3]) for w in re.split(r"[^a-z]+", "".join(groups).lower())}
            others = tag in CONTAINERS | PARAGRAPHS and bool(words & OTHERS_WORDS)
            named = others or tag in CONTAINERS and bool(words & APART_WORDS)
            # In an article, a header holds the headline.
            header = tag == "header" and not _IN_ARTICLE.search(element.path)
            element = _Element(tag, element, tag in APART or header or named, f"{element.path}/{tag}", others)
            elements.append(element)
    return nodes, elements


def _smoothed(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]


def _content(nodes: list[_Text]) -> np.ndarray:
    """Which nodes carry much text and punctuation, judged by their tag paths."""
    length, marks, count = Counter(), Counter(), Counter()
    for node in nodes:
        path = node.element.path
        length[path] += len(node.text)
        marks[path] += len(_PUNCTUATION.findall(node.text))
        count[path] += 1
    paths = [node.element.path for node in nodes]
    ratio = lambda sums: _smoothed(np.array([sums[p] / count[p] for p in paths], float))
    fused = ratio(length) * (1 + ratio(marks))
    return fused >= min(fused.std(), fused.max())


def _count_held(elements: list[_Element], content: list[_Text]) -> None:
    """Sets ``held``, the number of content nodes inside each element."""
    for element in elements:
        element.held = 0
    for node in content:
        node.element.held += 1
    for element in reversed(elements):
        if element.parent:
            element.parent.held += element.held


def _set_apart(elements: list[_Element], worded: list[_Text]) -> None:
    """Spreads ``apart`` to all that lies inside, except from elements that hold most of the content:
    a name such as ``has-sidebar``, or a form around the page, says nothing about the text in it.
    Comments and adverts may well be most of a page, and are apart wherever other content is."""
    content = [node for node, good in zip(worded, _content(worded)) if good]
    _count_held(elements, content)
    declared: set[int] = set()
    for element in elements:
        if element.apart or id(element.parent) in declared:
            declared.add(id(element))
    article = any(_IN_ARTICLE.search(node.element.path) and id(node.element) not in declared for node in worded)
    elsewhere: set[int] = set()
    for element in elements:
        if element.others or element.tag in BESIDE or id(element.parent) in elsewhere:
            elsewhere.add(id(element))
    own_text = any(id(node.element) not in elsewhere for node in content)
    for element in elements[1:]:
        beside = element.others and own_text or article and element.tag in BESIDE and not _IN_ARTICLE.search(element.path)
        element.apart = element.parent.apart or (element.apart and (beside or 2 * element.held <= len(content)))


def _article(content: list[_Text]) -> _Element:
    """The element that holds all content nodes and what belongs to them."""
    around = content[0].element
    while around.held < len(content):
        around = around.parent
    named = around
    while named and named.tag not in ("article", "main"):
        named = named.parent
    if named:
        return named
    # A table cell may hold a whole page, but then its text stands in elements of its own.
    cell = around.tag in ("td", "th") and all(node.element is around for node in content)
    while around.parent and (cell or around.tag in INLINE or around.tag in PARTS):
        around, cell = around.parent, False
    return around


def main_text(page: str | None) -> str:
    """The article's blocks, each with single spaces, joined by empty lines; empty if there is none."""
    nodes, elements = _parsed(page or "")
    worded = [n for n in nodes if n.text.strip()]
    if not worded:
        return ""
    _set_apart(elements, worded)
    nodes, worded = ([n for n in some if not n.element.apart] for some in (nodes, worded))
    if not worded:
        return ""
    content = [node for node, good in zip(worded, _content(worded)) if good]
    _count_held(elements, content)
    article = _article(content)
    inside = {id(article)}
    for element in elements:
        if id(element.parent) in inside:
            inside.add(id(element))

    blocks: dict[int, list[str]] = defaultdict(list)
    for node in nodes:
        if id(node.element) in inside:
            blocks[node.block].append(node.text)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page in the column ``into``.

    NULL, empty and textless pages give an empty text.  A column named ``into`` is replaced, and
    the page source is left out; repeated rows are kept.
    """
    kept = pages.drop(into) if into != html_column else pages
    others = [c for c in kept.columns if c != html_column]
    ordered = kept.select(*others, html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(len(others)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, into])

    schema = ordered.select(*others, F.lit("").alias(into)).schema
    return ordered.mapInArrow(extract, schema)
