"""The main text of web pages by tag-path ratios.

Text of one kind sits under one path of tags from the root, and article text
is long and punctuated where menus and notices are short. For every path of a
page its text length and punctuation per text node are fused into one ratio,
which is smoothed with the best one of the section around it. Paths well below
the page's best are left out.

What a page says about itself only weighs: text in an ``<article>`` or
``<main>`` counts more, and text in elements that name themselves as adverts,
the like counts far less, unless such an element holds most of the page. Reader
comments count that little however long they are. Navigation, footers, asides
and controls never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.words import blocks

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|xmp)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?][^>]*+>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_SECTIONS = set("article aside body div main section td".split())
_ARTICLES = {"article", "main"}
#: Parts of an article that are often short; they go with its best section, whatever wraps them.
_PARTS = set("blockquote figure h1 pre table".split())
#: Elements that hold no article text.
_ASIDE = set("aside button dialog footer form head menu nav object select".split())
#: Words in the class names, ids and roles of elements that hold what readers wrote.
_READER_WORDS = set("comment comments discussion disqus livefyre replies reply respond responses".split())
#: The same of other elements that rarely hold article text.
_ASIDE_WORDS = set(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs complementary contentinfo cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice outbrain pagination popup promo related search share sharing "
    "sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: Beside one of these a word only says what an element has or allows.
_STATES = set("category closed disabled enabled format has is no open status tag type with without".split())
_SEPARATOR = re.compile(r"[-_]+")
_DIGITS = re.compile(r"\d+")
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")

#: A path stays if its ratio is at least this share of the page's best.
THRESHOLD = 0.2
#: Weights of text in an article, and in an element with a name of :data:`_ASIDE_WORDS`.
MARKED, NAMED = 1.25, 0.01
#: Characters from which an element that holds most of a page's text is not set aside for its name, if readers didn't write it.
LEAST_STORY = 500
#: Characters and punctuation marks per text node beyond which text is no more of an article.
ENOUGH_LENGTH, ENOUGH_MARKS = 300, 5


class Place(NamedTuple):
    """Where a text stands: its path, the section and the articles around it, and the elements that a name sets apart."""

    path: str = ""
    section: str = ""
    articles: tuple[str, ...] = ()
    named: tuple[int, ...] = ()
    aside: bool = False
    by_readers: bool = False


def _names(attributes: str) -> list[str]:
    """The classes, id and role that an element gives itself."""
    return " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split() if "=" in attributes else []


def _name_words(names: list[str]) -> set[str]:
    """The words of class names like ``cookie-banner``, without those of names like ``has-sidebar``."""
    parts = (_SEPARATOR.split(name) for name in names)
    return {word for words in parts if _STATES.isdisjoint(words) for word in words}


def _all_of(article: str) -> str:
    """The name of an article with all sections in it."""
    return f"{article} *"


def _inside(place: Place, tag: str, names: list[str], at: int) -> Place:
    """The place of text in an element that itself stands at ``place``."""
    words = _name_words(names) if names and tag not in ("html", "body") else set()
    by_readers = not _READER_WORDS.isdisjoint(words)
    named = by_readers or not _ASIDE_WORDS.isdisjoint(words)
    # Sections of an article often have an id each, and are still of one kind.
    told_apart = named or (tag in _SECTIONS and not (place.articles and tag == "section"))
    path = f"{place.path}/{tag}.{_DIGITS.sub('', ' '.join(names))}" if names and told_apart else f"{place.path}/{tag}"
    articles = (*place.articles, path) if tag in _ARTICLES else place.articles
    if articles and tag in _PARTS:
        section = _all_of(articles[-1])
    elif tag in _SECTIONS and not (articles and tag == "td"):
        section = path
    else:
        section = place.section
    aside = place.aside or tag in _ASIDE or (tag == "header" and not articles)
    return Place(path, section, articles, (*place.named, at) if named else place.named, aside, by_readers or place.by_readers)


def text_nodes(html: str) -> Iterator[tuple[str, Place, int]]:
    """Each text outside set-aside elements, with its place and block number."""
    stack = [("", Place())]
    block = at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at and not stack[-1][1].aside:
            yield html[at : found.start()], stack[-1][1], block
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            block += 1
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag == "br" and not stack[-1][1].aside:
            yield " ", stack[-1][1], block
        if tag in _VOID:
            continue
        if tag in _BLOCKS:  # a new block ends an open paragraph, a list item the one before it
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or stack[i][0] == tag == "li":
                    del stack[i:]
                    break
                if stack[i][0] in _SECTIONS or stack[i][0] in ("ul", "ol"):
                    break
        stack.append((tag, _inside(stack[-1][1], tag, _names(found["attributes"]), at)))
    if at < len(html) and not stack[-1][1].aside:
        yield html[at:], stack[-1][1], block


def _fused(length: int, marks: int, nodes: int) -> float:
    # The constant keeps a few characters more or less from deciding on pages of a few words.
    return (min(length / nodes, ENOUGH_LENGTH) + 20) * (1 + min(marks / nodes, ENOUGH_MARKS))


def _content(nodes: list[tuple[str, Place, int]]) -> set[Place]:
    """The places whose text is the page's content."""
    sums: dict[Place, list[int]] = {}
    held: Counter[int] = Counter()
    for text, place, _ in nodes:
        if length := len(text.strip()):
            own = sums.setdefault(place, [0, 0, 0])
            own[0] += length
            own[1] += len(_PUNCTUATION.findall(text))
            own[2] += 1
            for element in place.named:
                held[element] += length
    most = max(LEAST_STORY, sum(length for length, _, _ in sums.values()) / 2)

    paths: dict[tuple, list[int]] = {}
    keys = {}
    for place, own in sums.items():
        set_apart = place.by_readers or any(held[element] < most for element in place.named)
        weight = (MARKED if place.articles else 1.0) * (NAMED if set_apart else 1.0)
        keys[place] = key = (place.path, place.section, place.articles, weight)
        paths[key] = [a + b for a, b in zip(paths.get(key, (0, 0, 0)), own)]
    ratios = {key: _fused(*total) for key, total in paths.items()}
    best: dict[tuple, float] = {}
    for (_, section, articles, weight), ratio in ratios.items():
        for around in (section, *map(_all_of, articles)):
            best[around, weight] = max(best.get((around, weight), 0.0), ratio)
    scores = {key: key[3] * (ratio + best[key[1], key[3]]) / 2 for key, ratio in ratios.items()}
    least = THRESHOLD * max(scores.values(), default=0.0)
    return {place for place, key in keys.items() if scores[key] >= least}


def main_text(html: str | None) -> str:
    """The text of a page's article: one line for each block, in page order."""
    nodes = [(unescape(text) if "&" in text else text, place, block) for text, place, block in text_nodes(html or "")]
    content = _content(nodes)
    lines: dict[int, list[str]] = {}
    for text, place, block in nodes:
        if place in content or text.isspace():
            lines.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines.values())))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` but ``html``, with ``text``, the page's main text.

    A null or empty page has an empty text. A column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, html):
            texts = pa.array([main_text(page) for page in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, "text"])

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])
    return pages.select(*kept, F.col(html).cast("string").alias(html)).mapInArrow(run, schema)
