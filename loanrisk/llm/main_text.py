"""Main text of web pages by tag-path ratios.

Every block of text has a tag path, from the root of the page to the element
that holds it.  Text length and punctuation are summed per path: an article
repeats one path with long, punctuated text, while menus repeat theirs with
short labels.  The ratios are smoothed along the page and fused with the
unsmoothed ones.  Paths above a share of the best one tell where the content is:
in the article elements that hold them, if the best one lies in such an element,
and else in the innermost element around them all.  Everything in there is main
text, short list items, table cells and headlines too, and so is a headline that
stands before it.  Parts that the page itself marks as menus, notices, adverts,
forms, reader comments and the like never are.  Where a name only hints at such
a part, as "social-policy" does, the ratios of its paths decide.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.1

# Elements whose content is not markup; it ends at their own end tag.
_RAW = "script|style|noscript|template|textarea|iframe|svg|title|annotation|xmp|noembed|noframes"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Elements that only mark words within a block; their text belongs to the block around them.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mrow ms mspace msqrt mroot mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = frozenset("nav footer aside form head button select option menu dialog object audio video canvas".split())
# Elements that are part of a text and never hold a whole one.
_PARTS = frozenset("p pre h1 h2 h3 h4 h5 h6 blockquote ul ol li dl dt dd figure figcaption header hgroup".split())
# What closes an element that the page leaves open: the same kind of element, up to the nearest of these parents.
_CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Words in class, id and role names of parts that are not the article,
_SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements sponsored promo promos banner banners sidebar sidebars comment comments "
    "disqus reply replies response responses cookie cookies consent notice notices alert alerts menu menus nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead topbar toolbar related recommended share sharing social newsletter subscribe signup "
    "login popup modal overlay search widget widgets pagination pager complementary contentinfo dialog".split()
)
# and words that such names add to them without meaning anything else.
_PLAIN_WORDS = frozenset(
    "area article articles author bar block body bottom box button buttons col column container content desktop fixed form global "
    "group head header inner item items left link links list main mobile more outer page panel post posts primary right row "
    "secondary section site sticky stories story text thread title top wrap wrapper".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of text with its tag path, the places in the page of the elements on it, and of those with a doubtful name."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    doubtful: tuple[int, ...] = ()


def _blocks(page: str) -> list[Block]:
    """Text blocks in page order, without the marked parts."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool, int, bool]] = []  # tag, tag with names, skipped, place, doubtful
    depth: Counter[str] = Counter()  # open elements by tag
    text: list[str] = []

    def close_block() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined and not (stack and stack[-1][2]):
                places = tuple(s[3] for s in stack)
                blocks.append(Block(tuple(s[1] for s in stack), places, joined, tuple(s[3] for s in stack if s[4])))
            text.clear()

    def close_from(i: int) -> None:
        depth.subtract(s[0] for s in stack[i:])
        del stack[i:]

    def close_open(tags: set[str], parents: set[str]) -> None:
        if any(depth[t] for t in tags):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in parents:
                    return
                if stack[i][0] in tags:
                    return close_from(i)

    skipped_inline: list[str] = []  # open words-level elements inside a marked one, innermost last
    at = 0
    # No tag ends after the last ">"; looking for one from every "<" there would take long.
    for m in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if m.start() > at and not skipped_inline:
            text.append(page[at : m.start()])
        at = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag in _INLINE or tag == "br":
            if tag == "br":
                text.append(" ")
            elif m["end"]:
                if skipped_inline and skipped_inline[-1] == tag:
                    skipped_inline.pop()
            elif tag not in _EMPTY and (skipped_inline and skipped_inline[-1] == tag or _marked(_attributes(m), ("class", "role"))):
                skipped_inline.append(tag)
            continue
        skipped_inline.clear()
        close_block()
        if m["end"]:
            if depth[tag]:
                close_from(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        close_open({"p"}, {"td", "th", "button", "object"})
        if tag in _CLOSED_BY:
            close_open(*_CLOSED_BY[tag])
        if tag in _EMPTY:
            continue
        attributes = _attributes(m)
        whole = tag in {"html", "body", "article", "main"}
        marked = None if whole else _marked(attributes, ("class", "role") if tag in _HEADINGS else ("class", "role", "id"))
        skipped = bool(stack and stack[-1][2]) or tag in _SKIPPED or (tag == "header" and not depth["article"] + depth["main"]) or bool(marked)
        names = attributes.get("class", "")
        depth[tag] += 1
        stack.append((tag, f"{tag}.{names}" if names else tag, skipped, m.start(), marked is None and not whole))
    if not skipped_inline:
        text.append(page[at:])
    close_block()
    return blocks


def _attributes(element: re.Match[str]) -> dict[str, str]:
    """Attributes of an element by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(element["attributes"]):
        found.setdefault(name.lower(), next(filter(None, values), ""))
    return found


def _marked(attributes: dict[str, str], names: tuple[str, ...]) -> bool | None:
    """Whether an element is hidden or named as something other than the article; None if a name only hints at it."""
    if not attributes:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(attributes.get("style", "")):
        return True
    hint = False
    for name in " ".join(attributes.get(n, "") for n in names).split():
        words = {w.lower() for w in _WORDS.findall(name)}
        if words & _SKIPPED_WORDS:
            if words <= _SKIPPED_WORDS | _PLAIN_WORDS:
                return True
            hint = True
    return None if hint else False


def _tag(step: str) -> str:
    return step.split(".")[0]


def _article_depth(path: tuple[str, ...]) -> int:
    """Number of steps down to the outermost article element; 0 outside such elements."""
    return next((i for i, step in enumerate(path, 1) if _tag(step) == "article"), 0)


def _path_ratios(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text, _ in blocks:
        length[path] += len(text)
        marks[path] += sum(map(text.count, ".,;:!?。，、"))
        nodes[path] += 1
    fused = {}
    # Text beside an article element gains nothing from what is in it, nor the other way round.
    for inside in (True, False):
        paths = [p for p in nodes if bool(_article_depth(p)) == inside]
        ratio = [length[p] / nodes[p] * (1 + marks[p] / nodes[p]) * math.sqrt(nodes[p]) for p in paths]
        around = [ratio[:1] + ratio, ratio, ratio[1:] + ratio[-1:]]
        smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(*around)]
        fused |= {p: math.sqrt(r * s) for p, r, s in zip(paths, ratio, smooth, strict=True)}
    return fused


def _headline(blocks: list[Block], first: int, kept: list[Block]) -> list[Block]:
    """The headline before the first kept block, with what stands beside it, such as a byline; empty if the text has its own."""
    for rank in ("h1", "h2"):
        if any(_tag(step) == rank for b in kept for step in b.path):
            return []
        for i in range(first - 1, -1, -1):
            path, elements, *_ = blocks[i]
            if path and _tag(path[-1]) == rank and not _article_depth(path):
                return [b for b in blocks[i:first] if b.elements[:-1] == elements[:-1]]
    return []


def _main_blocks(blocks: list[Block], threshold: float) -> list[Block]:
    ratios = _path_ratios(blocks)
    if not ratios:
        return []
    best = max(ratios, key=ratios.__getitem__)
    # An element with a doubtful name stays if it holds text like the article's.
    weight: dict[int, float] = defaultdict(float)
    for b in blocks:
        for place in b.doubtful:
            weight[place] = max(weight[place], ratios[b.path])
    blocks = [b for b in blocks if all(weight[place] >= threshold * ratios[best] for place in b.doubtful)]
    depth = {p: _article_depth(p) for p in ratios}
    content = [b for b in blocks if ratios[b.path] >= threshold * ratios[best]]
    parents = {b.path[:-1] for b in content}
    articles = {b.elements[depth[b.path] - 1] for b in content if depth[b.path]}
    around = None
    if not depth[best]:
        outside = [b for b in content if not depth[b.path]]
        around = commonprefix([b.elements for b in outside])
        while around and _tag(outside[0].path[len(around) - 1]) in _PARTS:
            around = around[:-1]

    def is_kept(b: Block) -> bool:
        if depth[b.path] and b.elements[depth[b.path] - 1] in articles:
            return True
        if around is not None and b.elements[: len(around)] == around:
            return True
        # What stands like the content in an element of the same kind, such as a closing line in a box of its own.
        return b.path[:-1] in parents and (depth[b.path] > 0 or not depth[best])

    places = [i for i, b in enumerate(blocks) if is_kept(b)]
    kept = [blocks[i] for i in places]
    return _headline(blocks, places[0], kept) + kept


def extract(page: str | None, threshold: float = THRESHOLD) -> str:
    """Main text of a page, one line per block; empty for an empty page or one without text."""
    return "\n".join(b.text for b in _main_blocks(_blocks(page or ""), threshold))


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    A null page counts as empty and has an empty text.  Repeated rows each give
    a row; null ids and addresses stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                texts = [extract(p, threshold) for p in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
