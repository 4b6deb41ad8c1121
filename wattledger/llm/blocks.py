"""Parse web pages into sequences of leaf text blocks and compute their feature vectors."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import TokenizedTexts

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|iframe|template|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Inline elements (which do not end a block), void elements, and elements implicitly closed by their next sibling.
_INLINE_TAGS = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr math mfrac mi mn mo mrow msqrt msub msup mtext "
    "meter output progress".split()
)
_VOID_TAGS = frozenset("area base col embed hr link meta param track".split())
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Semantic roles inferred from a block's tag path, by tag name and by common attribute keywords.
_TAGS_BY_ROLE = {
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form button label select option fieldset",
    "notice": "dialog",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dd dt",
    "cell": "td th",
    "quote": "blockquote pre figure",
    "section": "section",
    "link": "a",
}
_KEYWORDS_BY_ROLE = {
    "content": "article articlebody content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "header": "byline header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social teaser widget",
    "form": "form login newsletter search signup subscribe",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "comment": "comment comments discussion disqus replies reply respond responses",
}
# IDs are often generated from headings, so only trust an ID made up entirely of these keywords.
# Any other ID that contains a role keyword gets the `topic` role instead.
_TRUSTED_ID_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert area article aside banner bar bottom box breadcrumb breadcrumbs comment comments "
    "consent container content cookie disqus footer header left list main masthead menu nav navbar newsletter "
    "pagination post respond right sidebar site thread top widget wrapper".split()
)
ROLE_BITS = {
    role: 1 << i
    for i, role in enumerate(
        dict.fromkeys([*_TAGS_BY_ROLE, *_KEYWORDS_BY_ROLE, "hidden", "topic"])
    )
}
_ROLE_BY_TAG = {
    tag: ROLE_BITS[role] for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_ROLE_BY_KEYWORD = {
    word: ROLE_BITS[role]
    for role, keywords in _KEYWORDS_BY_ROLE.items()
    for word in keywords.split()
}

WORD_BUCKETS = 128
NUM_FEATURES = 3 * len(ROLE_BITS) + 11 + WORD_BUCKETS


@dataclass(slots=True)
class _Element:
    """An HTML element. `frames` marks page wrappers, which are or contain `<h1>`, `<main>` or the first `<article>`."""

    tag: str
    roles: int
    number: int
    parent: int
    frames: bool = False


class Block(NamedTuple):
    """A leaf text block, with the role bitmasks of its tag path and its position in the DOM tree.

    `roles` holds the roles of the block's own element. Roles along the full path go in `frame` for page
    wrappers and in `part` for other elements, so a wrapper named after its sidebar is not mistaken for one.
    """

    text: str
    roles: int
    frame: int
    part: int
    depth: int
    container: int
    link_chars: int


def _get_keyword_roles(words: Iterable[str]) -> int:
    return sum({_ROLE_BY_KEYWORD.get(word.lower(), 0) for word in words})


def _get_element_roles(tag: str, raw_attrs: str) -> int:
    roles = _ROLE_BY_TAG.get(tag, 0)
    # Classes on these tags describe the whole page or the link target, not a page region.
    if not raw_attrs or tag in ("html", "body", "a"):
        return roles
    attrs = defaultdict(
        str,
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        },
    )
    keywords = _WORD_PATTERN.findall(
        f"{attrs['class']} {attrs['role']} {attrs['itemprop']}"
    )
    is_heading = roles & (ROLE_BITS["headline"] | ROLE_BITS["heading"])
    id_keywords = (
        []
        if is_heading
        else [word.lower() for word in _WORD_PATTERN.findall(attrs["id"])]
    )
    roles |= _get_keyword_roles(
        keywords[:1] if tag in ("article", "main") else keywords
    )
    if id_roles := _get_keyword_roles(id_keywords):
        roles |= (
            id_roles
            if _TRUSTED_ID_KEYWORDS.issuperset(id_keywords)
            else ROLE_BITS["topic"]
        )
    is_hidden = attrs["aria-hidden"].lower() == "true" or "display:none" in "".join(
        attrs["style"].lower().split()
    )
    return roles | ROLE_BITS["hidden"] if is_hidden or "hidden" in attrs else roles


class _BlockParser:
    """Lenient HTML parser that tracks open elements and, like a browser, tolerates unclosed and unmatched tags."""

    def __init__(self):
        self._elements = [_Element("", 0, 0, 0, frames=True)]
        self._open = self._elements[:]
        self._leaves: list[tuple[str, _Element, int, int]] = []
        self._counts = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def text(self, text: str) -> None:
        self._parts.append(html.unescape(text))
        if self._counts["a"]:
            self._link_chars += len(text)

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag != "a":
            self.end_block()
            if self._counts["p"]:
                self.end("p")
        if (
            self._open[-1].tag in _CLOSED_BY.get(tag, ())
            or tag == self._open[-1].tag == "a"
        ):
            self.end(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            self._elements.append(
                _Element(
                    tag,
                    _get_element_roles(tag, raw_attrs),
                    len(self._elements),
                    self._open[-1].number,
                )
            )
            self._open.append(element := self._elements[-1])
            while not element.frames and (
                tag in ("h1", "main") or tag == "article" and tag not in self._counts
            ):
                element.frames, element = True, self._elements[element.parent]
            self._counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag != "a" or self._counts["a"] and self._open[-1].tag != "a":
            self.end_block()
        closed_tag = None
        while self._counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._counts[closed_tag] -= 1

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._leaves.append(
                (text, self._open[-1], len(self._open), self._link_chars)
            )
        self._parts, self._link_chars = [], 0

    def blocks(self) -> list[Block]:
        path_roles = [(0, 0)]
        for element in self._elements[1:]:
            frame, part = path_roles[element.parent]
            path_roles.append(
                (frame | element.roles, part)
                if element.frames
                else (frame, part | element.roles)
            )
        return [
            Block(
                text,
                leaf.roles,
                *path_roles[leaf.number],
                depth,
                leaf.parent,
                link_chars,
            )
            for text, leaf, depth, link_chars in self._leaves
        ]


def parse_blocks(page_html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser, offset = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page_html):
        if match.start() > offset:
            parser.text(page_html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, raw_attrs = match.groups()
        if not tag or (tag := tag.lower()) in _INLINE_TAGS:
            continue
        if tag == "br":
            parser.text(" ")
        elif closing_slash:
            parser.end(tag)
        else:
            parser.start(tag, raw_attrs)
    parser.text(page_html[offset:])
    parser.end_block()
    return parser.blocks()


def extract_features(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a `(num_blocks, NUM_FEATURES)` matrix per page: tag path, size, position and hashed bag of words."""
    block_counts = np.array([len(page) for page in pages], np.int64)
    if not block_counts.sum():
        return [np.zeros((0, NUM_FEATURES), np.float32) for _ in pages]
    texts, *numeric_fields = zip(
        *(block for page in pages for block in page), strict=True
    )
    roles, frame, part, depth, container, link_chars = np.array(
        numeric_fields, np.int64
    )
    path_roles = frame | part
    page_ids = np.repeat(np.arange(len(pages)), block_counts)
    page_starts = (np.cumsum(block_counts) - block_counts)[block_counts > 0]

    def page_max(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.maximum.reduceat(values, page_starts), block_counts[block_counts > 0]
        )

    words = TokenizedTexts(pc.ascii_lower(pa.array(texts, pa.large_string())))
    buckets = np.repeat(np.arange(len(texts)) * WORD_BUCKETS, words.counts)
    buckets += (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    bag_of_words = (
        np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS)
        .reshape(-1, WORD_BUCKETS)
        .astype(np.float32)
    )

    char_counts = np.array([len(text) for text in texts])
    link_density = np.minimum(link_chars / char_counts, 1)
    sibling_group_ids = np.unique(page_ids << 32 | container + 1, return_inverse=True)[
        1
    ]
    group_non_link_chars = (
        np.bincount(sibling_group_ids, char_counts * (1 - link_density))[
            sibling_group_ids
        ]
        + 1
    )
    depth_delta = np.diff(depth, prepend=depth[0]) * (
        np.diff(page_ids, prepend=-1) == 0
    )
    structural_features = [
        np.log1p(words.counts) / 3,
        link_density,
        [text[-1] in ".!?" for text in texts],
        group_non_link_chars / page_max(group_non_link_chars),
        np.log(group_non_link_chars) / 6,
        np.log(np.bincount(sibling_group_ids)[sibling_group_ids]) / 2,
        np.diff(sibling_group_ids, prepend=-1) == 0,
        np.clip(depth_delta, -3, 3) / 3,
        page_max(path_roles & (ROLE_BITS["article"] | ROLE_BITS["main"])) > 0,
        page_max(path_roles & ROLE_BITS["article"]) > 0,
        page_max(path_roles & ROLE_BITS["content"]) > 0,
    ]
    role_bits = np.array(list(ROLE_BITS.values()))
    role_features = [
        masks[:, None] & role_bits > 0 for masks in (path_roles, part, roles)
    ]
    feature_groups = [
        *role_features,
        np.transpose(structural_features),
        bag_of_words / words.counts[:, None],
    ]
    return np.split(
        np.hstack(feature_groups, dtype=np.float32), np.cumsum(block_counts)[:-1]
    )
