"""Fault-tolerant parsing of web pages into their block structure.

Nodes are block elements and the text runs between them; inline elements are merged into the enclosing text run. The
nodes of a batch of pages are stored in document order, so a subtree is a contiguous index range.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by node kind. Custom elements are treated as boxes, and all other tags as inline.
KIND_TAGS = {
    "text": "",
    "box": "div center hgroup address hr",
    "section": "section",
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption details summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "chrome": "nav aside footer menu dialog",
    "header": "header",
    "form": "form fieldset search",
    "control": "button select label legend noscript template svg iframe object video audio canvas",
}

# Keywords in class, id and role attributes, grouped by the type of content they indicate.
CUE_WORDS = {
    "content": "article body content entry main post prose story text",
    "chrome": "aside breadcrumb breadcrumbs colophon copyright crumbs foot footer legal menu nav navbar navigation "
    "pager pagination rail side sidebar toolbar widget",
    "header": "brand head header logo masthead top topbar",
    "inset": "alert banner byline consent cookie cookies disclaimer gdpr modal more notice overlay popular popup "
    "recommended related share sharing social tags teaser trending",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "hidden": "hidden invisible",
}

KINDS = {kind: number for number, kind in enumerate(KIND_TAGS)}
CUES = {cue: 1 << bit for bit, cue in enumerate(CUE_WORDS)}

# Set in the cue bitmask of an id that contains any word not listed in CUE_WORDS.
OTHER_WORD_BIT = 1 << len(CUES)

_KIND_BY_TAG = {
    tag: KINDS[kind] for kind, tags in KIND_TAGS.items() for tag in tags.split()
}
_CUE_BY_WORD = {
    word: CUES[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}

# Tags that only separate words, tags that have no end tag, and the open elements that a start tag implicitly closes.
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"((?:[^<]++|<(?![a-z!?/]))++)"
    r"|<!--.*?(?:-->|\Z)"
    rf"""|<(script|style|title|textarea)(?=[\s>]){_ATTRIBUTES}(?<![\s"']/)>(.*?)(?:</\2\b[^>]*+>?|\Z)"""
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Indexes of the node fields that are read or updated during parsing.
_END, _MARKED, _SLUGGED = 0, 1, -1

# Maximum text length, in characters, when checking whether an id is a slug of that text.
_MAX_SLUG_LENGTH = 200


class _ElementDescriptor(NamedTuple):
    """Features parsed from a start tag. Elements with the same tag and class share a ``signature``."""

    cues: int
    signature: int
    id_cues: int
    id_words: frozenset[str]


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(name)))


def _describe_element(tag: str, attributes: str) -> _ElementDescriptor:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    cues = {_CUE_BY_WORD.get(word, 0) for word in _tokenize_name(names)}
    id_words = _tokenize_name(values.get("id", ""))
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    ):
        cues.add(CUES["hidden"])
    id_cues = {_CUE_BY_WORD.get(word, OTHER_WORD_BIT) for word in id_words}
    return _ElementDescriptor(
        sum(cues),
        zlib.crc32(f"{tag} {values.get('class', '')}".encode()),
        sum(id_cues),
        id_words,
    )


class Forest:
    """The nodes of a batch of pages as columnar arrays.

    A page's root is its own ``parent``, and ``end`` is the exclusive end index of a node's subtree.

    Text nodes have a character count (``chars``), a link character count (``links``), a count of periods and commas
    (``stops``) and a flag for whether their text appears in the page title (``echoes``).

    Elements have a bitmask of ``cues`` from their class and role. ``id_cues`` is stored separately because an id is
    often just a heading slug. ``slugged`` is set if the element's first text run contains every word of its id.
    """

    def __init__(self, pages: Iterable[str], label_attribute: str | None = None):
        """Parse ``pages``, optionally reading labels from ``label_attribute``.

        ``marked`` flags the nodes whose nearest labelled element (the node itself or an ancestor) has the value 1.
        """
        self._marker = (
            re.compile(rf"""{re.escape(label_attribute)}=["']?([01])""")
            if label_attribute
            else None
        )
        self._described: dict[tuple[str, str], _ElementDescriptor] = {}
        self._nodes: list[list[int]] = []
        self.texts: list[str] = []
        for page in pages:
            self._read(page)
        columns = np.array(self._nodes, np.int64).reshape(-1, 12).T.copy()
        self.end, self.marked, self.parent, self.kind, self.cues, self.signature = (
            columns[:6]
        )
        self.chars, self.links, self.stops, self.echoes, self.id_cues, self.slugged = (
            columns[6:]
        )
        self.roots = np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def _read(self, page: str) -> None:
        self._open, self._open_tags = [("", len(self._nodes))], Counter()
        self._run, self._linked, self._link_depth, self._title = [], 0, 0, ""
        self._unread_ids: list[tuple[int, frozenset[str]]] = []
        self._nodes.append(
            [0, 0, len(self._nodes), KINDS["box"], 0, 0, 0, 0, 0, 0, 0, 0]
        )
        self.texts.append("")
        for text, raw_tag, raw_text, closing, tag, attributes in _TOKEN.findall(
            _OVERLONG_REFERENCE.sub("�", page)
        ):
            if text:
                self._run.append(html.unescape(text))
                self._linked += len(self._run[-1].strip()) if self._link_depth else 0
            elif closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag.lower() == "title":
                self._title = self._title or " ".join(html.unescape(raw_text).split())
        self._end_run()
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        label_match = self._marker and self._marker.search(attributes)
        if tag in _BREAK_TAGS:
            self._run.append(" ")
            if label_match:
                self._nodes[self._open[0][1]][_MARKED] = int(label_match[1])
            return
        kind = _KIND_BY_TAG.get(tag, KINDS["box"] if "-" in tag else None)
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        if tag == "a" or tag in _VOID_TAGS or not (kind or attributes):
            return
        if (tag, attributes) not in self._described:
            self._described[tag, attributes] = _describe_element(tag, attributes)
        cues, signature, id_cues, id_words = self._described[tag, attributes]
        if not kind and not cues & (CUES["hidden"] | CUES["advert"]):
            return
        self._end_run(" " if kind else "")
        if kind and kind != KINDS["control"]:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if attributes.endswith("/") and attributes[-2:-1] in " \"'":
            return
        parent = self._open[-1][1]
        self._open.append((tag, len(self._nodes)))
        self._open_tags[tag] += 1
        label = int(label_match[1]) if label_match else self._nodes[parent][_MARKED]
        self._unread_ids += [(len(self._nodes), id_words)] * bool(id_words)
        self._nodes.append(
            [
                0,
                label,
                parent,
                kind or KINDS["box"],
                cues,
                signature,
                0,
                0,
                0,
                0,
                id_cues,
                0,
            ]
        )
        self.texts.append("")

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag] and (tag in _KIND_BY_TAG or "-" in tag):
            self._end_run()
            while self._close() != tag:
                pass
        elif self._open[-1][0] == tag:
            self._end_run("")
            self._close()
        elif tag in _KIND_BY_TAG or tag in _BREAK_TAGS:
            self._run.append(" ")

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes[node][_END] = len(self._nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self, separator: str = " ") -> None:
        raw_text = "".join(self._run)
        text = " ".join(raw_text.split())
        if not text:
            self._run = [separator or raw_text[:1]]
            return
        parent = self._open[-1][1]
        punctuation_count = text.count(".") + text.count(",") + text.count("。")
        stats = [
            len(text),
            min(self._linked, len(text)),
            punctuation_count,
            text in self._title,
            0,
            0,
        ]
        while self._unread_ids:
            node, id_words = self._unread_ids.pop()
            is_open = not self._nodes[node][_END]
            self._nodes[node][_SLUGGED] = (
                is_open
                and len(text) <= _MAX_SLUG_LENGTH
                and id_words <= _tokenize_name(text)
            )
        self._nodes.append(
            [
                len(self._nodes) + 1,
                self._nodes[parent][_MARKED],
                parent,
                KINDS["text"],
                0,
                0,
                *stats,
            ]
        )
        self.texts.append(raw_text + separator)
        self._run, self._linked = [separator], 0
