"""Parse HTML into flat arrays of nodes in document order, tolerating unclosed and unmatched tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable

# Element roles, inferred from the tag and from keywords in class, id and role. Each node stores them as a bitmask.
TAG_ROLES = {
    "container": "div td center article main",
    "paragraph": "p pre blockquote figure figcaption address",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "section": "section details summary hgroup",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset legend button label select option",
}
ATTRIBUTE_ROLES = {
    "article": "article articlebody post entry story hentry",
    "main": "main content maincontent text body prose primary",
    "menu": "nav navbar navigation navi topnav sidenav menu menubar breadcrumb breadcrumbs pagination pager toc skip",
    "header": "header masthead topbar toolbar hdr logo",
    "footer": "footer foot ftr contentinfo colophon copyright legal",
    "sidebar": "sidebar side aside complementary widget widgets rail related recommended popular trending teaser tags",
    "notice": "notice notification cookie cookies consent gdpr alert popup modal dialog overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adsbygoogle sponsor sponsored promo banner",
    "form": "form search login signup subscribe newsletter share sharing social",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
}
ROLES = tuple(dict.fromkeys(("text", "hidden", *TAG_ROLES, *ATTRIBUTE_ROLES)))
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLES)}


def _bits_by_word(words_by_role: dict[str, str]) -> Counter[str]:
    bits = Counter()
    for role, words in words_by_role.items():
        bits.update(dict.fromkeys(words.split(), ROLE_BITS[role]))
    return bits


_TAG_BITS = _bits_by_word(TAG_ROLES)
_WORD_BITS = _bits_by_word(ATTRIBUTE_ROLES)
_BLOCK_TAGS = _TAG_BITS.keys() - {"button", "label", "select"} | {"br", "hr", "body"}
_CHILDLESS_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Open elements that a start tag implicitly closes, innermost first. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Unterminated markup matches to the end of the page, so the regex never backtracks.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\b[^>]*+>?|\Z)
    | <(?:[!?]|/(?![a-z]))[^>]*+>?
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE_PATTERNS = {
    "hidden": re.compile(""),
    "aria-hidden": re.compile("true"),
    "style": re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE),
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


def _attribute_bits(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD_PATTERN.findall(value):
                bits |= _WORD_BITS[word.lower()]
        elif name in _HIDDEN_ATTRIBUTE_PATTERNS and _HIDDEN_ATTRIBUTE_PATTERNS[
            name
        ].search(value):
            bits |= ROLE_BITS["hidden"]
    return bits


class Nodes:
    """The DOM nodes of a batch of pages in preorder. ``ends`` holds the exclusive end index of each subtree.

    Each page has a root, which is its own parent. Text nodes are leaves, and those that a browser would
    render as one paragraph share an id in ``blocks``. Inline elements without a role get no node.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.roles: list[int] = []
        self.leaves: list[int] = []
        self.texts: list[str] = []
        self.blocks: list[int] = []
        self.linked: list[bool] = []
        self._block = 0
        for page in pages:
            self._read(page or "")

    def _read(self, page: str) -> None:
        self.roots.append(len(self.parents))
        self._open, self._open_tags = [("", len(self.parents))], Counter()
        self._add(ROLE_BITS["container"])
        position = 0
        for match in _MARKUP_PATTERN.finditer(page):
            self._text(page[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(page[position:])
        while self._open:
            self._close()

    def _add(self, role_bits: int) -> int:
        self.parents.append(self._open[-1][1])
        self.ends.append(len(self.parents))
        self.roles.append(role_bits)
        return len(self.parents) - 1

    def _text(self, text: str) -> None:
        if not text:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        if text.strip():
            self.leaves.append(self._add(ROLE_BITS["text"]))
            self.texts.append(text)
            self.blocks.append(self._block)
            self.linked.append(self._open_tags["a"] > 0)
        elif self.texts and not self.texts[-1].endswith(" "):
            self.texts[-1] += " "

    def _start(self, tag: str, attributes: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if tag in _CHILDLESS_TAGS:
            return
        if tag in _BLOCK_TAGS or tag == "a":
            self._end("a" if tag == "a" else "p")
        for implied_tag in _IMPLIED_END_TAGS.get(tag, "").split():
            if self._open[-1][0] == implied_tag:
                self._close()
        role_bits = _TAG_BITS[tag] | _attribute_bits(attributes)
        self._open.append(
            (tag, self._add(role_bits) if role_bits else self._open[-1][1])
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        # An inline end tag cannot close elements outside its enclosing block.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            if self._close() == tag:
                break

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._block += not self._open
        self.ends[node] = len(self.parents)
        return tag
