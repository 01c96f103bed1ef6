"""Lenient HTML parsing into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)
LAYOUT_TAGS = frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol section summary table tbody tfoot thead ul""".split()
)

_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Keep at most eight digits: that already exceeds the Unicode range, and Python refuses to parse
# integers with thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Element:
    """An HTML subtree spanning blocks `first` to `end`. `digest` hashes only its tags and text."""

    tag: str
    attributes: dict[str, str]
    first: int
    end: int = 0
    digest: int = 0
    silent: bool = False
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed page: text `blocks` in document order and non-empty block `elements` in post-order.

    `linked` flags link-only blocks. Scripts, styles, comments, controls and hidden elements produce
    no text. Missing end tags are inferred and unmatched ones ignored. Parsing takes linear time.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.linked: list[bool] = []
        self.elements: list[Element] = []
        self._open = [Element("", {}, 0)]
        self._depths = Counter()
        self._pending: list[str] = []
        self._in_link, self._only_links = False, True

        leading_text, *parts = _MARKUP_PATTERN.split(html.lstrip("\N{BYTE ORDER MARK}"))
        self._text(leading_text)
        for _, closing_slash, tag, raw_attributes, text in zip(*[iter(parts)] * 5):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            if text:
                self._text(text)
        while len(self._open) > 1:
            self._pop()
        self._flush()

    def _text(self, text: str) -> None:
        if not self._open[-1].silent:
            self._pending.append(unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)))
            self._only_links &= self._in_link or not text.strip(" \t\r\n|·•")

    def _flush(self) -> None:
        if self._pending:
            if block := " ".join("".join(self._pending).split()):
                self.blocks.append(block)
                self.linked.append(self._only_links)
                self._open[-1].content.append(block)
            self._pending, self._only_links = [], True

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attributes.lower()
        elif tag in _LINE_BREAK_TAGS:
            self._flush()
        elif tag in _BLOCK_TAGS or not (
            tag in _VOID_TAGS or raw_attributes.endswith("/")
        ):
            matches = (
                _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
                if raw_attributes
                else ()
            )
            attributes = {name: "".join(values) for name, *values in matches}
            if tag in _BLOCK_TAGS:
                if self._depths["p"]:
                    self._end("p")
                while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._pop()
                self._flush()
            skip_text = (
                self._open[-1].silent
                or tag in _NON_TEXT_TAGS
                or _is_hidden(tag, attributes)
            )
            if tag in _BLOCK_TAGS or skip_text:
                self._open.append(
                    Element(tag, attributes, len(self.blocks), silent=skip_text)
                )
                self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._depths[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._flush()

    def _pop(self) -> str:
        if not self._open[-1].silent:
            self._flush()
            self._in_link = False
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element.content:
            element.end = len(self.blocks)
            element.digest = (
                xxh3_64_intdigest("\n".join([element.tag, *element.content])) >> 1
            )
            self._open[-1].content.append(f"\t{element.digest}")
            self.elements.append(element)
        return element.tag


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden. `html` and `body` are exempt, as scripts unhide them."""
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
