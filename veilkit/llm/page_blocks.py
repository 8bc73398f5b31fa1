"""Text blocks of HTML pages, with the elements around them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Elements that begin and end a block of text; all others stand within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search "
    "section select summary table tbody td tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start ends an open element of the same group.
_CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
           "tr": ("tr",), "option": ("option",)}
# Where the search for such an open element ends.
_SCOPES = frozenset("ul ol dl table tr div article section body td th select".split())
_PURPOSES = frozenset("article aside footer form header main nav section".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|object)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """An open element.

    ``marks`` are the tags and names of it and of all elements around it, and
    ``nearest`` those of the innermost one that says what it is for.
    """

    tag: str
    marks: frozenset[str]
    nearest: frozenset[str]


@dataclass(slots=True)
class Block:
    text: str
    parent: str
    marks: frozenset[str]
    nearest: frozenset[str]
    link_chars: int


def _marks(tag: str, attributes: str) -> set[str]:
    marks = {f"<{tag}>"}
    if attributes:
        for found in _NAMES.findall(attributes):
            marks.update(word.lower() for word in _WORDS.findall(" ".join(found)))
    return marks


def text_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page in order, with character references decoded and white space made single.

    Comments, scripts, styles and other raw content are left out. Missing end
    tags, stray ones and pages that are cut off do no harm.
    """
    stack = [Element("", frozenset(), frozenset())]
    parts: list[str] = []
    links = link_chars = at = 0

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            holder = next((e.tag for e in reversed(stack) if e.tag in BLOCK_TAGS), "")
            yield Block(text, holder, stack[-1].marks, stack[-1].nearest, min(link_chars, len(text)))
        parts.clear()

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at:found.start()])
            link_chars += (found.start() - at) * (links > 0)
        at = found.end()
        if not found["tag"]:
            continue
        tag, ends = found["tag"].lower(), found["end"]
        if tag in BLOCK_TAGS:
            yield from block()
            link_chars = 0
        elif tag == "br":
            parts.append(" ")
        if tag == "a":
            links = 0 if ends else 1
        if ends:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    stack.pop()
                stack.pop()
        elif tag not in VOID_TAGS:
            for depth in range(len(stack) - 1, 0, -1) if tag in _CLOSES else ():
                if stack[depth].tag in _CLOSES[tag]:
                    del stack[depth:]
                    break
                if stack[depth].tag in _SCOPES:
                    break
            own = _marks(tag, found["attributes"])
            outer = stack[-1]
            nearest = frozenset(own) if len(own) > 1 or tag in _PURPOSES else outer.nearest
            stack.append(Element(tag, outer.marks if own <= outer.marks else outer.marks | own, nearest))
    parts.append(html[at:])
    yield from block()
