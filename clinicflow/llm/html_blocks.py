"""Text blocks of a web page, with the traits that tell content from boilerplate."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose content is never text of the page.
SILENT_TAGS = "script|style|template|noscript|svg|math|iframe|object|canvas|textarea|select|button|title"

#: Elements that hold navigation, notices and the like.
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog header fieldset".split())

#: Words in class, id and role attributes that mark content or boilerplate.
CONTENT_WORDS = frozenset("article content entry main post story".split())
REPLY_WORDS = frozenset("comment comments discussion disqus replies reply respond responses".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner bottombar breadcrumb breadcrumbs consent cookie "
    "cookies copyright footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion related search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar topbar widget".split()
)

#: Words that say where an element stands or that it holds others, not what it is.
PLACE_WORDS = frozenset(
    "area bar block body bottom box center column container inner item left list outer page region right section site slot "
    "text top unit wrap wrapper".split()
)

#: Hints of elements by their tag and by their names, and of a name that is only partly about boilerplate.
TAG_HINT, FURNITURE_NAME_HINT, CONTENT_NAME_HINT, PART_HINT = 1.0, 0.75, 0.5, 0.25

# Every alternative ends at its end mark or with the page and gives nothing back, so time grows
# with the length of the page, whatever is left open.  A quote that is never closed is a character.
_VALUES = r"\"[^\"]*\"|'[^']*'|[\"']"
_ATTRIBUTES = rf"(?:[^>\"']|{_VALUES})*+"
# A tag's name goes on to white space, "/" or ">": <svg-icon> is no <svg>.  Of the silent elements,
# only svg and math can be closed by their own tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)(?=[\s/])(?:[^>\"'/]|{_VALUES}|/(?!>))*+/>"
    rf"|<({SILENT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """A stretch of text between block-level tags."""

    text: str
    linked: int
    #: From 1, clearly marked as content, to -1, clearly marked as boilerplate; 0 if the page doesn't say.
    hint: float
    parent: int
    heading: bool
    listed: bool


def _hint(tag: str, attributes: str, around: float) -> tuple[float, bool]:
    """Hint of an element inside another, and whether it holds readers' replies.

    A name such as "site-footer" speaks of nothing but boilerplate.  One such as "has-sidebar" or
    "entry-header" mentions it among other things, which makes the element only a little suspicious.
    """
    if tag in ("html", "body"):
        return around, False
    names: list[set[str]] = []
    for found in _NAMES.finditer(attributes):
        names += ({w.lower() for w in _NAME_WORDS.findall(name)} for name in (found[1] or found[2] or found[3] or "").split())
    if any(words & REPLY_WORDS for words in names):
        return -TAG_HINT, True
    if tag in ("article", "main"):
        return TAG_HINT, False
    if tag in FURNITURE_TAGS and not (tag == "header" and around > 0):
        return -TAG_HINT, False
    suspicious = [words for words in names if words & FURNITURE_WORDS]
    if any(words <= FURNITURE_WORDS | PLACE_WORDS for words in suspicious):
        return min(around, -FURNITURE_NAME_HINT), False
    if around >= 0 and any(words & CONTENT_WORDS and words <= CONTENT_WORDS | PLACE_WORDS for words in names):
        return max(around, CONTENT_NAME_HINT), False
    return (max(around - PART_HINT, -CONTENT_NAME_HINT) if suspicious and around > -CONTENT_NAME_HINT else around), False


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space collapsed and character references decoded.

    Comments, scripts, styles and other silent elements are left out; unclosed ones end
    with the page.  Unclosed and surplus tags are tolerated.
    """
    found: list[Block] = []
    # An open element is (tag, hint, replies, number); a new number is a new parent.
    stack: list[tuple[str, float, bool, int]] = [("", 0.0, False, 0)]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked, in_link, number = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            tag, hint, _, parent = stack[-1]
            heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            if tag in ("p", "li") or heading:
                parent = stack[-2][3]
            found.append(Block(text, linked, hint, parent, heading, tag == "li"))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        text = token[5]
        if text is not None:
            text = html.unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text)
            continue
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in BLOCK_TAGS:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        if tag in VOID_TAGS:
            continue
        if token[2]:
            if open_tags.get(tag):
                while True:
                    last = stack.pop()[0]
                    open_tags[last] -= 1
                    if last == tag:
                        break
            continue
        if stack[-1][0] == "p" or (tag == "li" and stack[-1][0] == "li"):
            open_tags[stack.pop()[0]] -= 1
        _, around, replies, _ = stack[-1]
        hint, answers = (around, True) if replies else _hint(tag, token[4] or "", around)
        number += 1
        stack.append((tag, hint, replies or answers, number))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    close_block()
    return found
