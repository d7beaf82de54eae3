"""Small HTML reader: the blocks of text of a page, and what part of the page each belongs to."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Where markup starts: comments, elements whose content is no text, declarations, and tags.  A tag without angle brackets in
# its attributes is read whole; what this tries in vain ends at the next bracket.
START = re.compile(
    r"<(?:(?P<comment>!--)|(?P<declaration>[!?])|(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b"
    r"|(?P<closes>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?:(?P<attributes>(?:[^<>\"']++|\"[^\"<>]*+\"|'[^'<>]*+')*+)(?P<whole>>))?+)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"(?<![a-zA-Z:-])([a-zA-Z:-]++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
# Of a number in a character reference, the digits that count: no leading zeros, and eight are beyond any character.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})(?:0++(?=[0-9]))?([0-9]{1,8}+)[0-9]*+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and name parts that mark what is not the article.
CHROME = frozenset("nav footer aside form button dialog menu object head".split())
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget complementary contentinfo alert".split())
ARTICLE_NAMES = frozenset({"articlebody"})
# Elements whose id can mark page furniture inside an article; headings, sections and anchors have ids made from their heading.
GROUPS = frozenset("div ul ol".split())


class Block(NamedTuple):
    text: str
    zone: str  # "article", "chrome", or "open" where the markup doesn't say


def _zone(tag: str, attributes: str, inside: str) -> str:
    """The zone of what an element holds, given the zone around it."""
    if inside == "chrome" or tag in CHROME or tag == "header" and inside != "article":
        return "chrome"
    if attributes:
        values = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(attributes)}
        if inside == "article":
            # Only whole names count here: "related-work" is a part of the text.
            names = f"{values.get('class', '')} {values.get('role', '')}".split()
            if tag in GROUPS and "section" not in names:
                names.append(values.get("id", ""))
        else:
            names = re.split(r"[\s_-]+", " ".join(values.get(k, "") for k in ("class", "id", "role")))
        if not CHROME_NAMES.isdisjoint(names) or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", ""):
            return "chrome"
        if values.get("itemprop") in ARTICLE_NAMES or values.get("role") in ("main", "article"):
            return "article"
    return "article" if tag in ("article", "main") else inside


def decode(text: str) -> str:
    """Character references decoded, also numeric ones with thousands of digits, which ``unescape`` refuses."""
    return unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class TagEnds:
    """Finds the ``>`` that ends a tag, outside of quotes, for tags asked for in their order.

    What a search without success has read is not read again, so a page of broken
    tags takes no longer than any other of its length.
    """

    SPECIAL = re.compile("[>\"']")

    def __init__(self, html: str):
        self.html, self.dead = html, set()
        self.last = {c: html.rfind(c) for c in ">\"'"}
        self.next = -1  # the first special character from the last tag on

    def _special(self, at: int) -> int:
        found = self.SPECIAL.search(self.html, at)
        return found.start() if found else len(self.html)

    def after(self, at: int) -> int:
        """The place of the ``>``, or -1 if the tag doesn't end."""
        if at > self.last[">"]:
            return -1
        if self.next < at:
            self.next = self._special(at)
        place, quotes = self.next, []
        while place < len(self.html) and place not in self.dead:
            quote = self.html[place]
            if quote == ">":
                return place
            quotes.append(place)
            if place == self.last[quote]:
                break
            place = self._special(self.html.index(quote, place + 1) + 1)
        self.dead.update(quotes)
        return -1


def _tokens(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start and end of each piece of markup; for tags also the name, whether it closes an element, and the attributes."""
    ends, at, search = TagEnds(html), 0, START.search
    while m := search(html, at):
        kind, (start, at) = m.lastgroup, m.span()
        if kind == "whole":
            yield start, at, m["tag"].lower(), m["closes"] == "/", m["attributes"]
        elif kind == "tag":
            if (close := ends.after(at)) >= 0:
                attributes, at = html[at:close], close + 1
                yield start, at, m["tag"].lower(), m["closes"] == "/", attributes
        elif kind == "comment":
            close = html.find("-->", at)
            at = close + 3 if close >= 0 else len(html)
            yield start, at, "", False, ""
        elif kind == "raw":
            close = re.compile(rf"</{m['raw']}\s*+>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
            yield start, at, "", False, ""
        elif at <= ends.last[">"]:
            at = html.index(">", at) + 1
            yield start, at, "", False, ""


def blocks(html: str | None) -> list[Block]:
    """The page's blocks in order: references decoded, white space as single spaces, empty ones left out."""
    found: list[Block] = []
    text: list[str] = []
    stack: list[tuple[str, str]] = []
    opened: defaultdict[str, int] = defaultdict(int)
    zone, at = "open", 0
    html = html or ""

    def close() -> None:
        said = " ".join(decode("".join(text)).split())
        text.clear()
        if said:
            found.append(Block(said, zone))

    for start, end, tag, closes, attributes in _tokens(html):
        text.append(html[at:start])
        at = end
        if not tag:
            continue
        inner = tag in INLINE
        if tag == "br":
            text.append(" ")
        if not inner:
            close()
        if closes:
            if opened[tag]:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag)
                if inner and stack[depth][1] != zone:
                    close()
                zone = stack[depth][1]
                while len(stack) > depth:
                    opened[stack.pop()[0]] -= 1
        elif tag not in VOID and not attributes.endswith("/"):
            own = _zone(tag, attributes, zone)
            if inner and own == zone:
                continue
            if own != zone:
                close()
            stack.append((tag, zone))
            opened[tag] += 1
            zone = own
    text.append(html[at:])
    close()
    return found
