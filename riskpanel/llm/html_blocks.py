"""Splits web pages into blocks of plain text and says where in the page each stands."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold a page's main text.
OUTSIDE = frozenset("aside button dialog footer head iframe menu nav noscript object select svg".split())
# Elements that a page marks as its main text.
INSIDE = frozenset(["article", "main"])
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Classes, ids and roles that name parts other than the main text.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header masthead menu"
    " nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, what readers wrote; an article in there is a comment.
READERS = frozenset(["comment", "comments", "replies"])
# Words that only say where or what kind of box, so that "site-footer" is a footer, but "has-sidebar" no sidebar.
BOX_WORDS = frozenset(
    "area article bar block bottom box container content global inner left list main outer page post primary reader readers right secondary section site text top user wrap wrapper".split()
)

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<(?P<raw>script|style|textarea|template|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>|(?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

# In the main text; in an article within a wrapper; not said; in a wrapper that seems to be outside; surely outside.
MAIN, WRAPPED, OPEN, WRAPPER, CHROME = 4, 3, 2, 1, 0


@lru_cache(maxsize=10_000)
def outside_names(attributes: str) -> frozenset[str]:
    """The words by which an element's classes, id or role name a part outside the main text."""
    found: set[str] = set()
    for name in " ".join("".join(values) for values in NAMES.findall(attributes)).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        if words <= OUTSIDE_NAMES | BOX_WORDS:
            found |= words & OUTSIDE_NAMES
    return frozenset(found)


def place(name: str, attributes: str, around: int) -> int:
    """Where an element stands; ``around`` is the place of its parent."""
    if around == CHROME or name in OUTSIDE or (name == "header" and around not in (MAIN, WRAPPED)):
        return CHROME
    named = outside_names(attributes) if attributes and name not in ("html", "body") else frozenset()
    if named & READERS or (attributes and name not in ("html", "body") and HIDDEN.search(attributes)):
        return CHROME
    if name in INSIDE:
        return WRAPPED if around in (WRAPPER, WRAPPED) else MAIN
    return WRAPPER if named or name == "form" else around


def page_blocks(html: str) -> list[tuple[str, int]]:
    """The page's non-empty blocks in order, each with its place.

    Character references are decoded, white space within a block becomes one space,
    and markup, comments and scripts are left out.  End tags without a start are
    ignored, and elements left open end with the element around them.
    """
    blocks: list[tuple[str, int]] = []
    words: list[str] = []
    stack: list[tuple[str, int]] = []
    here = OPEN

    def finish() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append((text, here))
        words.clear()

    for token in TOKEN.finditer(html):
        text, name = token["text"], token["name"]
        if text is not None:
            words.append(text)
        elif token["data"] is not None:
            words.append(token["data"].replace("&", "&amp;"))
        elif name is not None:
            name = name.lower()
            if name == "br":
                words.append(" ")
            if name in BLOCKS:
                finish()
            if token["end"]:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if at is not None:
                    around = stack[at][1]
                    if around != here:
                        finish()
                    del stack[at:]
                    here = around
            elif name not in VOID and not token["attributes"].endswith("/"):
                if name in ("p", "li", "option") and stack and stack[-1][0] == name:
                    here = stack.pop()[1]  # these end where the next one starts
                inner = place(name, token["attributes"], here)
                if inner != here:
                    finish()
                stack.append((name, here))
                here = inner
    finish()
    return blocks
