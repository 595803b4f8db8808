"""The main text of web pages, by scoring the element tree.

Each paragraph passes points for its length and commas to the elements around it, less with distance and with the
share of link text.  The element with the most points and its siblings of the same kind hold the article.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^<>]*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that start a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style title noscript template textarea iframe object svg math canvas audio video select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that mark what surrounds an article.
FURNITURE = frozenset("aside button dialog footer form header menu nav".split())
FURNITURE_WORDS = frozenset("""ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice pagination popup promo related respond
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that also name parts of an article ("related-work", "share-price"): there, links and length decide.
VAGUE_WORDS = frozenset("alert banner footer form header menu related respond search share sharing social widget".split())
PROSE_CHARS = 100
#: Drawings and formulas may close themselves, as no other hidden element can.
FOREIGN = frozenset({"math", "svg"})
#: Words of reader comments, which often hold more text than the article.
COMMENT_WORDS = frozenset({"comment", "comments", "disqus"})
#: A start tag ends an open element of its own group.
ENDS = {**{name: {"li"} for name in ("li",)}, **{name: {"dt", "dd"} for name in ("dt", "dd")}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLE = frozenset({"article", "main"})


class _Element:
    __slots__ = ("name", "parent", "block", "marked", "vague", "comments", "furniture", "points", "chars", "linked", "article")

    def __init__(self, name: str, parent: _Element | None, block: bool, attributes: str = ""):
        self.name, self.parent, self.block, self.furniture = name, parent, block, False
        words = {word for found in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())} if attributes else frozenset()
        self.marked, self.comments = _is_marked(name, words, parent), not COMMENT_WORDS.isdisjoint(words)
        self.vague = self.marked and name not in FURNITURE and words & FURNITURE_WORDS <= VAGUE_WORDS and _in_article(parent)
        self.points, self.chars, self.linked, self.article = 0.0, 0, 0, 0.0

    @property
    def unlinked(self) -> int:
        return self.chars - self.linked


def _in_article(element: _Element | None) -> bool:
    while element is not None and element.name not in ARTICLE:
        element = element.parent
    return element is not None


def _is_marked(name: str, words: set[str] | frozenset[str], parent: _Element | None) -> bool:
    """Whether the name or the words of an element say that it is furniture."""
    if name in FURNITURE or not FURNITURE_WORDS.isdisjoint(words):
        # An article's own header holds its title.
        return not (_in_article(parent) and (name == "header" or words & FURNITURE_WORDS == {"header"})) and name not in ("html", "body", *ARTICLE)
    return False


def _find_furniture(elements: list[_Element]) -> None:
    """Decide which elements, parents first, are furniture: those marked so and all inside them.

    A mark does not count on what wraps the page's content: the main element, an article longer than all text outside
    furniture, or, in a form or an element marked by its words alone, nearly all text that is no link.  What is marked inside such a wrapper is judged in turn.
    """
    for element in elements:
        if element.vague and element.unlinked >= PROSE_CHARS and element.linked * 4 < element.chars:
            element.marked = False
        if element.name in ARTICLE and not element.comments:
            size, up = float("inf") if element.name == "main" else element.unlinked, element.parent
            while up is not None:
                up.article, up = max(up.article, size), up.parent
    while True:
        outer = []
        for element in elements[1:]:
            inherited = element.parent.furniture
            element.furniture = inherited or element.marked
            if element.marked and not inherited:
                outer.append(element)
        outside = elements[0].unlinked - sum(element.unlinked for element in outer)
        wrappers = [element for element in outer if element.article > outside or (element.name == "form" or element.name not in FURNITURE) and
                    element.unlinked * 2 > elements[0].unlinked and element.unlinked > outside * (100 if element.comments else 10)]
        if not wrappers:
            return
        for element in wrappers:
            element.marked = False


def _blocks(html: str) -> list[tuple[str, _Element]]:
    """The text blocks of the page in order, each with the element around it."""
    here = root = _Element("", None, True)
    elements = [root]
    found: list[tuple[str, _Element]] = []
    pieces: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            block = here
            while not block.block:
                block = block.parent
            found.append((text, block))
            while block is not None:
                block.chars += len(text)
                block.linked += min(linked, len(text))
                block = block.parent
        pieces.clear()
        linked = 0

    def text_until(end: int) -> None:
        nonlocal linked
        if end > at:
            pieces.append(unescape(html[at:end]))
            linked += len(pieces[-1]) if links else 0

    while tag := TAG.search(html, at):
        text_until(tag.start())
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        elif tag[1] or tag[4]:
            target = here
            while target is not root and target.name != name and (name in BLOCKS or not target.block):
                target = target.parent
            if target is not root and target.name == name:
                if name in BLOCKS:
                    close()
                if name == "a":
                    links = 0
                here = target.parent
        elif name in HIDDEN:
            if name in FOREIGN and (tag[3] or tag[6] or "").endswith("/"):
                continue
            # Without an end tag, only what comes before the next tag is hidden.
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            following = None if end else TAG.search(html, at)
            at = end.end() if end else following.start() if following else len(html)
        else:
            if name in BLOCKS:
                close()
                links = 0
                ends, up = {"p", *ENDS.get(name, ())}, here
                while up is not root and (not up.block or up.name in ends):
                    if up.name in ends:
                        here = up.parent
                    up = up.parent
                while not here.block:  # inline elements do not reach into the next block
                    here = here.parent
            if name not in VOID:
                here = _Element(name, here, name in BLOCKS, tag[3] or tag[6] or "")
                elements.append(here)
                links = links or name == "a"
    text_until(len(html))
    close()
    _find_furniture(elements)
    return found


def main_text(html: str) -> str:
    """The blocks of the article, joined by line breaks."""
    found = _blocks(html)
    blocks = [(text, element) for text, element in found if not element.furniture]
    scored: dict[int, _Element] = {}
    for text, element in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        share, up = 1.0, element if element.name in ("div", "section", "td", "body", *ARTICLE) else element.parent
        while up is not None:
            up.points += points * share
            scored[id(up)] = up
            share, up = share / 2, up.parent
    if not scored:
        return ""

    def score(element: _Element) -> float:
        return element.points * (1 - element.linked / max(1, element.chars))

    best = max(scored.values(), key=score)
    up = best
    while up is not None:  # sections of one article belong together
        best, up = (up if up.name in ARTICLE else best), up.parent
    least = max(5.0, score(best) / 5)

    def heads(element: _Element) -> bool:
        """Whether this is a heading in the header of the best element, which then holds the article's title."""
        up = element
        while up is not None and not up.marked:
            up = up.parent
        return (up is not None and up.name == "header" and up.parent is best and best.name not in ("", "html", "body")
                and element.name in ("h1", "h2", "h3") and up.linked * 4 < up.chars)

    def belongs(element: _Element) -> bool:
        if element.furniture:
            return heads(element)
        child, up = element, element
        while up is not None:
            if up is best:
                return True
            if up is best.parent and best.name not in ARTICLE:
                return child.linked * 4 < child.chars and (score(child) >= least or child.name in ("p", "h1", "h2", "h3", "blockquote", "pre"))
            child, up = up, up.parent
        return False

    return "\n".join(text for text, element in found if belongs(element))


def extract_text(html: Column | str) -> Column:
    """The main text of each whole page: one line per block, white space inside it as single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.  Character
    references are decoded.  A null or empty page, or one without an article, gives an empty text.
    """
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)
