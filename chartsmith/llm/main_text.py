"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides blocks by where
they stand, their share of linked text and their density of stop words; short blocks and
blocks between the thresholds stay open.  The second pass gives each open block the label of
its nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can could did do for from had has have he her his
    how i if in into is it its just more my no not of on one or our out she so some than that the their them
    then there these they this to up was we were what when which who will with would you your
    aber als am auch auf aus bei bin bis das dass dem den der des die doch ein eine einem einen einer er es
    für hat ich ihr im ist ja kann mit nach nicht noch nur oder sein sich sie sind so über um und uns von vor
    war was wenn wie wir wird zu zum zur
    au aux avec ce ces cette comme dans de du elle en est et été il ils je la le les leur lui mais même ne nous
    ou par pas plus pour qu que qui sa sans se ses son sont sur un une vous
    al como con cuando del el ella entre era esta este fue ha hay las lo los más me mi muy no o para pero por
    porque se sin sobre su sus también te tiene un y ya
    anche che chi ci come dal della delle di gli ho il io ma nel non per più questo sono una
    ao com da das do dos ela ele em foi isso mas na nas no nos não os ou pela pelo seu sua são um uma
    dat deze die door een en er het hij ik maar met naar niet om ook op te van voor wat zijn
""".split())

# Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas textarea select title".split())
# Elements that hold something other than the article.
OUTSIDE = frozenset("nav footer aside form menu dialog button fieldset".split())
# Classes, ids and roles that say the same, as whole names.
OUTSIDE_NAMES = frozenset("""
    ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments commentlist consent cookie
    cookies disqus footer login masthead menu modal nav navbar navigation newsletter
    outbrain pagination popup promo promoted promotion replies respond share sharing sidebar signup
    skip social sponsor sponsored subscribe taboola toolbar widget
""".split())
# These stand for a part of the page around an article, but for a part of the text within one.
AROUND_ARTICLE = frozenset("banner header notice notices related".split())
OUTSIDE_PATTERNS = re.compile(r"""
    (?:site|page|global|main|top|sticky|mobile)[-_]?(?:header|footer|nav|menu|banner)
    | (?:ads?|adverts?|advertisement|breadcrumbs?|comments?|consent|cookies?|gdpr|login|menu|modal|nav|newsletter|pagination
        |popup|promo|share|sharing|sidebar|signup|social|sponsored|subscribe)
      [-_](?:area|banner|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|item|left|links?|list|media|menu
        |notice|panel|right|section|slot|top|unit|widget|wrapper)
    | (?:more|popular|recommended|related)[-_](?:articles?|content|links?|news|posts?|reading|stories)
    """, re.X)
ARTICLE = frozenset(("article", "main"))
BLOCK = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

MAX_LINK_DENSITY = 0.2
ALL_LINKED = 0.9  # share from which a block of an article is nothing but links
WRAPPED = 10  # times the prose elsewhere that a wrapper of the main text holds
SHORT_CHARS, LONG_CHARS = 70, 200
LOW_STOP_WORDS, HIGH_STOP_WORDS = 0.12, 0.2

ARTICLE_SHARE = 1 / 3  # least share of a page's prose that its articles hold if they are its main text
MAX_DEPTH = 512  # elements nested deeper count as siblings, as in browsers
MAX_MARKS = 16

_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_HIDDEN_END = {name: re.compile(rf"</{name}\s*+>", re.I) for name in HIDDEN}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A run of text without a block-level tag in it."""

    text: str
    linked: int
    inside: int  # number of the article it stands in, 0 for none
    marks: tuple[int, ...]  # elements around it that hold something other than the article
    above: int  # how many of them stand around its article
    good: bool | None = field(default=None)

    @property
    def outside(self) -> bool:
        return bool(self.marks)

    @property
    def prose(self) -> bool:
        return len(self.text) >= SHORT_CHARS and self.linked <= MAX_LINK_DENSITY * len(self.text)


def _is_outside(attributes: str, in_article: bool) -> bool:
    names = {n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()}
    return (not OUTSIDE_NAMES.isdisjoint(names) or not in_article and not AROUND_ARTICLE.isdisjoint(names)
            or any(map(OUTSIDE_PATTERNS.fullmatch, names)))


class _Tags:
    """The tags of a page in one pass that never goes back, however malformed the page is."""

    def __init__(self, page: str):
        self.page, self.missing, self.quotes = page, set(), True

    def _after(self, mark: str, at: int) -> int:
        """The place after the next ``mark``, 0 if there is none; then it is not looked for again."""
        found = -1 if mark in self.missing else self.page.find(mark, at)
        if found < 0:
            self.missing.add(mark)
            return 0
        return found + len(mark)

    def _tag_end(self, at: int) -> int:
        if self.quotes:
            attributes = _ATTRIBUTES.match(self.page, at)
            if attributes:
                return attributes.end()
            self.quotes = False  # a quote is never closed: from here on quotes mean nothing
        return self._after(">", at)

    def __iter__(self) -> Iterator[tuple[int, int, bool, str, str]]:
        """Start, end, whether it closes, name and attributes; no name for what is never shown."""
        page, at = self.page, 0
        while (at := page.find("<", at)) >= 0:
            tag, end = _TAG.match(page, at), 0
            if page.startswith("<!--", at):
                end = self._after("-->", at + 4) or len(page)
            elif page.startswith("<![CDATA[", at):
                end = self._after("]]>", at)
            if not end and page[at + 1:at + 2] in ("!", "?"):
                end = self._after(">", at)
            if end:
                yield at, end, False, "", ""
            elif tag and (end := self._tag_end(tag.end())):
                name, attributes = tag[2].lower(), page[tag.end():end - 1]
                if name in HIDDEN and not tag[1] and not attributes.endswith("/"):
                    close = _HIDDEN_END[name].search(page, end)
                    end = close.end() if close else len(page)
                    yield at, end, False, "", ""
                else:
                    yield at, end, bool(tag[1]), name, attributes
            at = end or (tag.end() if tag else at + 1)


def _unwrap(blocks: list[Block]) -> None:
    """Take back marks of elements that wrap the main text itself, such as a form around the page.

    That is so if hardly any prose would be left without what they hold.
    """
    def is_main(held: list[Block]) -> bool:
        left = sum(len(b.text) for b in blocks if b.prose and not b.outside)
        return sum(len(b.text) for b in held if b.prose) > WRAPPED * left

    articles = [b for b in blocks if b.inside and len(b.marks) == b.above]
    if not any(b.inside and not b.outside for b in blocks) and is_main(articles):
        for block in blocks:
            if block.inside:
                block.marks = block.marks[block.above:]
    sizes = Counter()
    for block in blocks:
        for mark in block.marks:
            sizes[mark] += len(block.text)
    total = sum(len(b.text) for b in blocks)
    for mark in sorted(m for m, size in sizes.items() if size > total / 2):
        held = [b for b in blocks if mark in b.marks]
        if is_main(held):
            for block in held:
                block.marks = tuple(m for m in block.marks if m != mark)


def blocks_of(html: str) -> list[Block]:
    """All blocks with text, in page order.  Unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    # Name, marks of what is not the article, article number, marks around the article.
    open_tags: list[tuple[str, tuple[int, ...], int, int]] = []
    nowhere = ("", (), 0, 0)
    place, articles, links, at = nowhere, 0, 0, 0
    depth = Counter()  # open elements by name

    def close_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                link = len(" ".join(unescape(" ".join(linked)).split()))
                blocks.append(Block(text, link, place[2], place[1], place[3]))
            parts.clear()
            linked.clear()

    for start, end, closes, name, attributes in _Tags(html):
        if start > at:
            parts.append(html[at:start])
            if links:
                linked.append(parts[-1])
        at = end
        if name == "a":
            links = 0 if closes else 1
        elif name in ("", "br"):
            parts.append(" ")
        elif name in BLOCK or name in OUTSIDE:
            close_block()
            links = 0
            if closes:
                while depth[name]:
                    last = open_tags.pop()[0]
                    depth[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                if name in ("p", "li", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
                    depth[open_tags.pop()[0]] -= 1
                _, marks, number, above = open_tags[-1] if open_tags else nowhere
                if name in ARTICLE and not number:
                    articles += 1
                    number, marks = articles, () if name == "main" else marks
                    above = len(marks)
                elif len(marks) < MAX_MARKS and name not in ("html", "body") and (
                        name in OUTSIDE or name == "header" and not number
                        or attributes and _is_outside(attributes, number > 0)):
                    marks += (start,)
                if len(open_tags) < MAX_DEPTH:
                    open_tags.append((name, marks, number, above))
                    depth[name] += 1
            place = open_tags[-1] if open_tags else nowhere
    parts.append(html[at:])
    close_block()
    _unwrap(blocks)
    return blocks


def _stop_words(blocks: list[Block]) -> float:
    """Share of stop words among all words of the blocks."""
    words = [w for b in blocks for w in _WORD.findall(b.text.lower())]
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def _decide(block: Block, has_article: bool, known_language: bool) -> bool | None:
    """First pass: a block's label, or None while only its neighbours can tell.

    In languages the stop words do not cover, length and links alone decide.
    """
    if block.outside or has_article and not block.inside:
        return False
    size = len(block.text)
    if block.inside:
        return False if block.linked > ALL_LINKED * size else True if size - block.linked >= SHORT_CHARS else None
    if block.linked > MAX_LINK_DENSITY * size:
        return False if block.linked > size / 2 or size > SHORT_CHARS else None
    if size < SHORT_CHARS:
        return None
    density = _stop_words([block])
    if density >= HIGH_STOP_WORDS or not known_language:
        return True
    if density < LOW_STOP_WORDS:
        return False
    return True if size > LONG_CHARS else None


def classify(blocks: list[Block]) -> None:
    """Label every block; open ones take the label of the nearest decided neighbours.

    Only neighbours in the same article count.  Inside an article an open block is dropped
    only if it stands between two dropped ones; elsewhere also if those before and after are
    equally near and differ.
    """
    shown = [b for b in blocks if b.prose and not b.outside]
    if sum(len(b.text) for b in shown if b.inside) < ARTICLE_SHARE * sum(len(b.text) for b in shown):
        for block in blocks:  # teasers and the like, beside the main text
            block.inside = 0
    has_article = any(b.inside and not b.outside for b in blocks)
    known_language = has_article or _stop_words(shown) >= LOW_STOP_WORDS
    decided = [_decide(b, has_article, known_language) for b in blocks]
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        last = None
        for i in order:
            if decided[i] is None and last is not None and blocks[last].inside == blocks[i].inside:
                near[i].append((abs(last - i), bool(decided[last])))
            if decided[i] is not None and not blocks[i].outside:
                last = i
    for block, label, found in zip(blocks, decided, near):
        if label is not None:
            block.good = label
        elif block.inside:
            block.good = len(found) < 2 or any(good for _, good in found)
        else:
            block.good = bool(found) and all(good for distance, good in found if distance == min(found)[0])


def main_text(html: str | None) -> str:
    """Text of the blocks that make up the article, one to a line."""
    blocks = blocks_of(html or "")
    classify(blocks)
    return "\n".join(b.text for b in blocks if b.good)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page, empty if it has none.

    Character references are decoded and white space within a block becomes one space.
    Null pages are empty; repeated rows are answered alike.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    kinds = [pages.schema[c].dataType.simpleString() for c in (page_id, url)]
    return (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
            .mapInPandas(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long"))
