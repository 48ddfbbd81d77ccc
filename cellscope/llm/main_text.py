"""Main text of web pages by two passes of block rules.

A page is cut into text blocks at its block-level tags. Blocks in menus, headers, footers,
sidebars, notices, adverts, forms and reader comments are set aside by their elements, roles
and class names. None of these sets aside the main element or the longest article, nor what
holds them, and a form with most of the page's words is no form. The first pass then judges
each remaining block alone: many links make it boilerplate, enough words with enough stop
words make it text, and short blocks or long ones without stop words stay open. The second
pass gives open blocks the label of the nearest decided neighbour; on a tie, or without any,
they are text. Where the page marks its article, only blocks in it are judged: headings stay,
so do open blocks without links, and links are boilerplate only as a list of nothing else.

Markup may be broken in any way: elements end where a browser ends them, and declarations
that HTML does not know are skipped.

Character references are decoded, white space inside a block becomes one space, and blocks
are joined in page order by line feeds. Null, empty and text-free pages give an empty text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import ensure_importable

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from in is it not of on or that the this to was with
    das dem den der des die ein eine für im ist mit nicht sich und von zu auf auch
    au avec ce dans de du elle est et il la le les par pas pour que qui sur un une
    con del el en las lo los no para se su una y""".split()
)
#: Elements whose text a reader never sees as running text.
UNSEEN = frozenset("script style noscript template head title svg math iframe object select button textarea".split())
#: Elements that hold page furniture; a header inside an article is part of it.
FURNITURE = frozenset("nav footer aside form menu dialog header".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu form".split())
#: Whole class names and ids that mark page furniture.
MARKS = frozenset(
    """ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent
    notice notices alert popup modal newsletter subscribe subscription comment comments disqus replies respond
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead social share sharing related
    recommended widget login signup search pagination pager copyright
    ad-banner comment-list comments-area cookie-banner cookie-consent cookie-notice nav-menu related-posts share-buttons
    site-footer site-navigation social-share""".split()
)
#: Elements that are part of a line of text.
INLINE = frozenset(
    """a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
#: Elements that never hold others.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following one closes; they are boundaries, not containers.
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option body html colgroup caption".split())

#: Open-ended elements that close one another.
SIBLINGS = {"td": "cell", "th": "cell", "dt": "term", "dd": "term"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

SHORT_WORDS = 8
STOP_SHARE = 0.15
LINK_SHARE = 0.5
#: Blocks in a row that hold only links and so make a list of links in an article.
LINK_LIST = 3


class Part:
    """An article or main element, or one that is marked as furniture."""

    __slots__ = ("tag", "marked", "holder", "words")

    def __init__(self, tag: str, marked: bool, holder: Part | None):
        self.tag, self.marked, self.holder, self.words = tag, marked, holder, 0


class Block:
    __slots__ = ("text", "words", "linked", "article", "part", "heading")

    def __init__(self, text: str, words: int, linked: int, article: bool, part: Part | None, heading: bool):
        self.text, self.words, self.linked, self.article, self.part, self.heading = text, words, linked, article, part, heading

    def label(self) -> bool | None:
        """Text (True), boilerplate (False) or open (None), from the block alone."""
        if self.article and self.heading:
            return True
        if self.linked > LINK_SHARE * self.words:
            return None if self.article else False
        if self.words < SHORT_WORDS:
            return None
        stops = sum(word.strip(".,;:!?\"'()").lower() in STOP_WORDS for word in self.text.split())
        return True if stops >= STOP_SHARE * self.words else None


class BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = self.heading = False
        # Open containers: tag, whether their text is never seen, whether they are in an article, their innermost part.
        self.open: list[tuple[str, bool, bool, Part | None]] = []
        self.page_parts: list[Part] = []
        self.tags: Counter[str] = Counter()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            _, _, article, part = self.open[-1] if self.open else ("", False, False, None)
            self.blocks.append(Block(" ".join(words), len(words), self.linked, article, part, self.heading))
            if part:
                part.words += len(words)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        if tag == "body":
            self.end_block()
            self.open, self.tags = [], Counter()
        if tag not in INLINE:
            self.end_block()
            self.in_link, self.heading = False, tag in HEADINGS
            last = self.open[-1][0] if self.open else ""
            if last == "p" or last in OPEN_ENDED and SIBLINGS.get(last, last) == SIBLINGS.get(tag, tag):
                self.open.pop()
                self.tags[last] -= 1
        given = dict(attrs)
        unseen = "hidden" in given
        names = f"{given.get('class')} {given.get('id')}".lower().split()
        marked = given.get("role") in ROLES or not MARKS.isdisjoint(names)
        if tag in VOID or (tag in INLINE or tag in OPEN_ENDED) and not ((unseen or marked) and tag not in ("html", "body")):
            return
        _, dropped, article, part = self.open[-1] if self.open else ("", False, False, None)
        marked = marked or tag in FURNITURE and not (tag == "header" and article)
        if marked or tag in ("article", "main"):
            self.end_block()
            part = Part(tag, marked, part)
            self.page_parts.append(part)
        self.open.append((tag, dropped or unseen or tag in UNSEEN, article or tag in ("article", "main"), part))
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_block()
            self.heading = False
        if self.tags[tag]:
            if tag in INLINE:
                self.end_block()
            closed = ""
            while closed != tag:
                closed = self.open.pop()[0]
                self.tags[closed] -= 1

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...>``, which means nothing in HTML."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def unmarked_blocks(self) -> list[Block]:
        """Blocks outside marked parts; those that are or hold the main element or the longest article do not count as marked."""
        for part in reversed(self.page_parts):
            if part.holder:
                part.holder.words += part.words
        wanted = [p for p in self.page_parts if p.tag == "main" and p.words]
        wanted += [p for p in self.page_parts if p.tag == "form" and 2 * p.words > sum(b.words for b in self.blocks)]
        longest = max((p for p in self.page_parts if p.tag in ("article", "main")), key=lambda p: p.words, default=None)
        inside = {longest}
        for part in self.page_parts:
            if longest and part.holder in inside:
                inside.add(part)
        # Articles outside a longer main element are comments or teasers.
        articles = [p for p in self.page_parts if p.tag == "article" and p in inside]
        wanted += [max(articles, key=lambda p: p.words)] if articles else []
        held = set()
        for part in wanted:
            while part and part not in held:
                held.add(part)
                part.marked = False
                part = part.holder
        for part in self.page_parts:
            part.marked = part.marked or part.holder is not None and part.holder.marked
        return [b for b in self.blocks if not (b.part and b.part.marked)]


def nearest_labels(labels: list[bool | None]) -> list[bool]:
    """Open labels take the nearest decided one; text on a tie or where none is decided."""
    far = len(labels) + 1
    before: list[tuple[int, bool]] = []
    distance, value = far, True
    for label in labels:
        distance, value = (0, label) if label is not None else (distance + 1, value)
        before.append((distance, value))
    out: list[bool] = []
    distance, value = far, True
    for label, (back, earlier) in zip(reversed(labels), reversed(before), strict=True):
        distance, value = (0, label) if label is not None else (distance + 1, value)
        out.append(earlier or value if back == distance else earlier if back < distance else value)
    return out[::-1]


def main_text(html: str | None) -> str:
    """Main text of one page."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    found = parser.unmarked_blocks()
    blocks = [b for b in found if b.article] or found
    labels = [b.label() for b in blocks]
    only_links = [b.linked == b.words and not b.heading for b in blocks]
    for linked, run in groupby(range(len(blocks)), key=only_links.__getitem__):
        places = list(run)
        if linked and len(places) >= LINK_LIST:
            labels[places[0] : places[-1] + 1] = [False] * len(places)
    kept = nearest_labels(labels)
    # A list of links inside a marked article does not make boilerplate of its link-free neighbours.
    return "\n".join(
        b.text
        for b, label, keep in zip(blocks, labels, kept, strict=True)
        if keep or label is None and b.article and not b.linked
    )


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with a column of main text; a column of that name is replaced."""
    ensure_importable(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([main_text(html) for html in rows], dtype=object)

    return pages.withColumn(text, extract(F.col(html)))
