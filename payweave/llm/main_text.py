"""The main text of web pages, found by scoring the tree of their elements."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from payweave.llm.common import table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand on lines of their own. All others are part of the line they are in.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
# Blocks that are parts of a text and never hold the whole.
PARAGRAPHS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 ul ol li dl dt dd figure figcaption".split())
# What a new element ends, and the elements that shield theirs from it.
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
          "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",))}
# Elements that never hold the main text.
OUTSIDE = frozenset("""aside audio button canvas datalist dialog embed footer head iframe input menu nav noscript object
    script search select style svg template textarea title video""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# Words in classes and ids of what surrounds the main text.
SURROUNDINGS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    pager pagination popup promo promotion related replies respond share sharing sidebar sidebars social sponsor sponsored
    subscribe toolbar widget""".split())
# Classes that start so speak of the page around an element, as in has-sidebar.
ABOUT = frozenset("has is no with without".split())
# Points that an element has by its name, and how many elements above a paragraph get some of its points.
START = {"article": 25, "main": 25}
HEIGHT = 5
# Share of a block's text that links may take before it counts as a menu.
MENU = 0.9


class Element:
    """A block of the page, with how much text lies below it, how much of that is in links, and in how many."""

    __slots__ = ("above", "tag", "points", "text", "linked", "links", "kept")

    def __init__(self, above: Element | None, tag: str):
        self.above, self.tag, self.kept = above, tag, False
        self.points, self.text, self.linked, self.links = float(START.get(tag, 0)), 0, 0, 0

    def upwards(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.above

    def score(self) -> float:
        """Its points, less the share of its text that is in links."""
        return self.points * (1 - self.linked / self.text) if self.text and self.tag not in PARAGRAPHS else 0.0

    def is_menu(self) -> bool:
        return self.links > 2 and self.linked >= MENU * self.text


class Open(NamedTuple):
    """An element that has not ended, the block its text is in, and what the elements above it say."""

    tag: str
    block: Element
    skipped: bool = False
    in_link: bool = False
    in_article: bool = False


def surrounds(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is outside the main text by its name, role, class or id. An article's header is inside."""
    if tag in OUTSIDE or (tag == "header" and not in_article) or "hidden" in attributes:
        return True
    if (attributes.get("role") or "").lower() in ROLES:
        return True
    if tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    for name in re.sub("([a-z])([A-Z])", r"\1-\2", names).lower().split():
        words = re.split("[-_0-9]+", name)
        if words[0] in ABOUT or (tag == "article" and len(words) > 1):
            continue
        if not SURROUNDINGS.isdisjoint(words) or (words[-1] == "header" and not in_article):
            return True
    return False


class Page(HTMLParser):
    """Reads a whole page into its lines of text and the tree of blocks above them."""

    def __init__(self, html: str, forms: bool):
        super().__init__(convert_charrefs=True)
        self.forms = forms
        self.elements = [Element(None, "")]
        self.open = [Open("", self.elements[0])]
        self.lines: list[tuple[Element, str]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_line()
        for element in reversed(self.elements[1:]):
            element.above.text += element.text
            element.above.linked += element.linked
            element.above.links += element.links

    def end_line(self) -> None:
        """Close the current line and pass its points on to the elements above it."""
        text, linked, block = " ".join("".join(self.parts).split()), self.linked, self.open[-1].block
        self.parts, self.linked = [], 0
        if text:
            self.lines.append((block, text))
            block.text += len(text)
            block.linked += min(linked, len(text))
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            for height, element in enumerate(islice(block.upwards(), HEIGHT)):
                element.points += points / max(height, 1)

    def close_to(self, depth: int) -> None:
        if any(element.tag in BLOCKS for element in self.open[depth:]):
            self.end_line()
        del self.open[depth:]

    def close_last(self, tags: Collection[str], limits: Collection[str] = ()) -> None:
        """End the innermost open element of ``tags``, unless one of ``limits`` was opened after it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return self.close_to(depth)
            if self.open[depth].tag in limits:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_last(("p",), ("td", "th", "button"))
            self.close_last(*CLOSES.get(tag, ((),)))
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        above = self.open[-1]
        skipped = above.skipped or (tag == "form" and not self.forms) or surrounds(tag, dict(attrs), above.in_article)
        block = above.block
        if tag in BLOCKS:
            block = Element(block, tag)
            self.elements.append(block)
        elif tag == "a" and not skipped:
            block.links += 1
        self.open.append(Open(tag, block, skipped, above.in_link or tag == "a",
                              above.in_article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        self.close_last((tag,))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.parts.append(data)
            if self.open[-1].in_link:
                self.linked += len(data)

    # A tag or comment that never ends takes the rest of the page, as in browsers.
    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)


def main_text(html: str) -> str:
    """The lines of the page's best element and of its siblings that belong to it; empty without text.

    Every paragraph passes points for its length and commas on to the elements above it, which lose them
    again by the share of their text that is in links. Names, roles and classes of menus, headers,
    footers, sidebars, notices, adverts, forms and comments take an element out beforehand. A page whose
    only text is in forms keeps that text.
    """
    page = Page(html, forms=False)
    if not page.lines:
        page = Page(html, forms=True)
    best = max(page.elements, key=Element.score)
    # An article is whole: a part of it never stands for all.
    best = next((e for e in best.upwards() if e.tag == "article"), best)
    for element in page.elements:
        if element is best:
            element.kept = True
        elif element.above and element.above is best.above:
            element.kept = (element.linked < element.text / 2 if element.tag in PARAGRAPHS
                            else element.score() >= best.score() / 5) and not element.is_menu()
        elif element.above:
            element.kept = element.above.kept and not element.is_menu()
    return "\n".join(text for block, text in page.lines if block.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of any column of that name.

    A block of the page, such as a paragraph or heading, gives a line. Null and empty pages, and pages
    without text, give an empty text. Repeated rows stay, and an empty table stays empty. A task holds one
    batch of pages, however many there are.
    """
    kept = pages.drop("text")
    schema = StructType([*kept.schema, StructField("text", StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch["html"].to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return kept.mapInArrow(extracted, schema)


def main_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and how many characters it has."""
    texts = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
