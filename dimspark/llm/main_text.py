"""Main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them to the
element around it, and half as many to each next one up, less the share of its text that
is link text.  Points are added up once per element, from the leaves to the root.  The element with most points holds the article.  If it is part of an
`article` or `main` element, all of that is kept, however its sections are nested and
however short some are.  Siblings that read like prose and headings just before it are
kept too.  Menus, adverts, comments and the like never take part, and a form only if it
holds most of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never part of an article.
DROPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
# What may stand in a head; anything else ends it, since its end may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class or id, and roles, of elements that stand beside an article; and words that name its own parts.
BESIDE = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies"
    " disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo"
    " related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the words that count whatever other words stand with them, and words that turn their sense.
ALWAYS_BESIDE = frozenset("ad ads advert advertisement comment comments commentlist disqus replies sidebar sponsored".split())
TURNED = frozenset("closed enabled has no open with without".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
OWN = frozenset("article body content entry main page post story text wrapper".split())
ARTICLE_BONUS = 25.0
SIBLING_SHARE = 0.2


HEADINGS = frozenset("h1 h2 h3".split())
LINES = HEADINGS | frozenset("h4 h5 h6 p pre li blockquote td dd dt".split())  # they hand their points on whole


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    dropped: bool
    in_article: bool = False
    form: Element | None = None  # the outermost form around it
    points: float = 0.0
    length: int = 0
    links: int = 0
    kept: bool = False


@dataclass
class Block:
    element: Element
    text: str
    links: int  # characters inside links


@dataclass
class Page(HTMLParser):
    """Reads html into blocks of text, each with the element that holds it."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.element = Element("", None, False)
        self.elements, self.open = [self.element], Counter()
        self.pieces, self.links, self.in_link = [], 0, False
        self.hidden: list[str] = []  # open elements inside a line, from one that stands beside the article

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(self.element, text, min(self.links, len(text))))
        self.pieces, self.links, self.in_link, self.hidden = [], 0, False, []

    def leave(self, tag: str) -> None:
        """Close the innermost open `tag` with all in it."""
        while self.open[tag]:
            closed, self.element = self.element.tag, self.element.parent
            self.open[closed] -= 1
            if closed == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = True
        if self.open["head"] and tag not in IN_HEAD:
            self.end_block()
            self.leave("head")
        if tag not in BLOCKS and tag not in DROPPED or tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag not in VOID and (self.hidden or self.stands_beside(tag, dict(attrs))):
                self.hidden.append(tag)
            return
        self.end_block()
        if self.element.tag == "p" or tag == self.element.tag in ("li", "dt", "dd", "tr", "td", "th"):
            self.leave(self.element.tag)  # these end where the next one begins
        around = self.element
        self.element = Element(tag, around, around.dropped or self.stands_beside(tag, dict(attrs)))
        self.element.in_article = around.in_article or tag in ("article", "main")
        self.element.form = around.form or (self.element if tag == "form" else None)
        self.elements.append(self.element)
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag) :]
        if (tag in BLOCKS or tag in DROPPED) and self.open[tag]:
            self.end_block()
            self.leave(tag)

    def handle_data(self, data):
        if not self.element.dropped and not self.hidden:
            self.pieces.append(data)
            if self.in_link:
                self.links += len(data)

    def stands_beside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true" or attrs.get("role") in ROLES:
            return True
        if re.search(r"display\s*:\s*none", attrs.get("style") or ""):
            return True
        if tag in ("html", "body", "main"):
            return False
        names = [set(re.findall(r"[a-z]+", name)) for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()]
        if any(words & ALWAYS_BESIDE and not words & TURNED for words in names):
            return True
        if tag == "article" or tag not in BLOCKS:  # within a line, other words say too little
            return False
        if tag == "header":
            return not self.element.in_article  # an article's own header holds its title
        words = set().union(*names)
        return bool(words & BESIDE) and not words & OWN


def whole(element: Element) -> Element:
    """The outermost `article` around an element, else the outermost `main`, else the element itself."""
    around = {}
    above = element
    while above:
        around[above.tag] = above
        above = above.parent
    return around.get("article") or around.get("main") or element


def main_text(html: str | None) -> str:
    """The article of a page, blocks joined by two line feeds; empty if the page has none or is null."""
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = [block for block in page.blocks if not block.element.dropped]
    in_forms = Counter()
    for block in blocks:
        in_forms[block.element.form] += len(block.text)
    blocks = [block for block in blocks if not block.element.form or 2 * in_forms[block.element.form] > in_forms.total()]
    if not blocks:
        return ""
    for block in blocks:
        prose = 1 - block.links / len(block.text)
        holder = block.element.parent if block.element.tag in LINES and block.element.parent else block.element
        holder.points += (1 + block.text.count(",") + min(len(block.text) / 100, 3)) * prose
        holder.length += len(block.text)
        holder.links += block.links
    for element in reversed(page.elements):  # every element comes after the one around it
        if element.parent:
            element.parent.points += element.points / 2
            element.parent.length += element.length
            element.parent.links += element.links

    scores = {
        e: e.points * (1 - e.links / e.length) + ARTICLE_BONUS * (e.tag in ("article", "main")) for e in page.elements if e.length
    }
    best = whole(max(scores, key=scores.get))  # the first of equals
    for element in page.elements:
        beside = element.parent is best.parent and (scores.get(element, 0) >= SIBLING_SHARE * scores[best] or element.tag in ("p", "h1", "h2"))
        element.kept = element is best or beside or bool(element.parent and element.parent.kept)
    first = next(i for i, block in enumerate(blocks) if block.element.kept)
    while first and blocks[first - 1].element.tag in HEADINGS:  # a title in an element of its own
        first -= 1
        blocks[first].element.kept = True
    return "\n\n".join(block.text for block in blocks if block.element.kept)


@F.pandas_udf(StringType())
def extracted(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: page_id, url, the text of its article, and that text's length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
