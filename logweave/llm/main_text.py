"""Extracting the main text of web pages by composite text density.

For every element the characters per tag are computed, without those of links. The article is where
the densities of the children add up to most. If its siblings are as dense as the
thinnest element between it and the body, the article goes on there and the parent is taken.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.sources.files import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold text of the article.
NO_TEXT = frozenset("aside button canvas datalist dialog footer head iframe math menu nav "
                    "noscript object script select style svg template textarea title".split())
# Words in the class or id of such elements, and a tag that some pages wrap around everything. They are only a
# hint; see ``PageTree._drop_named``.
NO_TEXT_NAMES = frozenset(
    "ad ads adsense advert advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay pager pagination popup promo promoted recommended related replies respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Those of them that name elements whose own text can be longer than the article.
LONG_TEXT_NAMES = frozenset("comment comments consent cookie cookies disqus gdpr modal overlay popup "
                            "replies respond".split())
# After these words a name tells what stands in or beside the element, as in "has-sidebar".
BESIDE = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A new element of these kinds ends an open one of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# An element of these kinds also ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 "
                           "h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


class Element:
    """An element with the totals of its subtree and its texts and children in page order."""

    __slots__ = ("tag", "parent", "parts", "chars", "own_tags", "tags", "link_chars", "dropped", "names",
                 "in_article")

    def __init__(self, tag: str, parent: Element | None, dropped: bool,
                 names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.names = tag, parent, dropped, names
        self.parts: list[str | Element] = []
        self.chars = self.link_chars = self.tags = 0
        self.own_tags = int(tag == "a" or tag not in INLINE)
        self.in_article = tag == "article" or parent is not None and parent.in_article

    @property
    def plain_chars(self) -> int:
        """Characters outside links."""
        return self.chars - self.link_chars


class PageTree(HTMLParser):
    """Builds the tree of a page, however badly its elements are closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("body", None, False)
        self.elements = [self.root]
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._add_up()
        if any(element.names for element in self.elements):
            self._drop_named()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in VOID:
            self.open.own_tags += tag not in ("br", "wbr")
            self.open.parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag])
        element = Element(tag, self.open, self.open.dropped or self._no_text(tag), self._names(tag, attrs))
        self.open.parts.append(element)
        self.elements.append(element)
        self.open = element
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, {"article", "main"} - {tag})

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)

    def _close(self, tags: set[str], within: frozenset[str] | set[str] = ENDS_PARAGRAPH) -> None:
        """Closes the innermost open element of ``tags`` that no element of ``within`` encloses."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        element, closed = self.open, []
        while element.tag not in tags:
            if element.tag in within:
                return
            closed.append(element.tag)
            element = element.parent
        self.open_tags.subtract([*closed, element.tag])
        self.open = element.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Passes over sections like ``<![if ...]>``, also those that the parser does not know."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _no_text(self, tag: str) -> bool:
        return not self.open.in_article if tag == "header" else tag in NO_TEXT

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """Words of ``NO_TEXT_NAMES`` that name the element. Headings and paragraphs have none, as
        their ids are often made from their text."""
        if tag == "p" or tag in HEADINGS or self.open.tag in HEADINGS:
            return frozenset()
        names = " ".join([tag, *(value or "" for name, value in attrs if name in ("class", "id", "role"))])
        words = [word.lower() for word in _WORD.findall(names)]
        return frozenset(word for before, word in zip(["", *words], words)
                         if word in NO_TEXT_NAMES and before not in BESIDE)

    def _drop_named(self) -> None:
        """Drops elements by their names, except those around the article.

        An element stays if it is an ``article`` or ``main``, if it holds the largest of these, or if
        it has most of the page's text outside links. Comments and notices can have that too; they
        stay only if nothing would be left without them. Names alone never empty a page.
        """
        around = set()
        for tag in ("article", "main"):
            found = [element for element in self.elements if element.tag == tag and not element.dropped
                     and not element.names & LONG_TEXT_NAMES]
            above = max(found, key=lambda element: element.plain_chars, default=None)
            while above and id(above) not in around:
                around.add(id(above))
                above = above.parent
        most = self.root.plain_chars / 2
        for never_main in (LONG_TEXT_NAMES, frozenset()):
            named = []
            for element in self.elements[1:]:
                if not element.dropped and (element.parent.dropped or element.names and not (
                        element.tag in ("article", "main") or id(element) in around
                        or element.plain_chars > most and not element.names & never_main)):
                    element.dropped = True
                    named.append(element)
            self._add_up()
            if self.root.chars:
                return
            for element in named:
                element.dropped = False
            self._add_up()

    def _add_up(self) -> None:
        """Totals of all elements; children come later in page order, so they are complete first."""
        for element in reversed(self.elements):
            element.chars = element.link_chars = 0
            element.tags = element.own_tags
            for part in element.parts:
                if isinstance(part, str):
                    element.chars += len(part.strip())
                elif not part.dropped:
                    element.chars += part.chars
                    element.tags += part.tags
                    element.link_chars += part.link_chars
            if element.tag == "a":
                element.link_chars = element.chars


def density(element: Element) -> float:
    """Characters outside links per tag. Tags for emphasis and line breaks do not count."""
    return element.plain_chars / max(element.tags, 1)


def main_element(page: PageTree) -> Element:
    """The element whose children's densities have the largest sum, or the parent they go on in."""
    densities = {id(e): density(e) for e in page.elements if not e.dropped}
    best, most = page.root, -1.0
    for element in page.elements:
        if element.dropped or element.tag in INLINE:
            continue
        total = sum(len(part.strip()) if isinstance(part, str) else densities.get(id(part), 0.0)
                    for part in element.parts)
        if total >= most:
            best, most = element, total
    above, path = best, []
    while above:
        path.append(above)
        above = above.parent
    for element in path:
        if element.tag in ("article", "main"):
            return element
    threshold = min(densities[id(element)] for element in path)
    while best.parent and any(
            isinstance(part, Element) and part is not best and not part.dropped and part.chars
            and densities[id(part)] >= threshold for part in best.parent.parts):
        best = best.parent
    return best


def text_of(element: Element) -> str:
    """Text of ``element`` in page order; blocks and white space are separated by one space."""
    texts: list[str] = []
    stack: list[str | Element] = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            texts.append(part)
        elif not part.dropped:
            edge = [] if part.tag in INLINE else [" "]
            stack += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(texts).split())


def main_text(html: str | None) -> str:
    """Main text of a page; empty for null and for pages without text."""
    return text_of(main_element(PageTree(html))) if html else ""


@F.arrow_udf(StringType())
def main_text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function from the html of pages to their main texts."""
    for pages in batches:
        yield pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of the whole ``html``, and ``n_chars``, its code points.

    Columns of these names that are already there are replaced; all rows are kept.
    """
    return (pages.withColumn("text", main_text_of("html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages`` in ``folder``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
