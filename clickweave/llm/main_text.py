"""Main text of web pages: flat text blocks classified by a decision tree.

A page is cut into blocks of running text. Each block is described by its number of words and its
share of linked words, the same of its neighbours, and where it stands; a decision tree trained on
the labelled blocks in ``EXAMPLES`` tells article text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import table

#: Labelled blocks of made-up pages, a page a paragraph: place, words, linked words, article text or not.
#: Places: ``article`` (in an article or main element), ``frame`` (in a menu, header, footer, sidebar
#: or form), ``named`` (class or id names such a part), ``plain`` (none of these); h marks headings.
EXAMPLES = """
frame 1 1 no, frame 1 1 no, frame 2 2 no, named 10 0 no, article-h 8 0 yes, article 60 0 yes, article 1 0 yes, article 35 2 yes, frame 9 0 no
frame 12 0 no, frame 3 3 no, article-h 3 0 yes, article 2 0 yes, article 90 4 yes, named 25 1 no, article 44 0 yes, named 30 0 no, named 55 0 no, frame 40 3 no
named 4 4 no, named 6 6 no, plain-h 6 0 yes, plain 70 1 yes, plain 45 0 yes, plain 12 0 yes, plain 80 3 yes, named 18 9 no, frame 7 2 no
plain 2 2 no, plain 1 1 no, plain 3 3 no, plain-h 7 0 yes, plain 52 0 yes, plain 9 0 yes, plain 66 2 yes, plain 5 5 no, plain 4 4 no
frame 80 0 no, article-h 5 0 yes, article 14 0 yes, article 6 6 yes, article 22 0 yes, frame 60 0 no, frame 25 0 no
named 70 0 no, article 40 0 yes, article 3 0 yes, named 12 0 no, named 90 2 no, named 8 0 no, frame 15 1 no
plain 6 5 no, plain 4 3 no, plain-h 4 0 yes, plain 30 0 yes, plain 25 3 yes, plain 8 8 no, plain 10 9 no, plain 3 0 no
frame 5 5 no, article-h 9 9 yes, article 28 1 yes, article 12 12 yes, article 50 0 yes, frame 100 10 no, named 45 0 no
plain 3 3 no, plain 2 2 no, plain-h 6 0 yes, plain 48 0 yes, plain-h 3 0 yes, plain 64 2 yes, plain-h 2 0 yes, plain 31 0 yes
plain-h 9 0 yes, plain 5 0 yes, plain 38 1 yes, plain 4 0 yes, plain 110 0 yes, plain-h 4 0 yes, plain 17 0 yes, frame 6 0 no
frame 1 1 no, frame 2 2 no, plain-h 5 0 yes, plain 22 0 yes, plain 7 0 yes, plain 6 0 yes, plain-h 3 0 yes, plain 95 6 yes, plain 13 0 yes, frame 3 3 no, frame 8 0 no
plain-h 2 2 no, plain 1 1 no, plain 2 2 no, plain 1 1 no, plain 33 0 yes, plain 58 3 yes, plain 11 0 yes, plain 6 6 no, plain 7 7 no, plain 9 9 no
named 3 3 no, plain-h 8 0 yes, plain 150 4 yes, plain-h 5 0 yes, plain 8 0 yes, plain 74 0 yes, plain-h 2 0 yes, plain 41 1 yes, named 14 0 no, named 36 0 no
plain 41 0 yes
plain-h 4 0 yes, plain 19 0 yes
frame 4 4 no, plain 27 2 yes, plain 3 0 yes, plain 16 0 yes, plain-h 6 0 yes, plain 9 1 yes, plain 3 3 no, plain 4 4 no, plain 2 2 no, frame 11 1 no
frame 2 2 no, article-h 4 4 yes, article 6 2 yes, article 18 5 yes, article 3 3 yes, article 5 5 yes, article 2 2 yes, article 40 9 yes, article 1 1 yes, frame 2 2 no
article 2 2 yes, article-h 7 0 yes, article 24 8 yes, article 8 1 yes, article 4 4 yes, article 7 7 yes, article 11 10 yes, article 5 1 yes, article 15 2 yes
plain 2 2 no, plain-h 5 0 yes, plain 20 4 yes, plain 12 3 yes, plain 7 1 yes, plain 34 12 yes, plain 6 2 yes, plain-h 3 0 yes, plain 5 1 yes, plain 26 6 yes, plain 3 3 no, plain 2 2 no
plain-h 6 0 yes, plain 10 4 yes, plain 45 8 yes, plain 8 3 yes, plain 4 1 yes, plain 16 5 yes, plain 60 20 yes, plain 9 9 no, plain 12 12 no, plain 5 5 no, plain 4 4 no
"""

#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("script style head title template noscript svg math iframe object canvas audio video select textarea button".split())
FRAME = frozenset("nav header footer aside form menu dialog fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not interrupt running text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that an opening element of the same kind closes.
UNNESTED = frozenset("p li dt dd tr td th option".split())
#: Names of comments and of links to other articles; article elements in these are not the page's own.
OTHERS = "related|recommend[a-z]*|comments?|commentlist|replies|reply|respond|disqus|discussion"
#: Names of all parts around the article, and words that stand before or after them in a class or id.
PARTS = (
    OTHERS + "|ads?|advert[a-z]*|adsense|banner|sponsor[a-z]*|promo[a-z]*|sidebar|side|widgets?|menu|nav[a-z]*|breadcrumbs?|header|masthead|"
    "footer|foot|copyright|legal|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri[a-z]*|signup|sign-up|login|"
    "forms?|search|share|sharing|social|pagination|pager|toolbar|skip|hidden"
)
BEFORE = "site|page|top|bottom|left|right|primary|secondary|main|global|post|entry|article"
AFTER = (
    "top|bottom|left|right|bar|box|lists?|links?|area|wrap|wrapper|container|section|block|rows?|col|columns?|items?|inner|content|text|"
    "title|body|info|law|message|media|icons?|buttons?|groups?|fields?|slots?|units?|posts?|articles?|stories|to|[0-9]+"
)


def naming(parts: str) -> re.Pattern:
    """Classes and ids that name one of ``parts`` as a whole: ``site-footer``, but not ``no-footer`` or ``tag-footer``.

    The header of a post holds its title and is none.
    """
    return re.compile(
        rf"(?<!\S)(?!(?:post|entry|article)[_-]+header)(?:(?:{BEFORE})[_-]+)*(?:{parts})(?:[_-]+(?:{PARTS}|{AFTER}))*(?!\S)", re.IGNORECASE
    )


NAMED, NAMED_OTHERS = naming(PARTS), naming(OTHERS)
ARTICLE = frozenset(("article", "main"))
#: Labelled blocks that a leaf of the tree rests on at least, so that no single page makes a rule.
LEAST_LEAF = 5


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: str
    heading: bool


class Blocks(HTMLParser):
    """Cuts a page into ``blocks`` in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str, bool]] = []  # element, its place, whether its text is hidden
        self.parts: list[str] = []
        self.links = self.linked = 0

    def cut(self) -> None:
        """End the running block."""
        text = " ".join("".join(self.parts).split())
        if text:
            place = self.open[-1][1] if self.open else "plain"
            heading = any(tag in HEADINGS for tag, _, _ in self.open[-4:])
            self.blocks.append(Block(text, text.count(" ") + 1, min(self.linked, text.count(" ") + 1), place, heading))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.cut()
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag in UNNESTED:
            self.close_to(tag, {"ul", "ol", "dl", "table", "article", "section", "div", "blockquote"})
        above, hidden = self.open[-1][1:] if self.open else ("plain", False)
        place = above
        if tag in ARTICLE:
            # An article in a named wrapper is the page's own, one in a named part of an article is not.
            if above == "plain" or above == "named" and not any(t == "article" for t, _, _ in self.open):
                place = "article"
        elif above in ("plain", "article") and tag != "body":
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            # A heading part within an article belongs to it.
            if not (above == "article" and tag == "header"):
                if NAMED_OTHERS.search(names) or tag in FRAME:
                    place = "frame"
                elif NAMED.search(names):
                    place = "named"
        self.links += tag == "a"
        self.open.append((tag, place, hidden or tag in HIDDEN))

    def close_to(self, tag: str, stops: set[str]) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.links -= sum(t == "a" for t, _, _ in self.open[k:])
                del self.open[k:]
                return
            if self.open[k][0] in stops:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        if tag == "br":
            self.parts.append(" ")
        elif tag not in VOID:
            # A stray end of running text never closes the part it stands in.
            self.close_to(tag, set() if tag not in INLINE and tag not in UNNESTED else {"ul", "ol", "table", "div", "section", "article"})

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """End of the section that starts at ``i``; an unknown one is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def page_blocks(html: str | None) -> list[Block]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    return parser.blocks


def features(words: np.ndarray, linked: np.ndarray, places: list[str], headings: list[bool]) -> np.ndarray:
    """A row for each block of a page: words and link density of it, the last and the next one, its place."""
    density = linked / np.maximum(words, 1)
    around = [np.concatenate(([0], x, [0])) for x in (words, density)]
    near = [x[i : i + len(words)] for i in (1, 0, 2) for x in around]
    flags = [np.array([p == name for p in places], float) for name in ("article", "frame", "named")]
    return np.column_stack([*near, *flags, np.array(headings, float)])


class Tree:
    """Binary decision tree by Gini impurity; no leaf has fewer than ``LEAST_LEAF`` rows."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.share = labels.mean()
        self.split: tuple[int, float] | None = None
        best = 2 * self.share * (1 - self.share) * len(labels) - 1e-9
        if depth:
            for k in range(rows.shape[1]):
                values = np.unique(rows[:, k])
                for cut in (values[1:] + values[:-1]) / 2:
                    left = rows[:, k] <= cut
                    if min(left.sum(), (~left).sum()) < LEAST_LEAF:
                        continue
                    impurity = sum(2 * y.mean() * (1 - y.mean()) * len(y) for y in (labels[left], labels[~left]))
                    if impurity < best:
                        best, self.split = impurity, (k, cut)
        if self.split:
            left = rows[:, self.split[0]] <= self.split[1]
            self.below, self.above = Tree(rows[left], labels[left], depth - 1), Tree(rows[~left], labels[~left], depth - 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Share of labels 1 in the leaf of each row."""
        if not self.split:
            return np.full(len(rows), self.share)
        left = rows[:, self.split[0]] <= self.split[1]
        out = np.empty(len(rows))
        out[left], out[~left] = self.below.predict(rows[left]), self.above.predict(rows[~left])
        return out


def train(examples: str = EXAMPLES) -> Tree:
    """Tree fitted on labelled blocks written as in ``EXAMPLES``."""
    rows, labels = [], []
    for page in examples.strip().splitlines():
        blocks = [b.split() for b in page.split(",")]
        words, linked = (np.array([float(b[i]) for b in blocks]) for i in (1, 2))
        rows.append(features(words, linked, [b[0].removesuffix("-h") for b in blocks], [b[0].endswith("-h") for b in blocks]))
        labels += [b[3] == "yes" for b in blocks]
    return Tree(np.vstack(rows), np.array(labels, float))


def main_text(html: str | None, tree: Tree) -> str:
    """Article blocks of a page, joined by an empty line; an empty string if there are none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    words, linked = (np.array([getattr(b, name) for b in blocks], float) for name in ("words", "linked"))
    kept = tree.predict(features(words, linked, [b.place for b in blocks], [b.heading for b in blocks])) >= 0.5
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page has an empty text. Rows are read one by one, repeated ones too.
    """
    tree = train()

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(h, tree) for h in frame["html"]])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(texts, f"page_id {kind}, url string, text string")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, and its length."""
    return extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
