"""Main text of web pages, from parser events and text-to-tag ratios.

The standard library's parser streams tags and text; each block of text
becomes one line with its number of characters and of tags. Menus, footers,
adverts and the like are left out by what their elements say they are. On
pages that mark their content as article or main, all remaining text in those
elements is returned and the ratios are not needed. On other pages the
text-to-tag ratios are smoothed with a Gaussian and split into two clusters;
the content runs from the first to the last line of the upper one, so only
short lines before and after it, such as menus without a telling name, go.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.storage import extended

#: Elements whose content is never part of an article.
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: The same by the words in an element's class, id or role.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo consent"
    " cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; all others end the line.
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
SECTIONS = frozenset(["article", "main"])
_WORDS = re.compile(r"[a-z]+")
#: Names such as has-sidebar tell what is around an element, not what it is.
_AROUND = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
#: Where text stands: outside articles, in one, in one within an element named like a menu
#: or advert, elsewhere in such an element, or in one that is never content.
OUTSIDE, MARKED, ASIDE, NAMED, NEVER = range(5)
#: Weights of a line and its two neighbours on each side: a Gaussian of one line's width.
KERNEL = [math.exp(-(k**2) / 2) for k in range(-2, 3)]
#: Lines with as many characters a tag are prose, however long others are.
PROSE = 25
#: Clusters whose ratios differ by a smaller factor are not menus and prose.
LEAST_FACTOR = 4


class _Lines(HTMLParser):
    """Collects (place, text, tags, whether a title) for each block of text outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # element, place around it
        self.counts: Counter[str] = Counter()  # of open elements, by tag
        self.place = OUTSIDE
        self.lines: list[tuple[int, str, int, bool]] = []
        self.text: list[str] = []
        self.tags = 1

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.place, text, self.tags, any(tag == "h1" for tag, _ in self.open[-3:])))
            self.tags = 1
        self.text = []

    def _place_in(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        in_article = self.place in (MARKED, ASIDE)
        if self.place == NEVER or tag in SKIPPED and tag != "form" or tag == "header" and not in_article:
            return NEVER
        if tag in SECTIONS:
            return ASIDE if tag == "article" and self.place in (ASIDE, NAMED) else MARKED
        if tag in ("html", "body"):
            return self.place
        place = NAMED if tag == "form" else self.place  # a form may be wrapped around a whole page
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return NEVER
            if name in ("class", "id", "role") and value and self._is_skipped(tag, name, value.lower(), in_article):
                place = NAMED
        return place

    @staticmethod
    def _is_skipped(tag: str, name: str, value: str, in_article: bool) -> bool:
        """Whether an element's name says that it is a menu, an advert or the like.

        In an article, ids are link targets named after headings, and words of a
        sentence may be in elements of any name. There only a block counts, by
        a class name all of whose words say so.
        """
        if not in_article:
            return not SKIPPED_WORDS.isdisjoint(_WORDS.findall(_AROUND.sub("", value)))
        names = [_WORDS.findall(n) for n in value.split()] if name != "id" and tag not in INLINE else []
        return any(words and SKIPPED_WORDS.issuperset(words) for words in names)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` like a comment, whatever it holds; -1 if it has no end."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.place < NAMED:
            self.tags += 1
            if tag not in INLINE:
                self.end_line()
            elif tag == "br":
                self.text.append(" ")
        if tag in VOID:
            return
        self.open.append((tag, self.place))
        self.counts[tag] += 1
        place = self._place_in(tag, attrs)
        if place != self.place:
            self.end_line()
            self.place = place

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.place < NAMED:
            self.tags += 1
            if tag not in INLINE:
                self.end_line()
        if not self.counts[tag]:
            return
        at = len(self.open) - 1
        while at >= 0 and self.open[at][0] != tag:
            if self.open[at][0] in SKIPPED or self.open[at][0] in SECTIONS:
                if tag not in ("body", "html") and tag not in SECTIONS:
                    return  # a stray end tag closes nothing outside the element that holds it
            at -= 1
        if at < 0:
            return
        if self.open[at][1] != self.place:
            self.end_line()
            self.place = self.open[at][1]
        self.counts.subtract(tag for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.place < NAMED:
            self.text.append(data)


def _least_ratio(ratios: list[float]) -> float:
    """Where prose starts: between two clusters of the ratios' logarithms (k-means, started at the ends)."""
    values = [math.log(r) for r in ratios]
    low, high = min(values), max(values)
    while high - low >= math.log(LEAST_FACTOR):
        cut = (low + high) / 2
        below, above = [v for v in values if v < cut], [v for v in values if v >= cut]
        means = sum(below) / len(below), sum(above) / len(above)
        if means == (low, high):
            return min(math.exp(cut), PROSE)
        low, high = means
    return 0.0


def _content(lines: list[tuple[int, str, int, bool]]) -> list[tuple[int, str, int, bool]]:
    """The lines from the first to the last of prose, and from the title before them."""
    ratios = [len(text) / tags for _, text, tags, _ in lines]
    smooth = []
    for i in range(len(lines)):
        near = [(w, ratios[k]) for k, w in enumerate(KERNEL, i - 2) if 0 <= k < len(lines)]
        smooth.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    least = _least_ratio(smooth)
    prose = [i for i, ratio in enumerate(smooth) if ratio >= least]
    first = max((i for i in range(prose[0]) if lines[i][3]), default=prose[0])
    return lines[first : prose[-1] + 1]


def main_text(html: str) -> str:
    """The text of a page's content, blocks joined by one space.

    Articles within elements named like menus or adverts are mostly comments
    and teasers. They count only if the page marks no others, and they hold
    more text than the rest of it.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    places: list[list] = [[], [], []]
    for line in parser.lines:
        places[line[0]].append(line)
    if places[OUTSIDE] and not places[MARKED]:
        places[OUTSIDE] = _content(places[OUTSIDE])
    outside, marked, aside = (" ".join(line[1] for line in lines) for lines in places)
    return marked or max(outside, aside, key=len)


def _extract(html_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(html_col)]
            columns = [*batch.drop_columns(html_col).columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*(c for c in batch.schema.names if c != html_col), "text", "n_chars"])

    return run


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text``, the page's main text, and its length ``n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. A page without
    content, an empty or a null html gives an empty text. Unclosed and stray tags
    are tolerated, and a page that breaks off ends there. Rows and other columns stay;
    input columns named text or n_chars are replaced.
    """
    pages = pages.drop(*({"text", "n_chars"} - {html_col}))
    return pages.mapInArrow(_extract(html_col), extended(pages.drop(html_col), text="string", n_chars="long"))
