"""Main text of web pages by text-to-tag ratios."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that frame a page's own text and may each hold a region of it.
CONTAINERS = frozenset("article body div main section td".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Those of them that can stand inside a line, whose own text is no part of it.
UNREAD = ASIDE - BLOCKS
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark it as something beside the article.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks of reader comments, which can be longer than the article.
REMARKS = frozenset("comment comments disqus replies".split())
#: Words that say nothing about what an element is for, so that "top-banner" is a banner but "has-sidebar" no sidebar.
NEUTRAL = frozenset(
    "area article articles bar block bottom box container content footer global header inner items left links list main news outer "
    "page post posts primary right secondary section site stories text top wrap wrapper".split()
)
#: Open elements that end where the given element begins; every block also ends an open paragraph.
ENDED_BY = {
    **dict.fromkeys(BLOCKS, frozenset(["p"])),
    "li": frozenset("li p".split()),
    **dict.fromkeys(["dt", "dd"], frozenset("dt dd p".split())),
    **dict.fromkeys(["td", "th"], frozenset("td th p".split())),
    "tr": frozenset("td th tr p".split()),
    **dict.fromkeys(["tbody", "tfoot", "thead"], frozenset("td th tr tbody tfoot thead p".split())),
}
_WHITE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")
_RIGHTS = re.compile(r"(©|\(c\)|copyright\b)", re.IGNORECASE)


class _Open(NamedTuple):
    """An element that has not ended: its tag, the mark it stands under (0: none) and its region."""

    tag: str
    mark: int
    region: int


class _Lines(HTMLParser):
    """Collects a page's lines: text, tags, mark and region.

    Only elements that matter here are kept open. An end tag ends everything
    inside its element, and one without an open element is passed over, so
    the time grows in line with the page whatever is left open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, 0)]
        self.tally: Counter[str] = Counter()
        self.marks = [(0, False)]  # the mark around it, and whether an element that holds the page's text may have it
        self.regions = [0]  # the region around it
        self.lines: list[tuple[str, int, int, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = _WHITE.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append((text, self.tags, self.open[-1].mark, self.open[-1].region))
            self.tags = 0
        self.text = []

    def end_element(self) -> str:
        tag = self.open.pop().tag
        self.tally[tag] -= 1
        return tag

    def marked(self, tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> tuple[bool, bool]:
        """Whether the element stands beside the article, and whether that is only a guess."""
        if tag in ASIDE or (tag == "header" and not inside):
            return True, tag == "form"
        if tag in ("html", "body", "article", "main"):
            return False, False
        for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
            words = set(_NAME.findall(name))
            if words & MARKS and words <= MARKS | NEUTRAL:
                return True, not words & REMARKS
        return False, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        ended = ENDED_BY.get(tag, frozenset())
        while self.open[-1].tag in ended:
            self.end_element()
        if tag in VOID:
            return
        _, mark, region = self.open[-1]
        inside = self.tally["article"] + self.tally["main"] > 0
        beside, guess = self.marked(tag, attrs, inside)
        if beside:
            self.marks.append((mark, guess))
            mark = len(self.marks) - 1
        elif tag not in BLOCKS and not self.tally[tag]:
            return
        if tag in CONTAINERS and not (inside and tag != "article"):
            self.regions.append(region)
            region = len(self.regions) - 1
        self.open.append(_Open(tag, mark, region))
        self.tally[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        while self.tally[tag] > 0 and self.end_element() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in UNREAD:
            self.text.append(data)

    def beside(self) -> list[bool]:
        """Per line, whether it stands beside the article.

        A form or an element marked by its name alone counts as such only if
        text is left without it: one that holds most of the page is a frame.
        """
        totals = [0] * len(self.marks)
        for text, _, mark, _ in self.lines:
            totals[mark] += len(text)
        free, whole = totals[0], sum(totals)
        for mark in range(len(self.marks) - 1, 0, -1):
            around = self.marks[mark][0]
            if around:
                totals[around] += totals[mark]
        hidden = [False] * len(self.marks)
        for mark, (around, guess) in enumerate(self.marks[1:], 1):
            frame = guess and 2 * totals[mark] > whole and 4 * free < totals[mark]
            hidden[mark] = hidden[around] or not frame
        return [hidden[mark] or bool(_RIGHTS.match(text)) for text, _, mark, _ in self.lines]

    def joined_regions(self) -> list[int]:
        """Per line, its region; one that holds a single line is a paragraph of the region around it."""
        sizes = Counter(region for _, _, _, region in self.lines)
        moved = list(range(len(self.regions)))
        for region in range(len(self.regions) - 1, 0, -1):
            if sizes[region] == 1:
                moved[region] = self.regions[region]
                sizes[self.regions[region]] += 1
        for region in range(1, len(moved)):
            moved[region] = moved[moved[region]] if moved[region] != region else region
        return [moved[region] for _, _, _, region in self.lines]


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    padded = np.convolve(ratios, kernel / kernel.sum())
    return padded[len(reach) // 2 : len(reach) // 2 + len(ratios)]


def _threshold(values: np.ndarray) -> float:
    """Middle between the centres of the low and the high cluster of the values."""
    low, high = float(values.min()), float(values.max())
    for _ in range(50):
        near_high = values > (low + high) / 2
        if near_high.all() or not near_high.any():
            break
        centres = float(values[~near_high].mean()), float(values[near_high].mean())
        if centres == (low, high):
            break
        low, high = centres
    return (low + high) / 2


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of one page: its blocks in page order, one per line.

    A line's ratio is its characters per tag, and 0 beside the article
    (menus, footers, notices, adverts, forms, comments). The smoothed ratios
    fall into a low and a high cluster, and a region of the page that reaches
    the high one is kept with all its lines, short ones included.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    beside = page.beside()
    ratios = np.array([0.0 if aside else len(text) / max(1, tags) for (text, tags, _, _), aside in zip(page.lines, beside)])
    smooth = _smoothed(ratios, sigma)
    floor = _threshold(smooth)
    lines = zip(page.lines, page.joined_regions(), smooth, beside)
    own = [(text, region, value) for (text, *_), region, value, aside in lines if not aside]
    if not own:
        return ""
    floor = min(floor, max(value for _, _, value in own))
    kept = {region for _, region, value in own if value >= floor}
    return "\n".join(text for text, region, _ in own if region in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page.

    A null, empty or text-free page gives an empty text; an empty table gives
    an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_pydict(
                    {
                        "page_id": part.column("page_id"),
                        "url": part.column("url"),
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array(map(len, texts), pa.int64()),
                    }
                )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
