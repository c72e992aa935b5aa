"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element. The text lengths of
neighbouring lines are summed over a sliding window; the article lies between the
point where the sums surge and the one where they dive. Lines of menus, forms,
adverts and the like drop out without ending it. Where the page marks articles, all
lines outside them count as empty.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.session import ship_package

WINDOW_LINES = 3
# Without an article element, edge lines shorter than this are left out if they are mostly links.
SHORT_LINE = 25

# Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|textarea|svg|iframe|select|button|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and names in class, id or role, that mark what is not part of an article.
_ASIDE = frozenset("nav header footer aside form dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header "
    "menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget ad-banner ad-container ads-container comment-form comment-list comments-area "
    "cookie-banner cookie-notice main-menu main-nav nav-menu page-footer related-posts share-buttons site-footer site-header "
    "site-nav social-links social-share widget-area".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ARTICLE = ("article", "main")
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())

# Open elements that a start tag ends, as their end tags are optional, and elements that it does not look beyond.
_CELLS = frozenset("table td th caption".split())
_ENDS = {
    "li": (("li",), frozenset("ul ol menu".split())), "dt": (("dt", "dd"), frozenset(["dl"])), "dd": (("dt", "dd"), frozenset(["dl"])),
    "tr": (("tr",), frozenset(["table"])), "td": (("td", "th"), frozenset(["table"])), "th": (("td", "th"), frozenset(["table"])),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), frozenset(["table"])))}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split())


def _set_aside(tag: str, attributes: str) -> bool:
    if tag in _ASIDE:
        return True
    if tag in _ARTICLE or not attributes:
        return False
    return any(not _ASIDE_NAMES.isdisjoint("".join(m).lower().split()) for m in _NAMES.findall(attributes))


class _Open:
    """The elements that are open at one place of a page."""

    def __init__(self):
        self.elements: list[tuple[str, int]] = []  # tag, and the number of the box that it begins or 0
        self.counts: Counter[str] = Counter()
        self.boxes: tuple[int, ...] = ()
        self.articles = 0

    def begin(self, tag: str, box: int) -> None:
        self.elements.append((tag, box))
        self.counts[tag] += 1
        self.articles += tag in _ARTICLE
        if box:
            self.boxes += (box,)

    def end(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """End the innermost element of these tags with all it holds, unless an article or one of ``within`` is between."""
        if not any(self.counts[tag] for tag in tags):
            return
        at = len(self.elements) - 1
        while at >= 0 and (tag := self.elements[at][0]) not in tags:
            if tag in within or tag in _ARTICLE and tags[0] not in _ARTICLE:
                return
            at -= 1
        for tag, box in self.elements[at:]:
            self.counts[tag] -= 1
            self.articles -= tag in _ARTICLE
            if box:
                self.boxes = self.boxes[:-1]
        del self.elements[at:]


def lines(page: str) -> list[tuple[str, bool, bool, bool]]:
    """The page's blocks in order: text, whether it can be part of an article, whether an article element holds it,
    and whether it looks like an entry of a menu: short, mostly links, and no heading or paragraph.

    A box that holds the page's article is not set aside. Boxes inside an article are,
    though they may hold articles of their own, as comments do.
    """
    found: list[tuple[str, tuple[int, ...], bool, bool]] = []
    parts: list[str] = []
    links: list[str] = []
    opened, boxes, around, at, link = _Open(), 0, set(), 0, False

    def end_line() -> None:
        if text := " ".join("".join(parts).split()):
            entry = (len(text) < SHORT_LINE and 2 * len(" ".join("".join(links).split())) > len(text)
                     and not any(opened.counts[tag] for tag in _PROSE))
            found.append((text, opened.boxes, opened.articles > 0, entry))
        parts.clear()
        links.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(html.unescape(page[at:token.start()]))
            if link:
                links.append(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _VOID and tag != "hr" or tag in ("html", "head", "body"):
            continue
        closing, inline = bool(token[2]), tag in _INLINE
        if tag == "a":
            link = not closing and (not token[4].strip() or "href" in token[4].lower())
        aside = not closing and _set_aside(tag, token[4])
        if not inline or aside or closing and opened.counts[tag]:
            end_line()
        if closing:
            opened.end((tag,))
            continue
        if tag in _ENDS_PARAGRAPH:
            opened.end(("p",), _CELLS)
        if tag in _ENDS:
            opened.end(*_ENDS[tag])
        if tag in _ARTICLE and not opened.articles:
            around.update(opened.boxes)
        # Inline elements matter only as boxes, and inside these to find their ends.
        if tag != "hr" and (not inline or aside or opened.elements and opened.elements[-1][0] in _INLINE):
            boxes += aside
            opened.begin(tag, boxes if aside else 0)
    parts.append(html.unescape(page[at:]))
    end_line()
    # Articles outside all boxes are the page's own; else those of the box that holds most of their text.
    shares: Counter[tuple[int, ...]] = Counter()
    for text, inside_of, inside, _ in found:
        if inside and around.issuperset(inside_of):
            shares[inside_of] += len(text)
    own = () if () in shares else max(shares, key=shares.get, default=())
    return [(text, around.issuperset(inside_of), inside and (inside_of == own or not around.issuperset(inside_of)), entry)
            for text, inside_of, inside, entry in found]


def main_text(page: str) -> str:
    """The article of one page, its blocks joined by line breaks; empty if there is none."""
    blocks = lines(page)
    marked = any(usable and inside for _, usable, inside, _ in blocks)
    # Boxes within the article are no gap in it.
    blocks = [block for block in blocks if block[1] or marked and not block[2]]
    sizes = [len(text) if usable and (inside or not marked) else 0 for text, usable, inside, _ in blocks]
    best, start, total = (0, 0, 0), 0, 0
    for k in range(len(sizes) + 1):
        # The sums dive where a whole window is empty; the next text after it is a new surge.
        if k == len(sizes) or not sum(sizes[k:k + WINDOW_LINES]):
            best, start, total = max(best, (total, -start, k)), k + 1, 0
        else:
            total += sizes[k]
    kept = [k for k in range(-best[1], best[2]) if sizes[k]]
    if not marked and (text := [n for n, k in enumerate(kept) if not blocks[k][3]]):
        kept = kept[text[0]:text[-1] + 1]
    return "\n".join(blocks[k][0] for k in kept)


def extract(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's article.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by one line break. A null page or one without an
    article has an empty text. Unclosed elements end where HTML ends them. Other columns are ignored.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
            .mapInArrow(read, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the stored pages."""
    return extract(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
