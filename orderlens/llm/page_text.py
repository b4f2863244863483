"""The main text of web pages, without what belongs to the site.

Elements that say what they are (menus, footers, forms, adverts, comments and
so on) are left out by name. What a site repeats on its pages without saying so
is found by counting: every element's subtree is hashed, the hashes are counted
per host over all pages, and subtrees that recur on many pages of their host
are deleted. Single headings, paragraphs and the like never are, nor is prose
inside an article, since pages may share titles and quote each other.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, utf8
from orderlens.llm.scratch import stored
from orderlens.llm.url_rules import host_of

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements that are never part of the main text.
ASIDE = set(
    "head title script style noscript template svg math iframe object canvas audio video nav menu footer aside form"
    " button select textarea fieldset dialog".split()
)
#: Words in a class, id or role that tell the same of any element.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr hidden menu modal nav navbar navigation newsletter notice notices"
    " pagination popup promo promotion related replies reply search share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
HEADINGS = {f"h{level}" for level in range(1, 7)}
#: Elements that hold a piece of text. Pages may share one without its being part of a template.
PIECES = HEADINGS | set("p blockquote pre li dt dd td th tr caption figure figcaption".split())
#: These only count outside an article, whose own header holds its title.
HEADER_WORDS = {"header", "masthead"}


class _Page(HTMLParser):
    """Text blocks with the region they stand in, and hashes of the subtrees that hold them."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        #: (hash, first block, end block, whether it may be deleted)
        self.subtrees: list[tuple[int, int, int, bool]] = []
        self.run: list[str] = []
        #: Open elements: (tag, region, first block, content, letters in all, in links and in headings,
        #: tag of the innermost element that isn't inline)
        self.open: list[tuple[str, str, int, list[str], list[int], str]] = [("", "body", 0, [], [0, 0, 0], "")]
        self.times_open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._leave()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run = []
        if text:
            self.blocks.append((text, self.open[-1][1]))

    def _region(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """``aside``, ``article``, ``main`` or ``body``.

        A word in a class may only describe the layout, so what it leaves out is
        ``named`` with the place of the element, and an article in there is
        ``inner`` with that place. A main element is the page's own anywhere.
        """
        region = self.open[-1][1]
        if region == "aside" or tag in ASIDE:
            return "aside"
        values = {name: (value or "").lower() for name, value in attrs}
        words = set(re.split(r"[^a-z0-9]+", " ".join(values.get(n, "") for n in ("class", "id", "role"))))
        if "hidden" in values:
            return "aside"
        kind, _, place = region.partition(" ")
        is_main = tag == "main" or "main" in values.get("role", "").split()
        if kind == "named" and is_main:
            return "main"
        if words & ASIDE_WORDS and tag not in ("html", "body", "article") and not is_main:
            return "named {}:{}".format(*self.getpos())
        if kind == "named":
            return f"inner {place}" if tag == "article" and not words & ASIDE_WORDS else region
        if kind in ("article", "inner"):
            return region
        if tag == "header":
            return "aside"
        if words & HEADER_WORDS and tag not in ("html", "body", "article") and not is_main:
            return "named {}:{}".format(*self.getpos())
        return "article" if tag == "article" else "main" if is_main else region

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            around = self.open[-1][5]
            if around == "p" or around == tag == "li":  # their end tags may be missing
                self.handle_endtag(around)
        if tag == "br":
            self.run.append(" ")
        if tag not in VOID:
            around = self.open[-1][5] if tag in INLINE else tag
            self.open.append((tag, self._region(tag, attrs), len(self.blocks), [], [0, 0, 0], around))
            self.times_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.times_open[tag]:
            while self._leave() != tag:
                pass

    def _leave(self) -> str:
        if self.open[-1][0] not in INLINE:
            self._end_block()
        tag, region, first, content, letters, _ = self.open.pop()
        self.times_open[tag] -= 1
        digest = xxhash.xxh64_intdigest(f"<{tag}>{''.join(content)}")
        _, _, _, above, total, _ = self.open[-1]
        above.append(f"{digest:x}")
        total[0] += letters[0]
        total[1] += letters[0] if tag == "a" else letters[1]
        total[2] += letters[0] if tag in HEADINGS else letters[2]
        if tag not in INLINE and tag not in PIECES and len(self.blocks) > first:
            prose = region.startswith(("article", "inner")) and 2 * letters[1] < letters[0]
            self.subtrees.append((digest - (1 << 63), first, len(self.blocks), not prose and letters[2] < letters[0]))
        return tag

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments up to the next ``>``, whatever their keyword."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        self.run.append(data)
        text = data.strip()
        if text:
            self.open[-1][3].append(text)
            self.open[-1][4][0] += len(text)


def parse_page(html: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The blocks of the article, else of the main element, else of the body, one
    per line. Articles in an element that a class word leaves out take the place of
    the main element or body if they have more text. Also ``(hash, first line, end line)`` of the subtrees in them that may be deleted."""
    page = _Page(html)
    regions = [region for _, region in page.blocks]
    wanted = next((r for r in ("article", "main", "body") if r in regions), "")
    if wanted != "article":
        letters = {wanted: 0}
        for text, region in page.blocks:
            if region == wanted or region.startswith("inner"):
                letters[region] = letters.get(region, 0) + len(text)
        wanted = max(letters, key=letters.__getitem__)
    line_of = list(accumulate((r == wanted for r in regions), initial=0))
    parts = {(h, line_of[a], line_of[b]) for h, a, b, may in page.subtrees if may and line_of[a] < line_of[b]}
    return "\n".join(text for text, region in page.blocks if region == wanted), sorted(parts)


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = 10
) -> DataFrame:
    """``pages`` with ``main_text`` in place of the HTML.

    A subtree recurs if it occurs on at least ``min_pages`` different pages of
    its host, however many the host has; copies of a page count once. Shared
    headings and paragraphs stay, unless all that is around them recurs too. A null
    or empty page has an empty text. Pages without a host share one. Pages are
    parsed once; deleting a subtree then takes lines out of the text.
    """

    def parse(pages: pa.Array) -> list:
        parsed = [parse_page(p.decode(errors="replace")) if p else ("", []) for p in utf8(pages)]
        parts = [[{"subtree": h, "first": a, "end": b} for h, a, b in found] for _, found in parsed]
        return [[text for text, _ in parsed], parts]

    others = [c for c in pages.columns if c not in (html, "main_text")]
    host = host_of(F.col(url))
    work = pages.select(
        F.struct(F.lit(0).alias("_"), *others).alias("rest"), host.alias("host"), F.xxhash64(host, html).alias("twin"), F.col(html).alias("html")
    )
    ddl = "main_text string, parts array<struct<subtree: long, first: int, end: int>>"
    parsed = stored(append_columns(work, ddl, ["html"], parse).drop("html"), "page-texts")
    each = parsed.select("host", "twin", F.explode("parts.subtree").alias("subtree")).distinct()
    recurring = each.groupBy("host", "subtree").agg(F.count("*").alias("times")).where(F.col("times") >= min_pages).drop("times")
    by_page = stored(
        each.join(recurring, ["host", "subtree"]).groupBy("twin").agg(F.collect_set("subtree").alias("recurring")), "page-templates"
    )
    left = F.expr(
        "array_join(filter(split(main_text, '\\n'), (line, i) -> NOT exists(parts, p ->"
        " array_contains(recurring, p.subtree) AND i >= p.first AND i < p.end)), '\\n')"
    )
    return parsed.join(by_page, "twin", "left").select(
        *[F.col("rest").getField(c).alias(c) for c in others], F.when(F.col("recurring").isNull(), F.col("main_text")).otherwise(left).alias("main_text")
    )
