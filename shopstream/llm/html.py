"""Main text of web pages, with each site's template removed.

Pages are parsed into blocks of text. Every block-level element gets a hash over its whole subtree; Spark
counts on how many pages of a host each subtree occurs, and subtrees that recur on most of them (menus,
notices, subscription boxes, whatever they are called) are deleted with all they contain. All parts of a page
count for this, those too whose markup gives away that they are no article text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import read_table, stage

TEMPLATE_SHARE = 0.5  # of a host's different pages
TEMPLATE_PAGES = 10

# Elements without text to read, and elements that are never part of an article.
MUTE = {"head", "script", "style", "noscript", "template", "iframe", "svg", "object", "select", "textarea", "button"}
OUTSIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# An opening tag ends these open elements, unless one of the containers lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "html", "select", "blockquote"}
# Classes, ids and roles of parts outside the article. A name has to match as a whole: "sidebar-left", but not
# "related-work" or "Social_history". Within a marked article only adverts and reader comments count.
_PARTS = r"(?:[-_](?:box|bar|list|area|block|section|container|wrapper|widget|inner|outer|left|right|top|bottom|slot|unit|thread|\d+))*"
ADDED = re.compile(r"(?:ads?|adverts?|advertisement|sponsored|comments?|reader-comments|user-comments|disqus)" + _PARTS, re.I)
ROLES = re.compile(r"(?:ads?|adverts?|advertisement|sponsored|sponsors?|banner|promo|cookies?|cookie-(?:notice|consent|banner)|"
                   r"consent|notice|popup|modal|newsletter|subscribe|share|social|social-(?:links|media|share)|sidebar|menu|"
                   r"(?:main|site|top)-(?:menu|nav|header|footer)|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|"
                   r"(?:reader|user)-comments|disqus|replies|related-(?:posts|articles|links|stories)|complementary|contentinfo)"
                   + _PARTS, re.I)
SPACE = re.compile(r"\s+")


class _Element:
    __slots__ = ("tag", "mute", "outside", "article", "digest", "hash")

    def __init__(self, tag: str, mute: bool, outside: bool, article: bool):
        self.tag, self.mute, self.outside, self.article = tag, mute, outside, article
        self.digest, self.hash = xxhash.xxh64(tag), 0


class _Page(HTMLParser):
    """Collects blocks as (text, elements around it)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, False)]
        self.text: list[str] = []
        self.blocks: list[tuple[str, list[_Element]]] = []

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            self.blocks.append((text, [e for e in self.open if e.tag in BLOCKS]))

    def pop(self) -> None:
        if self.open[-1].tag in BLOCKS:
            self.flush()
        element = self.open.pop()
        element.hash = element.digest.intdigest() - (1 << 63)
        self.open[-1].digest.update(element.digest.digest())

    def end(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self.pop()
            elif self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.flush() if tag == "hr" else self.text.append(" " * (tag == "br"))
            return
        if tag in BLOCKS:
            self.end({"p"}, CONTAINERS | {"td", "th", "li"})
            self.end(ENDS.get(tag, set()), CONTAINERS - {"div"} if tag == "li" else CONTAINERS)
            self.flush()
        above, names = self.open[-1], " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split()
        roles = ADDED if above.article else ROLES
        named = tag not in ("html", "body", "main", "article") and any(map(roles.fullmatch, names))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        outside = above.outside or tag in OUTSIDE or tag == "header" and not above.article or named and tag in BLOCKS
        mute = above.mute or tag in MUTE or hidden or named and tag not in BLOCKS
        self.open.append(_Element(tag, mute, outside, above.article or not (mute or outside) and tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open):
            self.end({tag}, {tag}) if tag not in ("html", "body") else None

    def handle_data(self, data: str) -> None:
        self.open[-1].digest.update(data.encode("utf-8", "replace"))
        if not self.open[-1].mute:
            self.text.append(data)


def parse_page(html: str) -> tuple[int, list[int], list[dict]]:
    """Hash of the page's text, hashes of all its subtrees with text, and its blocks: text and the subtrees around it.

    Where a page marks its article, only blocks in it count. Scripts, menus and adverts take no part in the hash, as
    they differ between copies of one article.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    while len(page.open) > 1:
        page.pop()
    subtrees = {e.hash for _, around in page.blocks for e in around if e.tag not in ("html", "body")}
    inside = [(text, around) for text, around in page.blocks if not around or not around[-1].outside]
    marked = any(around[-1].article for _, around in inside if around)
    blocks = [{"text": text, "around": [e.hash for e in around if e.tag not in ("html", "body")]}
              for text, around in inside if not marked or around and around[-1].article]
    content = "\n".join(block["text"] for block in blocks)
    return xxhash.xxh64_intdigest(content.encode("utf-8", "replace")) - (1 << 63), list(subtrees), blocks


def _parsed(html: str) -> Column:
    @F.pandas_udf("page long, subtrees array<long>, blocks array<struct<text: string, around: array<long>>>")
    def parse(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse_page(page or "") for page in pages], columns=["page", "subtrees", "blocks"])

    return parse(html)


def site_templates(parsed: DataFrame) -> DataFrame:
    """For each host the subtrees that make up its template. Copies of an article count once.

    A subtree has to be on half of the pages, so a host's list is never longer than two pages' elements.
    """
    pages = parsed.select("host", "parsed.page", "parsed.subtrees") \
        .dropDuplicates(["host", "page"])
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    return pages.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count() \
        .filter(F.col("count") >= TEMPLATE_PAGES).join(sizes, "host") \
        .filter(F.col("count") >= TEMPLATE_SHARE * F.col("pages")) \
        .groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line. A null or empty page, or one without article text, gives an empty
    text. Pages without a host share one template.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://(?:[^@/?#]*@)?([^:/?#]*)", 1), F.lit("")))
    parsed = stage(pages.select("page_id", "url", host.alias("host"), _parsed("html").alias("parsed")), "html-blocks")
    kept = F.filter("parsed.blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["around"], "template"), F.lit(False)))
    # Written first, so that Spark knows how small they are, and leaves the pages' text where it is.
    templates = stage(site_templates(parsed), "html-templates")
    return parsed.join(templates, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
