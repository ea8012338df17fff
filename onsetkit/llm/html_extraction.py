"""Main text of web pages by removal of site templates.

A site repeats its menus, footers and boxes on every page.  Each element that
holds other content is hashed with everything in it; Spark counts in how many
different pages of a host each hash occurs, and elements that recur are cut out.
What a template can't show is left to the page's own markup: tags and class
names that announce menus, adverts, forms or reader comments, and the tag that
announces the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, small, stored

#: A subtree belongs to the template if it is on so many pages of its host with different texts ...
MIN_PAGES = 5
#: ... and on this share of them or of a section's, or on so many whatever their share.
MIN_SHARE = 0.2
MANY_PAGES = 100

#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
#: Elements that can be part of a template.
CONTAINERS = frozenset("aside details dialog div dl fieldset footer form header menu nav ol search section table ul".split())
#: Elements that are never main text.
REMOVED = frozenset("aside audio button canvas datalist dialog footer form head iframe menu nav object search select svg video".split())
#: Elements whose class or role can announce something other than the article.
NAMED = CONTAINERS | {"article", "li"}
#: Classes and roles that announce something other than the article.
NAMES = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe widget""".split())
#: Words that make a compound of such names, as in "comment-list" or "site-footer".
PARTS = frozenset("""area bar block box button buttons container content form inner items links list menu outer posts section
site widget wrap wrapper""".split())
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b[^>]*+>.*?(?:</\1[^>]*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>""", re.S | re.I)
_NAMES = re.compile(r"""(?<![^\s"'])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset(("hr",))


class Page:
    """Elements and text blocks of a page.  Elements have a tag, a parent (-1 at
    the top), whether their markup rules them out, and for containers a hash."""

    def __init__(self, source: str):
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.ruled_out: list[bool] = []
        self.hashes: dict[int, int] = {}
        self.blocks: list[tuple[int, str]] = []
        self._stack: list[tuple[int, int]] = []
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        text: list[str] = []
        at = 0
        for token in _TOKEN.finditer(source):
            text.append(source[at:token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if tag in BLOCKS or tag in REMOVED:
                self._flush(text)
                if token[2]:
                    self._end(tag)
                else:
                    self._start(tag, token[4])
            elif tag == "br" or not tag:
                text.append(" " if tag else "")
        text.append(source[at:])
        self._flush(text)
        while self._stack:
            self._pop()

    def _flush(self, text: list[str]) -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            self.blocks.append((self._stack[-1][0] if self._stack else -1, block))
            self._parts.append(block)
        text.clear()

    def _start(self, tag: str, attributes: str) -> None:
        while self._stack and tag in BLOCKS and (top := self.tags[self._stack[-1][0]]) and (top == "p" or top in CLOSES.get(tag, ())):
            self._pop()
        self.tags.append(tag)
        self.parents.append(self._stack[-1][0] if self._stack else -1)
        self.ruled_out.append(tag in REMOVED or tag in NAMED and (tag != "article" or self._open.get(tag, 0) > 0) and _announced(attributes))
        if tag not in _VOID:
            self._stack.append((len(self.tags) - 1, len(self._parts)))
            self._open[tag] = self._open.get(tag, 0) + 1
            self._parts.append(f"<{tag}>")

    def _end(self, tag: str) -> None:
        if self._open.get(tag):
            while self.tags[self._stack[-1][0]] != tag:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        element, since = self._stack.pop()
        tag = self.tags[element]
        self._open[tag] -= 1
        if tag in CONTAINERS:
            # Nested containers stand for themselves by their hash, so text is hashed once.
            value = _hash("\n".join(self._parts[since:]))
            self.hashes[element] = value
            self._parts[since:] = [f"<{tag} {value}>"]

    def main_text(self, template: frozenset[int]) -> str:
        """The blocks outside of removed elements: those of articles if the page
        marks any, else those of its main part, else all but page headers."""
        level, out = [], []
        for i, (tag, parent) in enumerate(zip(self.tags, self.parents, strict=True)):
            above = level[parent] if parent >= 0 else 1
            level.append(3 if tag == "article" else max(above, 2) if tag == "main" else 0 if tag == "header" and above == 1 else above)
            out.append(self.ruled_out[i] or self.hashes.get(i) in template or parent >= 0 and out[parent])
        kept = [(level[e] if e >= 0 else 1, text) for e, text in self.blocks if e < 0 or not out[e]]
        best = max((i for i, _ in kept), default=0)
        return "\n".join(text for i, text in kept if i == best > 0)


def _announced(attributes: str) -> bool:
    """Whether a class or role is one of ``NAMES``, or a compound of them and
    ``PARTS``.  Other compounds may be made from a title, as ids often are."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.split("[-_]+", name.strip("-_")))
            if not words.isdisjoint(NAMES) and words <= NAMES | PARTS:
                return True
    return False


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, section, source in zip(batch["host"], batch["section"], batch["html"], strict=True):
            page = Page(source or "")
            text = _hash("\n".join(t for _, t in page.blocks))
            rows += [(host, section, h, text) for h in {0, *page.hashes.values()}]
        yield pd.DataFrame(rows, columns=["host", "section", "subtree", "page"])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def section_of(url: Column) -> Column:
    """The first folder in a URL's path; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^/?#]+)/", 1)


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The subtree hashes that recur on each host of ``pages`` (host, section, html)
    or in one of its sections: host and template.  Copies of a page count once, so
    they don't make a template."""
    # 0 stands for the page as a whole.
    seen = pages.select("host", "section", "html").mapInPandas(_subtrees, "host string, section string, subtree long, page long")
    seen = stored(seen.distinct(), "subtrees")

    def recurring(*part: str) -> DataFrame:
        pages_with = seen.select(*part, "subtree", "page").distinct().groupBy(*part, "subtree").agg(F.count(F.lit(1)).alias("n"))
        counts = stored(pages_with.where((F.col("subtree") == 0) | (F.col("n") >= min_pages)), "recurring")
        sizes = counts.where(F.col("subtree") == 0).select(*part, F.col("n").alias("pages"))
        return (counts.where((F.col("subtree") != 0) & (F.col("n") >= min_pages)).join(sizes, list(part))
                .where((F.col("n") >= min_share * F.col("pages")) | (F.col("n") >= MANY_PAGES)).select("host", "subtree"))

    return recurring("host").union(recurring("host", "section")).groupBy("host").agg(F.collect_set("subtree").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text of each page.

    Blocks are joined by a line break and have single spaces inside.  If the page
    marks an article (or a main part), only what is in there counts.  A null or
    empty page, or one without main text, has an empty text.  Pages without a
    host are treated as one site.  Repeated rows are kept.  Other columns stay as
    they are; an existing ``text`` is replaced."""
    @F.pandas_udf("string")
    def main_text(sources: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(s or "").main_text(frozenset(() if t is None else t)) for s, t in zip(sources, templates, strict=True)], dtype=object)

    host = host_of(F.col("url"))
    templates = stored(site_templates(pages.select(host.alias("host"), section_of(F.col("url")).alias("section"), "html")), "templates")
    found = pages.alias("p").join(small(templates, 100_000).alias("t"), host_of(F.col("p.url")) == F.col("t.host"), "left")
    return found.select(*[F.col(f"p.`{c}`") for c in pages.columns if c != "text"], main_text("p.html", "t.template").alias("text"))


def extract_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
