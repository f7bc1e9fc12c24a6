"""Main text of web pages, from their markup and from what a site repeats on its pages.

Markup settles most of a page: what lies inside its article is text, and menus, footers, forms or
adverts are not. What markup leaves open is decided by repetition. The words outside the article of
all pages of a host are one token stream each; their suffixes, grouped by a hash of their first words,
show which runs of words many distinct pages of the host share. Words covered by such runs are
boilerplate; the runs between them are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import stored, table

#: Words a repeated run has at least, and the pages of a host that must share it: this many, and
#: more than this share.
RUN_WORDS, MIN_PAGES, MIN_SHARE = 8, 3, 0.1

#: Elements without readable text, and elements that hold a page's furniture.
UNREAD = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
#: Words in an element's class, id or role that mark furniture, adverts, notices and comments.
MARKS = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|login|masthead"
    r"|menu|modal|navbar|navigation|nav|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget)(?=$|[\s_-])", re.I)
#: Beginnings of class names that only tell what an element holds or lacks, such as ``has-sidebar``.
_ABOUT = re.compile(r"(?:has|have|no|not|with|without|is|show|hide)[_-]", re.I)
#: Elements that a browser does not show.
_UNSEEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
#: Elements that stay inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
#: Attributes whose values may hold any words.
_QUOTED_TEXT = re.compile(r"\b(?!style\b)[\w-]+\s*=\s*(?:\"[^\"]*\"|'[^']*')")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_marked(attributes: str) -> bool:
    """Whether the class, id or role names an element as furniture."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split()
    return any(MARKS.search(name) and not _ABOUT.match(name) for name in names)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """A page's blocks of text in order, each ``main``, ``furniture`` or ``open``.

    ``main`` lies inside the article, ``open`` outside of any telling element. Character references
    are decoded once, and white space within a block is one space. An element that is or holds the page's
    only article is text, whatever its name says.
    """
    blocks = _blocks(page, names=True)
    if any(zone == "main" for zone, _ in blocks) or not _ARTICLE.search(page):
        return blocks
    plain = _blocks(page, names=False)
    return plain if any(zone == "main" for zone, _ in plain) else blocks


def _blocks(page: str, names: bool) -> list[tuple[str, str]]:
    """The blocks, with or without regard to what elements outside the article are named."""
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    zone, hidden, unread, inside = "open", "", False, 0
    # Inside a hidden element: open elements of its name, other open blocks, and the text it interrupts.
    depth, others, around = 0, 0, []

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((("furniture" if hidden else "main" if inside else zone), text))

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        if not unread:
            parts.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        ends, attributes = tag[1] == "/", tag[3] or ""
        if name in ("script", "style", "textarea", "title") and not ends:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
            if name != "title" and not hidden:
                after = page.find(">", at)
                at = after + 1 if after >= 0 else len(page)
                continue
        unseen = not ends and name not in VOID and bool(_UNSEEN.search(_QUOTED_TEXT.sub("", attributes)))
        if name == "br" or name in INLINE and name != hidden and not unseen and not _NAMES.search(attributes):
            if name == "br":
                parts.append(" ")
            continue
        if hidden:
            if name == hidden and name not in VOID:
                depth += -1 if ends else 1
            elif name not in INLINE | VOID | {"p"}:
                others += -1 if ends else 1
            if name not in INLINE and not unread:
                close()
            # A block ends an open paragraph, a parent's end its children, and content a page's head or menu.
            cut = others < 0 or not ends and (hidden == "p" and name not in INLINE | VOID or hidden in (
                "nav", "menu", "header", "head") and name in ("article", "main", "body"))
            if depth == 0 or cut:
                close()
                hidden, unread = "", False
                parts += around
            if not cut:
                continue
        telling = inside or names and name not in ("html", "body", "article", "main")
        marked = not ends and telling and name not in VOID and _is_marked(attributes)
        hides = not ends and (name in UNREAD or name in FURNITURE and not (name == "header" and inside) or marked or unseen)
        if name not in INLINE:
            close()
        if hides:
            around = parts.copy()
            parts.clear()
            hidden, depth, others, unread = name, 1, 0, name in UNREAD
        elif name in ("article", "main"):
            inside = max(0, inside + (-1 if ends else 1))
    close()
    return blocks


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of each page's words outside the article: a hash of their first words, and whether
    the page has open blocks."""
    import xxhash

    for batch in batches:
        pages, sites, places, starts, opened = [], [], [], [], []
        for site, page, body in zip(*(batch.column(i).to_pylist() for i in range(3))):
            blocks = [(zone, text) for zone, text in page_blocks(body or "") if zone != "main"]
            words = [word for _, text in blocks for word in text.split(" ")]
            count = max(len(words) - RUN_WORDS + 1, 0)
            starts += [xxhash.xxh3_64_intdigest(" ".join(words[i:i + RUN_WORDS])) for i in range(count)]
            places += range(count)
            pages += [page] * count
            sites += [site] * count
            opened += [any(zone == "open" for zone, _ in blocks)] * count
        yield pa.RecordBatch.from_arrays(
            [pa.array(sites, pa.int64()), pa.array(pages, pa.int64()), pa.array(np.array(starts, np.uint64).view(np.int64)),
             pa.array(places, pa.int32()), pa.array(opened, pa.bool_())], names=["site", "page", "start", "place", "opened"])


def _main_text(page: str | None, repeated: np.ndarray | None) -> str:
    """Article blocks whole, and open blocks without the words that repeated runs cover."""
    covered = {i for start in (() if repeated is None else repeated) for i in range(start, start + RUN_WORDS)}
    at, kept = 0, []
    for zone, text in page_blocks(page or ""):
        if zone == "main":
            kept.append(text)
            continue
        words = text.split(" ")
        if zone == "open":
            text = " ".join(word for i, word in enumerate(words, at) if i not in covered)
            kept += [text] if text else []
        at += len(words)
    return "\n".join(kept)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, each page's main text, one line per block; empty for a NULL page.

    Pages without an article element keep all text that neither markup nor repetition on their host
    marks as furniture. Copies of a page count as one page, pages with a NULL ``url`` as one host.
    Repeated rows get the same text; other columns pass through, a ``text`` among them is replaced.

    Only suffixes of the text outside articles are shuffled, and pages meet the runs found on them in
    a join that is broadcast while those runs are few.
    """
    own = pages.withColumn("_page", F.xxhash64(url, page))
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[^:]*://([^/?#]*)", 1))
    named = own.select(F.xxhash64(host).alias("site"), F.col("_page").alias("page"), F.col(page).alias("body"))
    suffixes = stored(named.mapInArrow(_streams, "site long, page long, start long, place int, opened boolean"), "suffixes")
    sites = suffixes.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    shared = suffixes.groupBy("site", "start").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= MIN_PAGES)
    shared = shared.join(sites, "site").where(F.col("n") > MIN_SHARE * F.col("pages")).select("site", "start")
    runs = suffixes.where("opened").join(shared, ["site", "start"]).groupBy(F.col("page").alias("_page"))
    runs = stored(runs.agg(F.collect_set("place").alias("_runs")), "repeated-runs")

    @F.pandas_udf("string")
    def text_of(bodies, repeated):
        return bodies.combine(repeated, lambda body, runs: _main_text(body, runs))

    found = own.join(runs, "_page", "left").withColumn("text", text_of(F.col(page), F.col("_runs")))
    return found.select(*[c for c in pages.columns if c != "text"], "text")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = extract_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
