"""Removal of lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.common import discard, stored, table, whole_row, words

#: A line is boilerplate if more than this share of its site's distinct pages carry it ...
MAX_SHARE = 0.1
#: ... and at least this many do, so that small sites keep their text.
MIN_PAGES = 5


#: A page is a copy, changed here and there, if less than this share of its words occurs in no frequent line.
OWN_SHARE = 0.05

_SPACE = " \t\n\x0b\x0c\r"


def _key(line: Column) -> Column:
    """A line's identity: its text without surrounding white space."""
    return F.xxhash64(F.btrim(line, F.lit(_SPACE)))


def _frequent(lines: DataFrame, totals: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Per site, the ``lines`` that enough of its pages hold, as one list: at most lines per page / ``max_share``."""
    often = lines.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    often = often.join(totals, "site").where(F.col("n") > max_share * F.col("total"))
    return stored(often.groupBy("site").agg(F.collect_list("line").alias("lines")), "frequent-lines")


def drop_site_lines(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    count: str | None = "n_dropped_lines",
) -> DataFrame:
    """Remove each site's boilerplate lines from its pages; adds their number as ``count``, if named.

    A line's share is the number of the site's distinct pages that hold it, over all distinct pages of the
    site. A page that is much copied with small changes must not turn its own text into boilerplate. So
    pages with hardly a word of their own, besides those of frequent lines, count as one page together, and
    the frequent lines are counted again. Short texts under long footers have words of their own.

    Lines are compared without surrounding white space; lines without a word are never counted or
    dropped. A NULL text stays NULL, a NULL site is a site of its own, other columns pass through (one named as
    ``count`` is replaced) and every row is kept, with an empty text if all its lines go. Only hashes are
    shuffled, and the texts of frequent lines.
    """
    rows = docs.select(whole_row(docs).alias("doc"), F.xxhash64(F.lit("site"), site).alias("site"), F.col(text).alias("text"))
    rows = rows.withColumn("page", F.xxhash64("site", "text"))
    filled = F.filter(F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE))), lambda line: line != "")
    keys = F.array_distinct(F.transform(filled, lambda line: F.xxhash64(line)))
    held = rows.select("site", "page", F.explode(keys).alias("line")).distinct()
    totals = rows.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("total"))
    frequent = _frequent(held, totals, max_share, min_pages)

    # Frequent lines are few: their words make one list per site.
    near = rows.join(frequent, "site").withColumn("shared", F.array_intersect(keys, "lines")).where(F.size("shared") > 0)
    common = F.filter(filled, lambda line: F.array_contains("lines", F.xxhash64(line)))
    spoken = near.select("site", F.explode(common).alias("line")).distinct().select("site", F.explode(words(F.col("line"))).alias("word"))
    spoken = stored(spoken.groupBy("site").agg(F.collect_set("word").alias("words")), "frequent-words")
    own = F.size(F.array_except("said", "words")) >= OWN_SHARE * F.size("said")
    near = near.join(spoken, "site").withColumn("said", F.array_distinct(words(F.col("text")))).select(
        "site", "page", "shared", F.when(own, F.col("page")).alias("group"))
    again = stored(near.groupBy("site", "page").agg(F.first("shared").alias("shared"), F.first("group").alias("group")), "pages-with-frequent-lines")
    # Copies have no group of their own, and are one page fewer than there are of them.
    copies = again.where("group is null").groupBy("site").agg((F.count("*") - 1).alias("fewer"))
    totals = totals.join(copies, "site", "left").select("site", (F.col("total") - F.coalesce("fewer", F.lit(0))).alias("total"))
    lines = again.select("site", "group", F.explode("shared").alias("line")).distinct()
    boilerplate = _frequent(lines, totals, max_share, min_pages)
    discard(frequent, spoken, again)

    split = F.split("text", "\n")
    left = F.filter(split, lambda line: ~F.array_contains("lines", _key(line)))
    marked = rows.join(boilerplate, "site", "left")
    listed = F.col("lines").isNotNull()
    added = {} if count is None else {count: F.when(listed, F.size(split) - F.size(left)).otherwise(0).cast("long")}
    values = {name: F.col(f"doc.`{name}`") for name in docs.columns} | added
    values[text] = F.when(listed, F.array_join(left, "\n")).otherwise(F.col("text"))
    return marked.select(*[value.alias(name) for name, value in values.items()])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many were dropped."""
    cleaned = drop_site_lines(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")
