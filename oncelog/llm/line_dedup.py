"""Removal of lines that are boilerplate on their site.

A line is boilerplate on a site when more than a given share of the site's
pages contain it.  Pages that are the same but for a few lines count as one, so
the lines of an article that stands there in several edited copies are not taken
for boilerplate.  Three of a page's lines name it: its longest, and the first
in two random orders.  Edited copies mostly share them, other pages seldom do.
For each line, a page is named by its other lines, and two of the three counts
of names must exceed the share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.sources.tables import read_table

#: Share of a site's pages above which a line is boilerplate.  Menus and notices may belong to one
#: section of a site only, which is a few per cent of its pages; an article's own lines are on one page.
BOILERPLATE_RATIO = 0.03
#: Pages that the line must be on at least; on a site with fewer pages, all of them.
LEAST_PAGES = 3


def _line_key(line: Column) -> Column:
    """A 64-bit hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


#: Tasks that a site's pages are dealt to at most, as one site may have a third of all.
SITE_PARTS = 32


def _lines_and_pages(text: Column) -> Column:
    """``line, name, page`` for each distinct line of a text and each of the page's names: the keys of line and page."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    filled = F.filter(trimmed, lambda line: line != "")
    entries = F.array_distinct(F.transform(filled, lambda line: F.struct(F.length(line).alias("size"), _line_key(line).alias("key"))))

    def first_two(order) -> Column:
        ordered = F.array_sort(F.transform(entries, lambda own: F.struct(order(own).alias("order"), own["key"].alias("key"))))
        return F.transform(F.slice(ordered, 1, 2), lambda own: own["key"])

    firsts = F.array(
        first_two(lambda own: -own["size"]), first_two(lambda own: own["key"]), first_two(lambda own: F.xxhash64(own["key"]))
    )

    def named(firsts: Column) -> Column:
        def by(name: int, own: Column) -> Column:
            line, two = own["key"], firsts[name]
            page = F.when(two[0] != line, two[0]).otherwise(F.get(two, F.lit(1)))
            return F.struct(line.alias("line"), F.lit(name).alias("name"), F.coalesce(page, F.lit(0)).alias("page"))

        return F.flatten(F.transform(entries, lambda own: F.array(by(0, own), by(1, own), by(2, own))))

    return F.transform(F.array(firsts), named)[0]


def boilerplate_lines(
    pages: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``site, boilerplate``: the keys of each site's boilerplate lines.

    A site has fewer of them than its pages have lines on average, divided by
    ``ratio``.  Blank lines never count; pages without a site or text take no part.
    """
    own = pages.select(F.col(site).alias("site"), "text").where("site is not null and text is not null")
    lines = own.select("site", F.inline(_lines_and_pages(F.col("text"))))
    totals = own.groupBy("site").agg(F.count_distinct(F.xxhash64("text")).alias("total"))
    counts = lines.groupBy("site", "line", "name").agg(F.count_distinct("page").alias("pages"))
    # Most lines are on one page and go before the join.
    common = counts.where("pages > 1").join(totals, "site").where(F.col("pages") > ratio * F.col("total"))
    common = common.where(F.col("pages") >= F.least(F.lit(least_pages), "total"))
    common = common.groupBy("site", "line").agg(F.count("*").alias("names")).where("names > 1")
    return common.groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(
    pages: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Pages with the boilerplate lines of their site taken out of ``text``.

    Adds ``dropped_lines``, how many lines went.  Other lines keep their bytes
    and order.  Null texts stay null, and pages without a site stay as they are.
    """
    found = boilerplate_lines(pages, site, ratio, least_pages)
    # Each part of a site's pages has a copy of the short list of its lines.
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
    part = F.pmod(F.xxhash64("text"), F.lit(SITE_PARTS)).cast("int")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns])
    joined = pages.select(row.alias("row"), F.col(site).alias("site"), part.alias("part")).join(found, ["site", "part"], "left")
    known = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    lines = F.split(F.col("row.text"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(known, _line_key(line)))
    cleaned = joined.select("row", F.size(lines).alias("lines"), kept.alias("kept"))
    text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
    dropped = F.when(F.col("row.text").isNotNull(), F.col("lines") - F.size("kept")).otherwise(0)
    columns = [text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in pages.columns if c != "dropped_lines"]
    return cleaned.select(*columns, dropped.cast("long").alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines, and how many lines went."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(documents).select("doc_id", "text", "dropped_lines")
