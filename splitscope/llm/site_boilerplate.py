"""Removal of boilerplate lines, by how common a line is within its site.

Menus, notices and footers stand on many of one site's pages.  For each site the
pages holding a line are divided by all its pages, and lines above a ratio are
dropped.  Pages with the same text count once on both sides, so that copies of one
article don't turn its own lines into boilerplate.  An article's changed copies do
count, but they have little text of their own besides the lines they share; a line
found mostly on such pages must be far more common to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import bind, stored

MAX_PERCENT = 1
MAX_COPIED_PERCENT = 10
"""For lines whose pages mostly consist of common lines: changed copies of an article, or a menu and little else."""
MIN_PAGES = 5


def boilerplate_lines(docs: DataFrame, site: str, max_percent: int = MAX_PERCENT, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, ``boilerplate``: hashes of the lines found on over ``max_percent`` of its pages and on ``min_pages`` at least.

    A site has at most (lines per page) * 100 / ``max_percent`` of them, however many pages it has.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line))))
    pages = docs.where("text IS NOT NULL").select(
        F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.array_remove(lines, F.xxhash64(F.lit(""))).alias("lines"))
    pages = stored(pages.dropDuplicates(["site", "page"]), "page-lines")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    on_pages = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("holding"))
    common = on_pages.where(F.col("holding") >= min_pages).alias("l").join(totals.alias("t"), F.col("l.site").eqNullSafe(F.col("t.site")))
    common = stored(common.where(100 * F.col("holding") > max_percent * F.col("pages"))
                    .groupBy("l.site", "pages").agg(F.collect_list("line").alias("common")), "common-lines")

    shared = pages.alias("p").join(common.alias("c"), F.col("p.site").eqNullSafe(F.col("c.site"))).select(
        "p.site", "pages", F.size("lines").alias("n_lines"), F.array_intersect("lines", "common").alias("shared"))
    held = shared.select("site", "pages", (2 * F.size("shared") <= F.col("n_lines")).alias("own_text"), F.explode("shared").alias("line"))
    held = held.groupBy("site", "pages", "line").agg(F.count("*").alias("holding"), F.count_if("own_text").alias("with_own_text"))
    dropped = (2 * F.col("with_own_text") >= F.col("holding")) | (100 * F.col("holding") > MAX_COPIED_PERCENT * F.col("pages"))
    return held.where(dropped).groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_percent: int = MAX_PERCENT, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``; all rows stay, also those left empty.

    Lines are compared without surrounding spaces; blank lines stay.  Rows without
    a site form one site; a NULL text stays NULL.  Lines end in ``\\n``.
    """
    found = stored(boilerplate_lines(docs, site, max_percent, min_pages), "boilerplate")
    found = found.select(F.struct(F.col("site")).alias("_site"), F.col("boilerplate").alias("_boilerplate"))
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line)))
    kept = bind(F.array_intersect(hashes, "_boilerplate"), lambda cut: F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains(cut, F.xxhash64(F.trim(line)))))
    joined = docs.join(found, F.col("_site.site").eqNullSafe(docs[site]), "left")
    return joined.withColumn(
        "text", F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    ).select(*docs.columns)
