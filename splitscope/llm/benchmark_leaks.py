"""Benchmark items found inside training documents.

A test item is short and a document may be long, so their similarity is low
even when the document holds the whole item; what counts is containment, the
share of the item's word shingles that the document has.  Items are divided into
classes by size, and each keeps as many of its smallest shingle hashes (its
MinHash sketch) as its class needs for one of them to be in every document that
reaches the threshold.  Documents are looked up by that sketch alone; what it
finds is verified on the exact shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import bind, rows_by_id, stored

WIDTH = 5
MIN_PERCENT = 80
BETWEEN_WORDS = "[^\\p{L}\\p{M}\\p{N}]+"


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def _shingles(text: Column, combine: Callable[..., Column], width: int = WIDTH) -> Column:
    """``combine`` of each ``width`` neighbouring words; none if there are fewer words."""

    def windows(words: Column) -> Column:
        shingles = F.transform(words, lambda word, i: combine(word, *(F.get(words, i + k) for k in range(1, width))))
        return F.slice(shingles, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))

    return bind(plain_words(text), windows)


def _spaced(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def sketch_items(items: DataFrame, min_percent: int = MIN_PERCENT, width: int = WIDTH) -> DataFrame:
    """``item_id``, its distinct ``shingles``, and ``sketch``, the smallest hashes that its size class keeps.

    A document with ``min_percent`` of n shingles lacks at most the rest of them,
    so one hash more than could be missing, for the largest n of the class, finds it.
    Items with the same shingles are one, under the smallest id.
    """
    shingles = F.sort_array(F.array_distinct(_shingles(F.col("text"), _spaced, width)))
    distinct = items.groupBy(shingles.alias("shingles")).agg(F.min("item_id").alias("item_id")).where(F.size("shingles") > 0)
    class_top = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    keep = F.floor(class_top * (100 - min_percent) / 100).cast("int") + 1
    hashes = F.sort_array(F.transform("shingles", lambda s: F.xxhash64(*(F.get(F.split(s, " "), k) for k in range(width)))))
    return distinct.select("item_id", "shingles", F.slice(hashes, 1, keep).alias("sketch"))


def _leaks_of_width(docs: DataFrame, texts: DataFrame, min_percent: int, width: int) -> DataFrame:
    """Leaks of items that are compared by shingles of ``width`` words."""
    items = stored(sketch_items(texts, min_percent, width), "benchmark-sketches")
    # explode_outer, as explode would have Spark compute the shingles twice, to filter out rows without any
    looked_up = docs.select("doc_id", F.explode_outer(_shingles(F.col("text"), F.xxhash64, width)).alias("hash"))
    sketches = items.select("item_id", F.explode("sketch").alias("hash"))
    candidates = stored(looked_up.join(sketches, "hash").select("doc_id", "item_id").distinct(), "leak-candidates")

    suspects = rows_by_id(docs, stored(candidates.select("doc_id").distinct(), "leak-suspects"), "left_semi")
    shared = (
        suspects.select("doc_id", F.explode_outer(F.array_distinct(_shingles(F.col("text"), _spaced, width))).alias("shingle"))
        .join(items.select("item_id", F.size("shingles").cast("long").alias("n_shingles"), F.explode("shingles").alias("shingle")), "shingle")
        .join(candidates, ["doc_id", "item_id"], "left_semi"))
    found = (shared.groupBy("doc_id", "item_id").agg(F.first("n_shingles").alias("n_shingles"), F.countDistinct("shingle").alias("n_found"))
             .where(100 * F.col("n_found") >= min_percent * F.col("n_shingles")))
    same = texts.select(F.col("item_id").alias("of"), F.sort_array(F.array_distinct(_shingles(F.col("text"), _spaced, width))).alias("shingles"))
    same = same.join(items.select("item_id", "shingles"), "shingles").select("item_id", "of").distinct()
    return found.join(same, "item_id").select(
        "doc_id", F.col("of").alias("item_id"), "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))


def find_leaks(docs: DataFrame, items: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it has ``min_percent`` of the shingles or more.

    ``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_found`` and
    ``containment``.  Case and punctuation don't count.  An item of fewer than five
    words is one shingle, its whole word sequence.  Items without words are never found; rows
    without an id are left out; rows sharing a ``doc_id`` are read as one document.
    """
    docs = docs.where("doc_id IS NOT NULL")
    width = F.least(F.size(plain_words(F.col("text"))), F.lit(WIDTH))
    items = stored(items.where("item_id IS NOT NULL").select("item_id", "text", width.alias("width")).where("width > 0"), "benchmark-items")
    short = [row.width for row in items.where(F.col("width") < WIDTH).select("width").distinct().collect()]
    found = _leaks_of_width(docs, items.where(F.col("width") == WIDTH), min_percent, WIDTH)
    for width in short:
        found = found.unionByName(_leaks_of_width(docs, items.where(F.col("width") == width), min_percent, width))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` whose document has no benchmark item in it.

    Items of fewer than five words don't count: clean documents hold such phrases by chance.
    """
    items = items.where(F.size(plain_words(F.col("text"))) >= WIDTH)
    leaks = stored(find_leaks(docs, items, min_percent).select("doc_id").distinct(), "leaking-documents")
    return rows_by_id(docs, leaks, "left_anti")
