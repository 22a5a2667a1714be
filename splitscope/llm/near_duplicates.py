"""Near-duplicate documents by bottom-k MinHash sketches.

A document's set is its distinct four-word shingles, as 64-bit hashes; its sketch
is the k smallest.  Documents with equal sets are one node.  Two similar sets
retain mostly the same values, so an inverted list of the values, rarest first,
meets every similar pair even when only the part of a sketch is listed that a
pair could not miss.  Within a list, documents are compared with its first one
only, and what that links is merged; comparisons between all others are needed
just for the documents that are still apart.  Union sketches filter the pairs,
and exact Jaccard similarity on the full sets decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.components import connected_components
from splitscope.llm.shared import portions, rows_by_id, stored

WIDTH = 4
MIN_PERCENT = 80
SKETCH_SIZE = 64
SURE_SHARE = 0.55
"""Sketches of similar sets share about ``MIN_PERCENT`` of their values, and this part but for one pair in a million."""
ESTIMATE_PERCENT = 55
"""Pairs estimated below this, five standard errors under ``MIN_PERCENT``, are not compared exactly."""
SHORT_LIST = 50
CHUNK_SHINGLES = 500_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: list[str], width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, A-Z lower-cased.

    Words stand between ASCII white space.  A text with fewer words has its whole
    sequence as one shingle, a text without words none.
    """
    words = [text.encode().lower().split() for text in texts]
    flat = np.array([word for text in words for word in text], dtype=object)
    hashes = pd.util.hash_array(flat) if len(flat) else np.zeros(0, dtype=np.uint64)
    sets, begin = [], 0
    for text in words:
        own, size = hashes[begin : begin + len(text)], min(width, len(text))
        begin += len(text)
        codes = np.full(len(own) - size + 1 if size else 0, size, dtype=np.uint64)
        for k in range(size):
            codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15) + own[k : k + len(codes)])
        sets.append(np.unique(codes.view(np.int64)))
    return sets


def sketch(text: Column, size: int = SKETCH_SIZE) -> Column:
    """``n_shingles``, a ``fingerprint`` of the whole set, and its ``sketch``."""

    @F.pandas_udf("n_shingles long, fingerprint binary, sketch array<long>")
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:size].copy())
                    for run in portions(batch) for s in shingle_sets(run)]
            yield pd.DataFrame(rows, columns=["n_shingles", "fingerprint", "sketch"])

    return sketches(text)


def full_set(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s for run in portions(batch) for s in shingle_sets(run)], dtype=object)

    return sets(text)


def value_lists(nodes: DataFrame, values: str = "sketch", sure_share: float = SURE_SHARE) -> DataFrame:
    """``value``, ``node`` and ``n_shingles``: the inverted lists in which all similar pairs meet.

    Two sets of s ``values`` that share at least c = ``sure_share`` * s of them meet in the
    s - c + 1 rarest of either; values that only one document has need no list.
    """
    all_values = nodes.select("node", "n_shingles", F.size(values).alias("size"), F.explode_outer(values).alias("value"))
    shared = all_values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = all_values.join(shared, "value")
    own = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "value"))
    listed = held.withColumn("place", place).where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * sure_share) + 1)
    return listed.select("value", "node", "n_shingles")


def full_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and its full set of ``shingles``, for some of the documents."""
    ids = stored(nodes.select(F.col("node").alias("doc_id")).distinct(), "set-ids")
    sets = rows_by_id(docs, ids, "left_semi").select(F.col("doc_id").alias("node"), full_set(F.col("text")).alias("shingles"))
    return stored(sets, "shingle-sets").dropDuplicates(["node"])


def both_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of either node of a pair, as ``value``_a and ``value``_b."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def similar_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = both_sides(pairs, nodes, "sketch").where(100 * common >= ESTIMATE_PERCENT * F.size(union)).select("a", "b")
    likely = stored(likely, "likely-duplicates")
    sets = full_sets(likely.select(F.explode(F.array("a", "b")).alias("node")), docs)
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = 100 * both >= MIN_PERCENT * (F.size("shingles_a") + F.size("shingles_b") - both)
    return stored(both_sides(likely, sets, "shingles").where(enough).select("a", "b"), "duplicate-links")


def links_within(block: pd.DataFrame) -> pd.DataFrame:
    """Links between nodes of one block (``node``, ``root``, ``shingles``) that are not yet under one root.

    Nodes outside the block's largest group are compared with all others at once,
    by marking their shingles in a table of the block's codes; only links leave.
    """
    block = block.drop_duplicates("node")
    nodes, roots, sizes = block.node.to_numpy(), block.root.to_numpy(), block.shingles.map(len).to_numpy()
    codes = np.unique(np.concatenate(block.shingles.to_list()), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked, found = np.zeros(codes.max() + 1, dtype=np.int64), []
    for i in np.flatnonzero(roots != block.root.mode()[0]):
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        similar = (100 * both >= MIN_PERCENT * (sizes + sizes[i] - both)) & (roots != roots[i])
        found += [(nodes[i], other) for other in nodes[similar]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def lists_apart(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists whose documents are not all under one root yet, with their number of ``members`` and ``total`` shingles."""
    rooted = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rooted.groupBy("value").agg(
        F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("members"), F.sum("n_shingles").alias("total")
    ).where("r < s").select("value", "members", "total")
    return stored(rooted.join(apart, "value"), "lists-apart")


def pairs_apart(lists: DataFrame) -> DataFrame:
    """Pairs of documents that share a short list but not a root, if their sizes allow them to be similar."""
    short = lists.where(F.col("members") <= SHORT_LIST)
    one, other = (short.select("value", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "n_shingles"))) for side in "ab")
    sizes = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    pairs = one.join(other, "value").where("node_a < node_b AND root_a <> root_b").where(100 * sizes[0] >= MIN_PERCENT * sizes[1])
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def head_pairs(lists: DataFrame) -> DataFrame:
    """Each document with the first of every list that it is in, unless both are under one root already."""
    heads = lists.groupBy("value").agg(F.min(F.struct("node", "root")).alias("head"))
    pairs = lists.join(heads, "value").where("head.node < node AND head.root <> root")
    return pairs.select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct()


def merged_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after adding ``links`` (``a``, ``b``)."""
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def links_apart(lists: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between nodes that share a list but not yet a root.

    Short lists are joined with themselves.  A long one mostly comes from a template that
    many pages share without being similar enough.  Its documents are listed anew by
    their full sets: similar ones must share one of the rarest fifth of their shingles,
    which the template is not among.  Again each document is compared with the first of a
    list before others are.  What is still in a long list after that is cut into chunks of
    bounded size, and tasks compare two chunks at a time, so that neither a
    group's pairs nor a whole group are ever held anywhere.
    """
    lists = lists_apart(lists, roots)
    few = similar_pairs(pairs_apart(lists), nodes, docs)
    sets = full_sets(lists.where(F.col("members") > SHORT_LIST), docs)
    sets = stored(sets.withColumn("n_shingles", F.size("shingles")), "template-sets")
    finer = lists_apart(value_lists(sets, "shingles", MIN_PERCENT / 100), merged_roots(roots, few))
    first = similar_pairs(head_pairs(finer), nodes, docs)
    columns = ("value", "node", "n_shingles")
    finer = lists_apart(finer.select(*columns), merged_roots(roots, few.union(first)))
    some = first.union(similar_pairs(pairs_apart(finer), nodes, docs))

    long = finer.where(F.col("members") > SHORT_LIST)
    chunks = F.ceil(F.col("total") / CHUNK_SHINGLES)
    long = long.withColumn("own", F.pmod(F.xxhash64("node"), chunks)).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    blocks = long.select("value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "root")
    blocks = blocks.join(sets.select("node", "shingles"), "node")
    many = blocks.groupBy("value", "i", "j").applyInPandas(lambda block: links_within(block), "a long, b long")
    return few.union(some).union(stored(many.distinct(), "duplicate-links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents whose sets have a Jaccard similarity of 0.8 or more are linked;
    ``component_id`` is the smallest id that a document reaches over links, and
    ``kept`` is true for that one.  A text that is NULL or has no words is linked
    with nothing, nor is a row without an id: its component is its own id.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", sketch(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    linkable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = linkable.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = linkable.join(first.withColumnRenamed("node", "doc_id"), ["fingerprint", "doc_id"], "left_semi")
    nodes = stored(nodes.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "sketch-nodes")
    lists = stored(value_lists(nodes), "value-lists")

    heads = lists.groupBy("value").agg(F.min("node").alias("a"))
    by_head = lists.join(heads, "value").where("a < node").select("a", F.col("node").alias("b")).distinct()
    roots = connected_components(similar_pairs(by_head, nodes, docs))
    more = links_apart(lists, roots, nodes, docs)
    roots = merged_roots(roots, more)

    component = first.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("root"))
    result = sketched.select("doc_id", "n_shingles", "fingerprint").join(component, "fingerprint", "left").withColumn(
        "component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("root")).otherwise(F.col("doc_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that of the smallest id.

    Of rows delivered twice, one stays.  An id must stand for one text.
    """
    marked = stored(near_duplicates(docs), "marked-documents")
    kept = rows_by_id(docs, stored(marked.where("NOT kept").select("doc_id").distinct(), "duplicate-documents"), "left_anti")
    again = marked.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = stored(again, "repeated-documents")
    if again.isEmpty():
        return kept
    return rows_by_id(kept, again, "left_anti").unionByName(rows_by_id(kept, again, "left_semi").dropDuplicates(["doc_id"]))
