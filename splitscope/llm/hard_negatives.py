"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Vectors are stored in blocks, in the order of a Hilbert curve, so that a block
holds neighbours.  Each block keeps the least and the greatest value of every
dimension, its zone map.  Interval arithmetic on a zone map bounds the score of
an anchor with any row of the block; only blocks that can hold one of the best
rows within an anchor's window of scores are read and compared.  How good a row
must be for that is learnt from the block in which the anchor itself lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.shared import stored
from splitscope.llm.vectors import inner_products, is_finite, matrix, numbers_below, to_integers

SCALE = 256
CURVE_BITS = 4
BLOCK_ROWS = 4096
SLICE_REQUESTS = 4096
"""Requests that one task compares with a block, and that one task compares with a page of zone maps."""
AT_ONCE = 128
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def curve_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Where each row of ``points``, coordinates of ``bits`` bits, stands on a Hilbert curve; keys sort as bytes.

    After J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    planes = np.concatenate([(axes ^ turned) >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [key.tobytes() for key in np.packbits(planes.astype(np.uint8), axis=0).T]


def curve_key(vector: Column) -> Column:
    """The Hilbert key of an integer vector; components beyond ``SCALE`` count as the nearest that the curve covers."""

    @F.pandas_udf("binary")
    def keys(vectors: pd.Series) -> pd.Series:
        cells = (matrix(vectors) + SCALE) * (1 << CURVE_BITS) // (2 * SCALE)
        return pd.Series(curve_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS), dtype=object)

    return keys(vector)


BLOCKS = "zone int, block long, vec_id long, label int, vector array<long>, lows array<long>, highs array<long>"


def cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the blocks of a sorted partition; the first row of a block carries its zone map."""
    zone, count = TaskContext.get().partitionId(), 0
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.iloc[start : start + BLOCK_ROWS].reset_index(drop=True)
            values, rest = matrix(rows.vector), [None] * (len(rows) - 1)
            yield rows.assign(zone=zone, block=(zone << 32) + count,
                              lows=pd.Series([values.min(axis=0), *rest], dtype=object),
                              highs=pd.Series([values.max(axis=0), *rest], dtype=object))
            count += 1


def curve_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``vec_id``, ``label``, ``vector``) as stored blocks, a folder for each run of neighbouring blocks."""
    keyed = vectors.withColumn("key", curve_key(F.col("vector"))).repartitionByRange("key", "vec_id")
    placed = keyed.sortWithinPartitions("key", "vec_id").drop("key")
    return stored(placed.mapInPandas(cut_blocks, BLOCKS), "vector-blocks", "zone")


def in_reach(requests: pd.DataFrame, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """For each request and zone map, whether a row there may score within the request's window."""
    vectors = matrix(requests.vector)
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    most = inner_products(up, highs) + inner_products(down, lows)
    least = inner_products(up, lows) + inner_products(down, highs)
    return (most >= requests.low.to_numpy()[:, None]) & (least <= requests.high.to_numpy()[:, None])


def best_in_block(block: pd.DataFrame, requests: pd.DataFrame, same_label: bool, most: int) -> pd.DataFrame:
    """The first ``most`` rows of a block for each request, by score and then ``vec_id``."""
    block = block.sort_values("vec_id", ignore_index=True)
    ids, labels, values = block.vec_id.to_numpy(), block.label.to_numpy(), matrix(block.vector)
    if len(block) and len(requests):
        requests = requests[in_reach(requests, values.min(axis=0)[None], values.max(axis=0)[None])[:, 0]]
    parts = []
    for start in range(0, len(requests) if len(block) else 0, AT_ONCE):
        some = requests.iloc[start : start + AT_ONCE]
        scores = inner_products(matrix(some.vector), values)
        low, high, anchor = (some[c].to_numpy()[:, None] for c in ("low", "high", "anchor_id"))
        fits = (scores >= low) & (scores <= high) & (ids != anchor)
        fits &= (labels == some.label.to_numpy()[:, None]) == same_label
        ranked = np.where(fits, scores, LOWEST)
        if most < len(block):
            fits &= ranked >= np.partition(ranked, -most, axis=1)[:, -most, None]
        row, place = np.nonzero(fits)
        order = np.lexsort((place, -scores[row, place], row))
        row, place = row[order], place[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < most
        row, place = row[first], place[first]
        parts.append(pd.DataFrame({"anchor_id": some.anchor_id.to_numpy()[row], "slot": some.slot.to_numpy()[row],
                                   "vec_id": ids[place], "score": scores[row, place]}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["anchor_id", "slot", "vec_id", "score"])


def compared(rows: DataFrame, requests: DataFrame, keys: list[str], same_label: bool, most: int) -> DataFrame:
    """The first ``most`` of ``rows`` for each request, with their ``rank``; requests meet the rows with equal ``keys``."""
    found = rows.groupBy(*keys).cogroup(requests.groupBy(*keys)).applyInPandas(
        lambda block, some: best_in_block(block, some, same_label, most), "anchor_id long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "block-matches")


def blocks_in_reach(requests: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks that may hold a row within the window of scores of any request."""
    near = np.zeros(len(zones), dtype=bool)
    if len(zones):
        lows, highs = matrix(zones.lows), matrix(zones.highs)
        for start in range(0, len(requests), AT_ONCE):
            near |= in_reach(requests.iloc[start : start + AT_ONCE], lows, highs).any(axis=0)
    return zones.loc[near, ["zone", "block"]]


def in_slices(requests: DataFrame) -> DataFrame:
    """Number the requests' ``slice``: those of neighbouring blocks, about ``SLICE_REQUESTS`` together."""
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # over one row per block
    sizes = requests.groupBy("block").agg(F.count(F.lit(1)).alias("size"))
    slices = sizes.select("block", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / SLICE_REQUESTS).alias("slice"))
    return requests.join(slices, "block")


def best_matches(requests: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each request the first ``most`` rows of all, by score and then ``vec_id``, within its window of scores.

    A request is a row ``anchor_id``, ``slot``, ``label``, ``vector``, ``low`` and ``high``, with the
    ``zone`` and ``block`` of its anchor.  Only rows with the anchor's label count, or only others.

    Which blocks are read is settled for a slice of requests at once, so the list of pairs stays
    thousands of times shorter than one of requests and blocks, and may be sent to every executor.
    """
    requests = stored(in_slices(requests), "requests")
    rows = blocks.select("zone", "block", "vec_id", "label", "vector")
    near = compared(rows.join(requests.select("zone", "block").distinct(), ["zone", "block"], "left_semi"), requests, ["block"], same_label, most)
    near = near.where(F.col("rank") == most).select("anchor_id", "slot", "score")
    tighter = requests.drop("zone", "block").join(near, ["anchor_id", "slot"], "left")
    tighter = stored(tighter.withColumn("low", F.greatest("low", "score")).drop("score"), "tighter-requests")

    zones = blocks.where("lows IS NOT NULL").select("zone", "block", "lows", "highs")
    n_pages = zones.count() // SLICE_REQUESTS + 1
    pages = zones.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(n_pages)))
    pages = pages.crossJoin(tighter.select(F.col("slice").alias("asking")).distinct())
    asked = tighter.withColumn("page", numbers_below(n_pages))
    reach = asked.groupBy("slice", "page").cogroup(pages.groupBy("asking", "page")).applyInPandas(
        lambda key, some, page: blocks_in_reach(some, page).assign(slice=key[0]), "zone int, block long, slice long")
    reach = stored(reach, "blocks-in-reach")
    return compared(rows.join(reach, ["zone", "block"]), tighter.join(reach, "slice"), ["block", "slice"], same_label, most)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a condition on
    ``vec_id`` and ``label``.  A score is the inner product of two vectors whose components are multiplied by 256 and
    rounded down.  An anchor's positives are the ``positives`` best other rows of its label.
    Negatives are the ``negatives`` best rows of other labels that score ``least_percent`` to
    ``most_percent`` of the positive.  Equal scores are ranked by ``vec_id``.

    Rows without an id, a label or a vector of finite components take no part.  Of rows with
    one id, only the first by label and vector does.  All vectors must have one length.  An
    anchor without positives, or a positive without negatives, has no row in the result.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    rows = usable.select("vec_id", F.struct("label", to_integers(F.col("embedding"), SCALE).alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", F.col("row.label").cast("int").alias("label"), "row.vector")
    blocks = curve_blocks(rows)

    asked = blocks.where(anchors).select(
        F.col("vec_id").alias("anchor_id"), F.lit(0).alias("slot"), "label", "vector", "zone", "block",
        F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    found = best_matches(asked, blocks, True, positives)
    found = found.select("anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    score = F.col("positive_score").cast("decimal(38,0)")
    windows = asked.drop("slot", "low", "high").join(found, "anchor_id").withColumns({
        "low": F.ceil(score * least_percent / 100).cast("long"), "high": F.floor(score * most_percent / 100).cast("long")})
    matches = best_matches(windows.where("low <= high").drop("positive_id", "positive_score"), blocks, False, negatives)
    return matches.join(found, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
