"""Near-duplicate embedding vectors, by counting collisions of projections.

Each of many tables sorts the vectors by a random projection, within cells given
by the signs of further projections, since a window of one projection alone
holds a share of all vectors.  Two vectors collide where they lie in one cell,
within a window around each other.  How many tables it takes for similar vectors
to collide often enough is measured on pairs made to be just similar enough.
Pairs that collide often enough are compared exactly.

Large groups of copies would make a square of pairs.  Equal vectors are one
node, and nodes close around one of them form a ball in which all are linked.
Balls are matched as a whole; the angle between their centres mostly decides for
all of their vectors, the angle of a vector to a centre for most others, and
only the vectors that neither can decide are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.components import connected_components
from splitscope.llm.shared import stored
from splitscope.llm.vectors import is_finite, matrix

MIN_COSINE = 0.95
COLLISIONS = 2
"""Collisions that make a pair worth comparing."""
SPARE = 2
"""Collisions beyond those that all pairs of the sample must have, since a few of all pairs have fewer."""
SAMPLE = 2000
CELL_NODES = 4
"""Vectors that a cell holds on average."""
WINDOW = 3.0
"""Half a window, in standard deviations of the distance between two projections of a just similar pair."""
BALL_ROUNDS = (0.25, 0.5, 1.0)
"""Parts of a cell's signs that must agree for a vector to meet its cell's centre, round by round."""
CHUNK = 2048
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


@dataclass
class Table:
    """Projections of one table: the first sorts, the others split at ``middles`` into cells."""

    directions: np.ndarray
    middles: np.ndarray

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = vectors @ self.directions
        bits = projected[:, 1:] > self.middles
        return bits @ (1 << np.arange(bits.shape[1], dtype=np.int64)[::-1]), projected[:, 0]


def calibrated_tables(sample: np.ndarray, n_nodes: int, min_cosine: float) -> list[Table]:
    """As many tables as it takes until all of ``SAMPLE`` just similar pairs collide often enough.

    Each sampled vector is paired with one made at ``min_cosine`` to it, in a random direction.
    """
    rng, sample = np.random.default_rng(17), np.resize(unit(sample), (SAMPLE, sample.shape[1]))
    aside = rng.normal(size=sample.shape)
    aside = unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample)
    partners = min_cosine * sample + math.sqrt(1 - min_cosine**2) * aside
    bits = max(1, round(math.log2(max(n_nodes / CELL_NODES, 2))))
    tables, collisions = [], np.zeros(len(sample))
    while collisions.min() < COLLISIONS + SPARE:
        directions = rng.normal(size=(sample.shape[1], bits + 1))
        tables.append(Table(directions, np.median(sample @ directions[:, 1:], axis=0)))
        (cells, places), (others, near) = tables[-1].place(sample), tables[-1].place(partners)
        collisions += (cells == others) & (np.abs(places - near) <= window(min_cosine))
    return tables


def window(min_cosine: float) -> float:
    return WINDOW * math.sqrt(2 - 2 * min_cosine)


def placed(embedding: Column, tables: list[Table]) -> Column:
    """``cell``, numbered over all tables, and ``place`` of a vector in each table."""

    @F.pandas_udf("cell array<long>, place array<double>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [table.place(unit(matrix(batch))) for table in tables] if len(batch) else []
            cells = [(i << (len(table.middles))) + cell for i, (table, (cell, _)) in enumerate(zip(tables, found))]
            yield pd.DataFrame({"cell": list(np.stack(cells, axis=1)) if cells else [],
                                "place": list(np.stack([p for _, p in found], axis=1)) if cells else []})

    return places(embedding)


def cosine(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def cosines(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", unit(matrix(a)), unit(matrix(b))) if len(a) else [], dtype="float64")

    return cosines(a, b)


def angle(cosines: Column) -> Column:
    return F.acos(F.greatest(F.least(cosines, F.lit(1.0)), F.lit(-1.0)))


def gathered(nodes: DataFrame, tables: list[Table], widest: float) -> DataFrame:
    """``nodes`` with the ``ball`` that each belongs to, named by its centre, and the ``angle`` to that centre.

    In each round, vectors meet one vector of their cell and join it if it is within
    ``widest``.  Cells begin large, where the centre most likely comes from the largest
    group.  A vector that never joins is a ball of its own; a centre may itself join another.
    """
    bits, rest, caught = len(tables[0].middles), nodes, []
    for i, share in enumerate(BALL_ROUNDS):
        table = tables[i % len(tables)]
        cell = F.shiftright(placed(F.col("embedding"), [table])["cell"][0], bits - math.ceil(bits * share))
        free = rest.withColumn("cell", cell)
        centres = free.groupBy("cell").agg(F.min_by(F.struct(F.col("node").alias("centre"), F.col("embedding").alias("middle")), F.xxhash64("node")).alias("c"))
        met = free.join(centres.select("cell", "c.*"), "cell").withColumn("angle", angle(cosine(F.col("embedding"), F.col("middle"))))
        met = stored(met.select(*nodes.columns, F.col("centre").alias("ball"), "angle"), "vectors-met")
        joins = (F.col("angle") <= widest) & (F.col("node") != F.col("ball"))
        caught.append(met.where(joins))
        rest = met.where(~joins).select(*nodes.columns)
    found = rest.withColumns({"ball": F.col("node"), "angle": F.lit(0.0)})
    for some in caught:
        found = found.unionByName(some)
    return stored(found, "balls")


def colliding(members: DataFrame, tables: list[Table], min_cosine: float) -> DataFrame:
    """Pairs ``a``, ``b`` of balls with vectors that collide often enough to be similar."""
    hits = members.select("ball", placed(F.col("embedding"), tables).alias("p")).select("ball", F.explode(F.arrays_zip("p.cell", "p.place")).alias("p"))
    spans = hits.groupBy("p.cell", "ball").agg(F.min("p.place").alias("low"), F.max("p.place").alias("high"))
    one, other = (spans.select("cell", *(F.col(c).alias(f"{c}_{side}") for c in ("ball", "low", "high"))) for side in "ab")
    reach = F.lit(window(min_cosine))
    met = one.join(other, "cell").where((F.col("ball_a") < F.col("ball_b")) & (F.col("low_a") <= F.col("high_b") + reach) & (F.col("low_b") <= F.col("high_a") + reach))
    pairs = met.groupBy(F.col("ball_a").alias("a"), F.col("ball_b").alias("b")).count().where(F.col("count") >= COLLISIONS)
    return stored(pairs.select("a", "b"), "colliding-balls")


def links_counted(asking: pd.DataFrame, members: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """How many vectors of ``members`` each vector of ``asking`` is linked with."""
    if asking.empty or members.empty:
        return pd.DataFrame(columns=["node", "ball", "other", "links"])
    similar = unit(matrix(asking.embedding)) @ unit(matrix(members.embedding)).T >= min_cosine
    return asking[["node", "ball", "other"]].assign(links=similar @ members.copies.to_numpy())


def compared_singly(open_cases: DataFrame, members: DataFrame, min_cosine: float) -> DataFrame:
    """``links`` of each vector with the vectors of the ``other`` ball, which are compared in chunks."""
    held = members.groupBy("ball").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).withColumnRenamed("ball", "other")
    asked = open_cases.groupBy("other").agg(F.ceil(F.count("*") / CHUNK).alias("slices"))
    sizes = stored(held.join(asked, "other"), "open-balls")
    left = open_cases.join(sizes, "other").withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    left = left.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks", "slices")
    right = members.select(F.col("ball").alias("of"), "node", "embedding", "copies").join(sizes.withColumnRenamed("other", "of"), "of")
    right = right.withColumn("part", F.pmod(F.xxhash64("node"), "chunks")).withColumn("asking", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    right = right.drop("chunks", "slices")
    return left.groupBy("other", "chunk", "slice").cogroup(right.groupBy("of", "part", "asking")).applyInPandas(
        lambda a, b: links_counted(a, b, min_cosine), "node long, ball long, other long, links long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors (``embedding``) with a cosine of ``min_cosine`` or more are linked; ``n_links`` counts
    the other rows that a row is linked with.  ``component_id`` is the smallest ``vec_id`` that it
    reaches over links, and ``kept`` is true for that one.  A vector that is NULL, zero or not
    finite is linked with nothing, nor is a row without an id.  A row delivered twice counts as
    two.  All vectors must have one length.
    """
    farthest = math.acos(min_cosine)
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    prints = F.when(usable, F.struct(F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two")))
    rows = vectors.select("vec_id", prints.alias("print"), "embedding")
    nodes = rows.where("print IS NOT NULL").groupBy("print").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    nodes = stored(nodes, "vector-nodes")
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toPandas().embedding
    if sample.empty:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    tables = calibrated_tables(matrix(sample), nodes.count(), min_cosine)

    members = gathered(nodes.drop("print"), tables, farthest / 2 - SLACK)
    balls = members.groupBy("ball").agg(F.sum("copies").alias("size"), F.max("angle").alias("radius"))
    centres = nodes.select(F.col("node").alias("ball"), F.col("embedding").alias("middle"))
    balls = stored(balls.join(centres, "ball"), "ball-centres")

    pairs = colliding(members, tables, min_cosine)
    for side in "ab":
        pairs = pairs.join(balls.select(*(F.col(c).alias(side if c == "ball" else f"{c}_{side}") for c in balls.columns)), side)
    pairs = pairs.withColumn("cosine", cosine(F.col("middle_a"), F.col("middle_b"))).drop("middle_a", "middle_b")
    reach, apart = F.col("radius_a") + F.col("radius_b"), angle(F.col("cosine"))
    state = F.when(reach == 0, F.when(F.col("cosine") >= min_cosine, "linked")).when(
        apart + reach <= farthest - SLACK, "linked").when(apart - reach <= farthest + SLACK, "open")
    pairs = stored(pairs.withColumn("state", state).where("state IS NOT NULL").select("a", "b", "size_a", "size_b", "state"), "ball-pairs")
    both = pairs.select(F.col("a").alias("ball"), F.col("b").alias("other"), F.col("size_b").alias("links"), "state").union(
        pairs.select("b", "a", "size_a", "state"))

    towards = balls.select(F.col("ball").alias("other"), "radius", "middle", "size")
    single = members.select("node", "ball", "embedding").join(both.where("state = 'open'").select("ball", "other"), "ball").join(towards, "other")
    apart = angle(cosine(F.col("embedding"), F.col("middle")))
    single = single.withColumn("apart", apart).where(F.col("apart") - F.col("radius") <= farthest + SLACK)
    single = stored(single.select("node", "ball", "other", "size", "embedding", (F.col("apart") + F.col("radius") <= farthest - SLACK).alias("sure")), "vector-ball-pairs")
    some = compared_singly(single.where("NOT sure").select("node", "ball", "other", "embedding"), members, min_cosine)
    some = stored(single.where("sure").select("node", "ball", "other", F.col("size").alias("links")).union(some).where("links > 0"), "single-links")

    whole = both.where("state = 'linked'")
    roots = connected_components(whole.select(F.col("ball").alias("a"), F.col("other").alias("b")).union(some.select("ball", "other")))
    by_ball = balls.select("ball", "size").join(whole.groupBy("ball").agg(F.sum("links").alias("near")), "ball", "left")
    by_ball = by_ball.join(roots.withColumnRenamed("node", "ball"), "ball", "left").withColumn("root", F.coalesce("root", "ball"))
    found = members.select("node", "ball").join(by_ball, "ball").join(some.groupBy("node").agg(F.sum("links").alias("more")), "node", "left")
    links = F.col("size") - 1 + F.coalesce("near", F.lit(0)) + F.coalesce("more", F.lit(0))
    found = stored(found.select("node", "root", links.alias("n_links")), "vector-links")
    least = found.groupBy("root").agg(F.min("node").alias("component_id"))
    found = nodes.select("print", "node").join(found, "node").join(least, "root").select("print", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "print").join(found, "print", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
