"""Operators on embedding vectors against brute force, on small invented vectors."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitscope.llm import embedding_duplicates as near
from splitscope.llm import hard_negatives as hard
from splitscope.llm import vector_codes as codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector string, block string"


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, label, "clash", "clash", "clash") for i, v, label in rows], SCHEMA)


def invented_vectors(rng: random.Random, n: int, size: int = 16, labels: int = 4):
    """Unit vectors around a few centres, with exact and near copies, then rows that can't be used."""
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(n):
        spread = rng.choice([0.0, 0.05, 0.5, 1.5])
        vector = [x + rng.gauss(0, spread) for x in rng.choice(centres)]
        length = math.hypot(*vector)
        rows.append((i, [float(np.float32(x / length)) for x in vector], rng.randrange(labels)))
    odd = [None, [None] + [0.1] * (size - 1), [math.nan] * size, [math.inf] * size, []]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None)]


def usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hard.curve_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def brute_force_negatives(rows):
    kept = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if usable(v) and label is not None}
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][0], kept[b][0]))
    found = set()
    for anchor in (i for i in kept if i % 5 == 0):
        ranked = sorted((-score(anchor, i), i) for i in kept if i != anchor)
        for minus, positive in [r for r in ranked if kept[r[1]][1] == kept[anchor][1]][:5]:
            others = [(-m, i) for m, i in ranked if kept[i][1] != kept[anchor][1] and 50 * -minus <= 100 * -m <= 95 * -minus]
            found |= {(anchor, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(others[:3], 1)}
    return found


@pytest.mark.parametrize("block, requests", [(hard.BLOCK_ROWS, hard.SLICE_REQUESTS), (7, 10)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, requests):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard, "SLICE_REQUESTS", requests)
    rows = invented_vectors(random.Random(3), 220)
    table = vector_table(spark, rows + rows[:9])
    found = [tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force_negatives(rows)


def test_no_vectors_have_no_hard_negatives(spark):
    assert hard.hard_negatives(vector_table(spark, []), F.col("vec_id") % 5 == 0).count() == 0


def test_zone_maps_leave_out_blocks_beyond_the_window():
    import pandas as pd

    requests = pd.DataFrame({"anchor_id": [1], "slot": [0], "vector": [np.array([2, -3])], "low": [10], "high": [20]})
    zones = pd.DataFrame({"zone": [0, 0, 0], "block": [0, 1, 2],
                          "lows": [np.array(v) for v in ([0, 0], [1, -4], [9, -9])],
                          "highs": [np.array(v) for v in ([4, 2], [2, -1], [9, -8])]})
    assert hard.blocks_in_reach(requests, zones).block.tolist() == [1]


def test_blocks_are_listed_once_for_all_requests_of_a_slice():
    """However many requests reach a block, the list of pairs doesn't grow with them."""
    import pandas as pd

    requests = pd.DataFrame({"vector": [np.array([1, i]) for i in range(300)], "low": hard.LOWEST, "high": hard.HIGHEST})
    zones = pd.DataFrame({"zone": 0, "block": [0, 1], "lows": [np.array([0, 0])] * 2, "highs": [np.array([4, 2])] * 2})
    assert hard.blocks_in_reach(requests, zones).block.tolist() == [0, 1]


def brute_force_codes(rows):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if usable(v))
    values = np.array([v for _, v in kept])
    books, codes, errors = [], [], np.zeros(len(kept), dtype=int)
    for part in np.split(values, 4, axis=1):
        book = part[:8].copy()
        for step in range(3):
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for entry in set(nearest) if step < 2 else ():
                book[entry] = [math.floor(sum(c) / len(c)) for c in part[nearest == entry].T.tolist()]
        books.append(book)
        codes.append(nearest)
        errors += distances.min(axis=1)
    return books, {i: (bytes(code), error) for (i, _), code, error in zip(kept, np.transpose(codes).tolist(), errors.tolist())}


def test_vector_codes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(codes, "RUN_LEAVES", 16)
    rows = invented_vectors(random.Random(4), 300)
    vectors = codes.integer_vectors(vector_table(spark, rows).repartition(5))
    books = codes.fit_codebooks(vectors, parts=4, entries=8)
    expected_books, expected = brute_force_codes(rows)
    assert (books == np.stack(expected_books)).all()
    found = codes.with_label_errors(codes.encode_vectors(vectors, books)).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected
    for row in found:
        assert row.label_error == sum(r.error for r in found if r.label == row.label)


def test_decoded_vectors_are_close(spark):
    rows = [(i, [i / 50, -i / 50, 0.5, 0.25], 0) for i in range(40)]
    vectors = codes.integer_vectors(vector_table(spark, rows))
    books = codes.fit_codebooks(vectors, parts=2, entries=64)
    coded = codes.encode_vectors(vectors, books)
    for row in coded.select("vec_id", codes.decoded_vector(F.col("code"), books).alias("v")).collect():
        assert np.abs(np.array(row.v) - rows[row.vec_id][1]).max() <= 1 / 256


def test_no_vectors_have_no_codes(spark):
    vectors = codes.integer_vectors(vector_table(spark, [(1, None, 2)]))
    books = codes.fit_codebooks(vectors)
    assert books.size == 0 and codes.with_label_errors(codes.encode_vectors(vectors, books)).count() == 0


def brute_force_links(rows):
    good = [(i, np.array(v) / math.hypot(*v)) for i, v, _ in rows if usable(v) and any(v)]
    linked = np.array([v for _, v in good]) @ np.array([v for _, v in good]).T >= 0.95
    root = np.array([i for i, _ in good])
    for _ in good:
        root = np.where(linked, root[None], root[:, None]).min(axis=1)
    found = {i: (n - 1, r, r == i) for (i, _), n, r in zip(good, linked.sum(axis=1).tolist(), root.tolist())}
    return {i: found.get(i, (0, i, True)) for i, _, _ in rows}


@pytest.mark.parametrize("chunk", [near.CHUNK, 5])
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(near, "CHUNK", chunk)
    rng = random.Random(6)
    rows = invented_vectors(rng, 300, size=24) + [(900, [0.0] * 24, 1)]
    centre = rows[0][1]
    for k in range(120):
        spread = 0.02 + 0.05 * (k % 5) / 4
        rows.append((1000 + k, [float(np.float32(x + rng.gauss(0, spread))) for x in centre], 1))
    found = near.near_duplicate_vectors(vector_table(spark, rows)).collect()
    expected = brute_force_links(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert max(n for n, _, _ in expected.values()) > 50


def test_vectors_that_cannot_be_compared_are_linked_with_nothing(spark):
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (2, [0.0, 0.0], 1)]
    found = near.near_duplicate_vectors(vector_table(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 1, True), (2, 0, 2, True), (2, 0, 2, True)]
