"""Near duplicates, repeated passages, boilerplate and benchmark leaks on small invented documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitscope.llm import near_duplicates as near
from splitscope.llm.benchmark_leaks import drop_leaks, find_leaks
from splitscope.llm.components import connected_components
from splitscope.llm.repeated_passages import chain_matches, matched_open_seeds, repeated_passages, shared_seeds
from splitscope.llm.site_boilerplate import drop_boilerplate

SCHEMA = "doc_id long, text string, source string, n_shingles string, node string, sketch string"


def prose(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash", "clash", "clash") for i, t in texts], SCHEMA)


def brute_force(texts: list[tuple]) -> dict:
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_pages_of_one_template_are_not_all_compared(spark):
    """Of 1,500 pages that are 60% alike, only the two copies with small changes are candidates."""
    rng = random.Random(15)
    template = prose(rng, 150)
    texts = [" ".join(template + prose(rng, 50)) for _ in range(1500)]
    texts += [" ".join(edited(rng, texts[7].split(), 3)), " ".join(edited(rng, texts[8].split(), 2))]
    docs = table(spark, enumerate(texts))
    sets = docs.select(F.col("doc_id").alias("node"), near.full_set(F.col("text")).alias("shingles")).withColumn("n_shingles", F.size("shingles"))
    roots = spark.createDataFrame([], "node long, root long")
    finer = near.lists_apart(near.value_lists(sets, "shingles", 0.8), roots)
    assert finer.where(F.col("members") > near.SHORT_LIST).count() == 0
    assert {(7, 1500), (8, 1501)} <= {tuple(r) for r in near.pairs_apart(finer).collect()}
    assert near.pairs_apart(finer).count() < 300
    found = near.near_duplicates(docs).where("NOT kept").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1500, 7), (1501, 8)}


def test_dropping_near_duplicates_keeps_one_row_of_each_group(spark):
    rng = random.Random(16)
    words = prose(rng, 100)
    texts = [" ".join(words), " ".join(edited(rng, words, 2)), " ".join(prose(rng, 100)), None]
    rows = [*enumerate(texts), (0, texts[0]), (2, texts[2])]
    kept = near.drop_near_duplicates(table(spark, rows)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3]


@pytest.mark.parametrize("short_list, chunk", [(near.SHORT_LIST, near.CHUNK_SHINGLES), (3, 400)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, short_list, chunk):
    monkeypatch.setattr(near, "SHORT_LIST", short_list)
    monkeypatch.setattr(near, "CHUNK_SHINGLES", chunk)
    rng = random.Random(5)
    base = prose(rng, 90)
    texts = [" ".join(edited(rng, base, k % 7)) for k in range(40)] + [" ".join(prose(rng, 60)) for _ in range(10)]
    texts += [texts[0], texts[3].upper(), None, "", " \n", "one", "one", "two words", "Two  words"]
    texts = list(enumerate(texts, start=7))
    found = near.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(texts)


def test_near_duplicates_without_ids_or_rows(spark):
    docs = table(spark, [(None, "the same text here"), (None, "the same text here"), (4, "the same text here")])
    assert sorted(map(str, near.near_duplicates(docs).select("component_id", "kept").collect())) == [
        "Row(component_id=4, kept=True)"] + ["Row(component_id=None, kept=True)"] * 2
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 45)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {45: 40, 50: 40}


def test_repeated_passages(spark):
    rng = random.Random(6)
    passage = prose(rng, 80)
    fuzzy = edited(rng, passage, 4)
    del fuzzy[40]
    holders = {1: passage, 2: fuzzy, 3: passage}
    texts = [(i, " ".join(prose(rng, 100) + words + prose(rng, 70))) for i, words in holders.items()]
    texts += [(4, " ".join(prose(rng, 300))), (5, " ".join(passage[:30])), (6, None), (7, ""), (None, texts[0][1])]
    copy = " ".join(prose(rng, 60))
    texts += [(8, copy), (9, copy)]
    found = repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 8, 9}
    for r in found:
        if r.doc_id < 8:
            assert abs(r.start - 100) <= 3 and abs(r.end - 180) <= 4
    assert {(r.doc_id, r.other_id, r.start, r.end) for r in found if r.doc_id > 7} == {(8, 9, 0, 60), (9, 8, 0, 60)}
    assert repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_two_passages_with_other_text_between(spark):
    rng = random.Random(8)
    one, two = prose(rng, 70), prose(rng, 70)
    texts = [(i, " ".join(one + prose(rng, 120) + two)) for i in (1, 2)]
    found = {(r.doc_id, r.start, r.end) for r in repeated_passages(table(spark, texts)).collect()}
    assert found == {(i, start, start + 70) for i in (1, 2) for start in (0, 190)}


def test_passages_held_in_parts_repeating_themselves_or_changed_throughout(spark):
    rng = random.Random(10)
    passage, line = prose(rng, 80), prose(rng, 7)
    held = {1: passage[:45], 9: passage[:45], 2: passage[-45:], 8: passage[-45:], 4: passage, 5: passage}
    held |= {11: ["again"] * 80, 12: ["again"] * 80, 21: (line * 12)[:80], 22: (line * 12)[:80]}
    for i in range(100, 260, 2):
        step = (10, 8, 6, 5)[i // 2 % 4]
        held[i] = prose(rng, 100)
        held[i + 1] = [f"e{i}x{k}" if k % step == step // 2 else word for k, word in enumerate(held[i])]
    docs = table(spark, [(i, " ".join(prose(rng, 60) + words + prose(rng, 60))) for i, words in held.items()])
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_id, r.start, r.end) for r in found if r.doc_id < 100} == {
        (i, j, 60, 140) for a, b in [(4, 5), (11, 12), (21, 22)] for i, j in [(a, b), (b, a)]}
    changed = {r.doc_id // 2 for r in found if r.doc_id >= 100}
    recall = [sum(i % 4 == k for i in changed) / 20 for k in (2, 3, 0, 1)]
    assert min(recall) >= 0.8, recall


def test_whole_holders_are_found_among_many_partial_ones(spark):
    """Passages of 80 words, each in two documents whole and in 100 others in part, too little to count."""
    rng = random.Random(16)
    texts, whole = [], set()
    for group in range(12):
        passage, ids = prose(rng, 80), rng.sample(range(1000 * group, 1000 * group + 1000), 102)
        runs = {tuple(passage[k : k + 50]) for k in range(31)}
        for k, i in enumerate(ids):
            start, n = (0, 80) if k < 2 else (rng.randrange(31), rng.randrange(36, 50))
            words = prose(rng, 40) + passage[start : start + n] + prose(rng, 40)
            texts.append((i, " ".join(words)))
            if any(tuple(words[k : k + 50]) in runs for k in range(len(words) - 49)):  # 49 words and an equal one by chance count too
                whole.add(i)
    found = {r.doc_id for r in repeated_passages(table(spark, texts)).collect()}
    assert found <= whole and len(found) >= 0.9 * len(whole)


def test_changed_passages_are_found_among_many_partial_holders(spark):
    """Passages of 80 words with every ninth changed in one of two holders, beside 60 that hold too little to count."""
    rng = random.Random(18)
    texts, whole = [], set()
    for group in range(20):
        passage, ids = prose(rng, 80), rng.sample(range(1000 * group, 1000 * group + 1000), 62)
        whole |= set(ids[:2])
        changed = [f"e{group}x{k}" if k % 9 == 4 else word for k, word in enumerate(passage)]
        parts = [passage[start : start + rng.randrange(30, 46)] for start in (rng.randrange(36) for _ in ids[2:])]
        texts += [(i, " ".join(prose(rng, 40) + words + prose(rng, 40))) for i, words in zip(ids, [passage, changed, *parts])]
    found = {r.doc_id for r in repeated_passages(table(spark, texts)).collect()}
    assert found <= whole and len(found) >= 0.9 * len(whole), len(found) / len(whole)


def test_holders_of_a_short_phrase_are_not_all_compared(spark):
    """Of 300 documents with a phrase of 40 words, only the two that have 80 words in common, some of them changed, are matched."""
    rng = random.Random(19)
    phrase = prose(rng, 40)
    passage = prose(rng, 20) + phrase + prose(rng, 20)
    changed = [f"e{k}" if k % 9 == 4 and not 20 <= k < 60 else word for k, word in enumerate(passage)]
    around = [[f"d{i}x{k}" for k in range(120)] for i in range(300)]
    texts = [own[:60] + words + own[60:] for own, words in zip(around, [phrase] * 298 + [passage, changed])]
    docs = table(spark, enumerate(map(" ".join, texts)))
    untold = spark.createDataFrame([], "doc_id long, start int, end int")
    pairs = {(r.node, r.other) for r in matched_open_seeds(shared_seeds(docs), untold, docs).collect()}
    assert pairs == {(299, 298)}


def test_repeated_passages_against_a_search_for_every_run_of_words(spark):
    """Documents that share 60 words in a row with any other are found, and hardly any that share fewer than 40."""
    rng = random.Random(17)
    passages = [prose(rng, 150) for _ in range(15)]
    texts = []
    for i in range(200):
        words = prose(rng, rng.randrange(120))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(100)
            words += rng.choice(passages)[start : start + rng.randrange(10, 120)] + prose(rng, rng.randrange(1, 50))
        texts.append((i, " ".join(words)))
    texts.append(texts[3])

    def sharing(n: int) -> set[int]:
        holders = {}
        for i, text in texts:
            words = text.split()
            for k in range(len(words) - n + 1):
                holders.setdefault(tuple(words[k : k + n]), set()).add(i)
        return {i for ids in holders.values() if len(ids) > 1 for i in ids}

    found = {r.doc_id for r in repeated_passages(table(spark, texts)).collect()}
    assert found <= sharing(40) and len(sharing(60) - found) <= 0.03 * len(sharing(60))


def test_chains_follow_order_in_both_documents():
    ours, theirs = np.array([0, 8, 16, 24, 300, 308]), np.array([50, 58, 10, 75, 0, 8])
    assert [c.tolist() for c in chain_matches(ours, theirs)] == [[0, 1, 3], [4, 5], [2]]


def test_leaks(spark):
    rng = random.Random(7)
    item, other = prose(rng, 30), prose(rng, 12)
    items = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(item).upper()), (3, " ".join(other)), (4, "too few words"), (5, None)],
        "item_id long, text string")
    filler = lambda n: prose(rng, n)
    texts = [(10, " ".join(filler(3000) + item + filler(2000))), (11, " ".join(filler(50) + edited(rng, item, 1) + other)),
             (12, " ".join(filler(50) + item[:18])), (13, "too few words"), (14, None), (15, "")]
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id): (r.n_found, r.n_shingles) for r in find_leaks(docs, items).collect()}
    assert found.keys() == {(10, 1), (10, 2), (11, 1), (11, 2), (11, 3), (13, 4)} and found[10, 1] == (26, 26) and found[11, 3] == (8, 8)
    assert {r.doc_id for r in drop_leaks(docs, items).collect()} == {12, 13, 14, 15}
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"Menu\nstory {i}\n\nMenu ", "a") for i in range(20)]
    rows += [(100 + i, "Menu\nstory" if i == 0 else f"other {i}", "b") for i in range(20)]
    rows += [(200 + i, "a copied story\nof two lines", "c") for i in range(20)]
    rows += [(300, None, "a"), (301, "", None), (302, "Menu", None)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, site string")
    found = drop_boilerplate(docs)
    assert found.columns == docs.columns and found.count() == len(rows)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == {i: f"story {i}\n" if i < 20 else t for i, t, _ in rows}
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_of_every_frequency_in_a_small_site(spark):
    rng = random.Random(9)
    every = {"Menu": 2, "All rights reserved.": 10, "Terms of use": 25, "Read more": 40, "Seen on three pages": 100}
    texts = [[" ".join(prose(rng, 8)) for _ in range(6)] for _ in range(300)]
    pages = [[line for line, n in every.items() if i % n == 0] + text for i, text in enumerate(texts)]
    article = [" ".join(prose(rng, 8)) for _ in range(6)]
    copies = [article[:k] + [f"changed {i}"] + article[k + 1 :] for i in range(12) for k in [i % 6]]
    docs = table(spark, [(i, "\n".join(lines)) for i, lines in enumerate(pages + copies)])
    found = {r.doc_id: r.text.split("\n") for r in drop_boilerplate(docs).collect()}
    rare = ["Seen on three pages"]
    assert found == dict(enumerate([(rare if i % 100 == 0 else []) + text for i, text in enumerate(texts)] + copies))


def brute_force_leaks(texts, items):
    """Every pair of a document and an item of which it has 80% of the shingles."""
    def shingles(text, width):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    found = set()
    for item_id, item in items:
        width = min(5, len(re.findall(r"\w+", item or "")))
        wanted = shingles(item, width) if width else set()
        found |= {(doc_id, item_id) for doc_id, text in texts if wanted and 100 * len(wanted & shingles(text, width)) >= 80 * len(wanted)}
    return found


def test_leaks_match_brute_force(spark):
    """Items of any length, with equal ones under several ids, inside documents that hold all, most or part of them."""
    rng = random.Random(17)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 3, 4, 5, 9, 30, 80])))) for i in range(40)]
    items += [(100, items[3][1]), (101, items[4][1].upper() + "!"), (102, None), (103, "?!"), items[5]]
    texts = [(0, None), (1, "")]
    for k in range(120):
        part = rng.choice(items)[1] or ""
        part = " ".join(edited(rng, part.split(), rng.randrange(3))) if part.split() else part
        texts.append((2 + k, " ".join([*rng.choices(words, k=50), part, *rng.choices(words, k=rng.choice([3, 3000]))])))
    found = [(r.doc_id, r.item_id) for r in find_leaks(table(spark, texts + texts[:9]), spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force_leaks(texts, items)
