"""Passages that stand in several documents, word for word or with changes.

Documents are seeded with the hashes of four-word runs; one run in four is a seed,
chosen by its hash alone, so equal runs are seeds everywhere, whatever stands beside
them.  Most seeds have one holder and are dropped before anything else is done.
Each document is matched with the first document that shares a seed and with the one
before it, not with all of them, which keeps the matches in proportion
to the text however many documents hold a passage.  Those two may hold only a
short part of a passage, so pairs of seeds some distance apart are seeds as well:
all their holders have the words at both ends.  Where a document's shared seeds still
lie in no reported passage, it is matched with every other holder of two of them.
Where many documents hold such two, as with one word written forty times over, only
those are matched that have a window there, of ``MIN_WORDS`` words or a few more, with the same ends.
Matches of two documents are
chained in order, with a cost for gaps, and each chain is aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.near_duplicates import mixed
from splitscope.llm.shared import ascii_words, portions, rows_by_id, stored

RUN = 4
ONE_IN = 4
"""Share of runs that are seeds; a 60-word passage with every fifth word changed still has two in 84% of cases."""
MIN_WORDS = 50
MIN_PERCENT = 80
SPANS = (38, 60)
"""Least distances of the two ends of a wide seed: just inside a passage of ``MIN_WORDS``, and beyond all that is shorter."""
SPAN_SLACK = 8
"""Words that the second end may lie beyond the least distance."""
OPEN_SPANS = (30, 60)
"""Distances (the second is excluded) of two seeds that both stand in a document and in one more for the two to be compared.

By calculation, 96% of word-for-word passages of 50 words have seeds that far apart, and 99.6% of those of 60 words;
common phrases and lines, which would pair all their holders, are shorter.  As no gap in a chain is over
``WIDEST_GAP``, a chain that long has two seeds at one of these distances.
"""
SHORT_LIST = 16
"""Holders of two seeds that are all compared; of more, those with windows that have the same ends."""
EDGE = 3
"""Equal words at either end of every passage: an alignment goes on past a differing word only for three equal ones."""
WINDOW_SLACK = 10
"""Lengths of windows, from ``MIN_WORDS`` on; in a longer passage, one of them ends at equal words wherever it begins."""
MARGIN = 60
"""Words beyond a chain's ends that an alignment may take in."""
WIDEST_GAP = 30
LEAST_CHAIN = 4
"""Words between a chain's first and last match; the alignment finds how far the passage reaches."""
SEED_GAIN = 8.0
GAP_COST = 0.2
"""Per word between two seeds of a chain; seeds stand two or three words apart."""


def numbered(places: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes that differ where one returns within ``MIN_WORDS`` words, so that text repeating itself is matched in order."""
    order = np.argsort(codes, kind="stable")
    again = np.r_[False, (np.diff(places[order]) <= MIN_WORDS) & (codes[order][1:] == codes[order][:-1])]
    index = np.arange(len(codes))
    count = np.empty(len(codes), dtype=np.uint64)
    count[order] = index - np.maximum.accumulate(np.where(again, 0, index))
    return np.where(count > 0, mixed(codes + count), codes)


def run_codes(text: str, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, in order."""
    hashes = pd.util.hash_array(np.array(text.encode().lower().split(), dtype=object), categorize=False)
    codes = np.zeros(max(len(hashes) - length + 1, 0), dtype=np.uint64)
    for k in range(length):
        codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(codes)])
    return codes


def seeds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in words) and hashes of a text's seeds; a text of fewer than ``RUN`` words has none."""
    codes = run_codes(text, RUN)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    codes = numbered(np.arange(len(codes)), codes)
    places = np.flatnonzero(codes % np.uint64(ONE_IN) == 0)
    return places.astype(np.int32), codes[places].view(np.int64)


def seed_columns(text: Column) -> Column:
    """``places`` and ``hashes`` of a text's seeds, side by side."""

    @F.pandas_udf("places array<int>, hashes array<long>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([seeds(text) for run in portions(batch) for text in run], columns=["places", "hashes"])

    return find(text)


def returning(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by ``hash``, those whose neighbour has the same one, and the first and the last row.

    Equal hashes may go on in the partitions beside this one, hence those two.
    """
    last, equal_before = None, True
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch])
        if len(rows) > 1:
            hashes = rows["hash"].to_numpy()
            equal = hashes[1:] == hashes[:-1]
            yield rows[:-1][np.r_[equal_before, equal[:-1]] | equal]
            equal_before = equal[-1]
        last = rows[-1:]
    if last is not None:
        yield last


def wide_seeds(places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, spans and hashes of a document's pairs of seeds, each with the next one a least distance on."""
    found = []
    for span in SPANS:
        ends = np.searchsorted(places, places + span)
        starts = np.flatnonzero(ends < len(places))
        far = places[ends[starts]] - places[starts]
        starts, far = starts[far <= span + SPAN_SLACK], far[far <= span + SPAN_SLACK]
        wide = mixed(mixed(codes[starts].view(np.uint64) + far.astype(np.uint64)) + codes[ends[starts]].view(np.uint64))
        found.append((places[starts], far, wide.view(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


def with_wide_seeds(seeds_of: Column) -> Column:
    """A document's seeds, as structs of ``place`` and ``hash``, with its pairs of seeds after them."""

    @F.pandas_udf("places array<int>, spans array<int>, hashes array<long>")
    def add(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for places, codes in zip(*batch):
                wide = wide_seeds(places, codes)
                rows.append((np.r_[places, wide[0]], np.r_[np.zeros_like(places), wide[1]], np.r_[codes, wide[2]]))
            yield pd.DataFrame(rows, columns=["places", "spans", "hashes"])

    return add(seeds_of["place"], seeds_of["hash"])


class PrefixMaximum:
    """A Fenwick tree: the best (score, index) among keys up to a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def update(self, key: int, entry: tuple[float, int]) -> None:
        while key < len(self.best):
            if entry > self.best[key]:
                self.best[key] = entry
            key += key & -key

    def query(self, key: int) -> tuple[float, int]:
        found = (0.0, -1)
        while key > 0:
            found = max(found, self.best[key])
            key -= key & -key
        return found


def chain_matches(ours: np.ndarray, theirs: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that rise in both documents, the best first; each match is in one chain at most.

    The cost of a gap is half of ``GAP_COST`` per word on either side, so that the
    best predecessor is a maximum over all matches before, which the tree keeps.
    Matches that all rise, with gaps that cost less than a match gains, are one chain.
    """
    steps = np.diff(ours), np.diff(theirs)
    if np.all((steps[0] > 0) & (steps[1] > 0) & ((steps[0] + steps[1]) * (GAP_COST / 2) < SEED_GAIN)):
        return [np.arange(len(ours))]
    order = np.lexsort((-theirs, ours))
    ours, theirs = ours[order], theirs[order]
    ranks = (np.searchsorted(np.sort(theirs), theirs) + 1).tolist()
    reach = ((ours + theirs) * (GAP_COST / 2)).tolist()
    tree, scores, before = PrefixMaximum(max(ranks)), [], []
    for i, rank in enumerate(ranks):
        best, j = tree.query(rank - 1)
        gain = best - reach[i]
        scores.append(SEED_GAIN + max(gain, 0.0))
        before.append(j if gain > 0 else -1)
        tree.update(rank, (scores[i] + reach[i], i))
    chains, used = [], [False] * len(ranks)
    for i in sorted(range(len(ranks)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(order[chain[::-1]])
    return chains


def without_wide_gaps(x: np.ndarray, y: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cut a chain where it skips over ``WIDEST_GAP`` words: on either side may be a passage of its own."""
    cuts = np.flatnonzero(np.maximum(np.diff(x), np.diff(y)) > WIDEST_GAP) + 1
    return list(zip(np.split(x, cuts), np.split(y, cuts)))


def passage_chains(ours: np.ndarray, theirs: np.ndarray, spans: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Chains of two documents' matches that are long enough to be part of a passage."""
    wide = spans > 0
    steps = spans[wide] // 2, spans[wide]
    ours, theirs = (np.concatenate([side, *(side[wide] + step for step in steps)]).astype(np.int64) for side in (ours, theirs))
    ours, theirs = np.divmod(np.unique(ours << 32 | theirs), 1 << 32)
    chains = (chain for chain in chain_matches(ours, theirs) if len(chain) > 1)
    parts = (part for chain in chains for part in without_wide_gaps(ours[chain], theirs[chain]))
    return [(x, y) for x, y in parts if x[-1] - x[0] >= LEAST_CHAIN]


def find_chains(matches: Column) -> Column:
    """Each pair's chains, reduced to the ends of their runs of equal offset."""

    @F.pandas_udf("array<struct<ours array<int>, theirs array<int>>>")
    def find(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = []
            for match in zip(*batch):
                rows.append([])
                for x, y in passage_chains(*match):
                    turns = np.diff(x - y) != 0
                    ends = np.r_[True, turns] | np.r_[turns, True]
                    rows[-1].append({"ours": x[ends].tolist(), "theirs": y[ends].tolist()})
            yield pd.Series(rows, dtype=object)

    return find(matches["ours"], matches["theirs"], matches["span"])  # plain integer arrays take far less memory in Python than structs


def _extension(equal: np.ndarray) -> tuple[int, int]:
    """How far an alignment reaches on, and the equal words there: a differing word costs two equal ones."""
    if not len(equal):
        return 0, 0
    scores = np.cumsum(np.where(equal, 1, -2))
    end = int(scores.argmax()) + 1
    return (end, int(equal[:end].sum())) if scores[end - 1] > 0 else (0, 0)


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[int, int, int, int, int]:
    """Align words ``a`` and ``b`` along the chain of positions ``x`` and ``y``.

    Returns begin and end in ``a``, begin and end in ``b``, and the number of equal
    words.  Between two matches the path changes from one offset to the other once,
    where that keeps most words equal.
    """
    equal = 0
    for x0, y0, x1, y1 in zip(x, y, x[1:], y[1:]):
        n = min(x1 - x0, y1 - y0)
        first, second = a[x0 : x0 + n] == b[y0 : y0 + n], a[x1 - n : x1] == b[y1 - n : y1]
        before = np.r_[0, np.cumsum(first)]
        after = np.r_[0, np.cumsum(second[::-1])][::-1]
        equal += int((before + after).max())
    n = min(len(a) - x[-1], len(b) - y[-1])
    right, more = _extension(a[x[-1] : x[-1] + n] == b[y[-1] : y[-1] + n])
    n = min(x[0], y[0])
    left, less = _extension((a[x[0] - n : x[0]] == b[y[0] - n : y[0]])[::-1])
    return x[0] - left, x[-1] + right, y[0] - left, y[-1] + right, equal + more + less


ALIGNED = "start int, end int, other_start int, other_end int, equal_words int"


def align_columns(*columns: Column) -> Column:
    @F.pandas_udf(ALIGNED)
    def aligned(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, a_from, b, b_from, x, y in zip(*batch):
                s, e, t, f, equal = align(a, b, x - a_from, y - b_from)
                rows.append((s + a_from, e + a_from, t + b_from, f + b_from, equal))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")])

    return aligned(*columns)


def first_and_previous(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match rows sorted by ``hash`` and ``node`` with the first row of the same hash and with the one before."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = 0 if held is None else len(held)
        nodes, places, hashes = (rows[name].to_numpy() for name in ("node", "place", "hash"))
        index = np.arange(len(rows))
        first = np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]], index, 0))
        previous = np.maximum(index - 1, first)
        for partner, wanted in ((first, index >= new), (previous, (index >= new) & (nodes[previous] != nodes[first]))):
            mine = np.flatnonzero(wanted & (nodes[partner] != nodes))
            theirs = partner[mine]
            yield pd.DataFrame({"node": nodes[mine], "other": nodes[theirs], "ours": places[mine], "theirs": places[theirs], "span": rows["span"].to_numpy()[mine]})
        if len(rows):
            held = rows.iloc[sorted({int(first[-1]), len(rows) - 1})]


def in_order(seeds_of: DataFrame) -> DataFrame:
    """Seeds sorted by hash and document; this divides even a seed that a third of all documents hold."""
    return seeds_of.repartitionByRange("hash", "node").sortWithinPartitions("hash", "node", "place")


def shared_seeds(texts: DataFrame) -> DataFrame:
    """Each ``node`` with its ``seeds`` that other documents have too, in order."""
    found = stored(texts.select(F.col("doc_id").alias("node"), seed_columns(F.col("text")).alias("s")).select("node", "s.*"), "seeds")
    found = found.select("node", F.explode(F.arrays_zip("places", "hashes")).alias("s"))
    found = found.select("node", F.col("s.places").alias("place"), F.col("s.hashes").alias("hash"))
    shared = in_order(found).mapInPandas(returning, found.schema)

    return stored(shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("seeds")), "document-seeds")


def matched_seeds(seeds_of: DataFrame) -> DataFrame:
    """``node``, ``other`` and their ``matches``, for the first document that shares a seed with ``node`` and the one before it.

    Pairs that can't form a chain are left out: all matches within a phrase of a few words, or two far apart or crossed.
    """
    found = seeds_of.select("node", with_wide_seeds(F.col("seeds")).alias("s")).select("node", F.explode(F.arrays_zip("s.places", "s.spans", "s.hashes")).alias("s"))
    found = stored(found.select("node", F.col("s.places").alias("place"), F.col("s.spans").alias("span"), F.col("s.hashes").alias("hash")), "shared-seeds")
    node = found.schema["node"].dataType.simpleString()
    pairs = in_order(found).mapInPandas(first_and_previous, f"node {node}, other {node}, ours int, theirs int, span int")
    reach = F.max("ours") - F.min("ours")
    pairs = pairs.groupBy("node", "other").agg(
        F.collect_list(F.struct("ours", "theirs", "span")).alias("matches"), reach.alias("reach"), F.max("span").alias("widest"))
    one, two = F.try_element_at("matches", F.lit(1)), F.try_element_at("matches", F.lit(2))
    ours, theirs = two["ours"] - one["ours"], two["theirs"] - one["theirs"]
    rising = (F.signum(ours) == F.signum(theirs)) & (F.greatest(F.abs(ours), F.abs(theirs)) <= WIDEST_GAP)
    may_chain = (F.col("reach") >= LEAST_CHAIN) & ((F.size("matches") > 2) | rising)
    return pairs.where((F.col("widest") > 0) | may_chain).select("node", "other", "matches")


def open_seeds(places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which seeds lie in no reported passage and have another such seed at one of ``OPEN_SPANS``."""
    edges = np.zeros(max(places[-1], ends.max(initial=0)) + 2, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.maximum(ends - RUN + 1, starts), -1)
    free = np.cumsum(edges)[places] == 0
    left = places[free]
    near, far = OPEN_SPANS
    after = np.searchsorted(left, places + far) > np.searchsorted(left, places + near)
    before = np.searchsorted(left, places - near, "right") > np.searchsorted(left, places - far, "right")
    return free & (after | before)


def mark_open(seeds_of: Column, passages: Column) -> Column:
    """A document's seeds with ``open``, as :func:`open_seeds` finds it."""

    @F.pandas_udf("array<boolean>")
    def mark(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([open_seeds(*row) for row in zip(*batch)], dtype=object)

    none = F.array().cast("array<int>")
    opened = mark(seeds_of["place"], F.coalesce(passages["start"], none), F.coalesce(passages["end"], none))
    return F.arrays_zip(seeds_of["place"].alias("place"), seeds_of["hash"].alias("hash"), opened.alias("open"))


def seed_pairs(seeds_of: Column) -> Column:
    """All pairs of a document's seeds at one of ``OPEN_SPANS``; a pair is open if both seeds are."""

    @F.pandas_udf("places array<int>, spans array<int>, hashes array<long>, opens array<boolean>")
    def pair(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for places, codes, opened in zip(*batch):
                begin, end = (np.searchsorted(places, places + span) for span in OPEN_SPANS)
                one = np.repeat(np.arange(len(places)), end - begin)
                two = np.arange(len(one)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
                hashes = mixed(mixed(codes[one].view(np.uint64)) + codes[two].view(np.uint64)).view(np.int64)
                rows.append((places[one], places[two] - places[one], hashes, opened[one] & opened[two]))
            yield pd.DataFrame(rows, columns=["places", "spans", "hashes", "opens"])

    return pair(seeds_of["place"], seeds_of["hash"], seeds_of["open"])


def windows(text: str, places: np.ndarray, spans: np.ndarray, opened: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows around a document's pairs of seeds: hashes of their ends and of all their words, lengths, and which belong to an open pair.

    Equal windows that overlap are joined, so a text that repeats itself has few.
    """
    codes = run_codes(text, EDGE)
    gaps = np.arange(MIN_WORDS - EDGE, MIN_WORDS - EDGE + WINDOW_SLACK)

    def beginning(places: np.ndarray, spans: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(codes) + RUN, np.int32)
        np.add.at(edges, np.clip(places + spans + RUN - EDGE - gaps[-1], 0, places), 1)
        np.add.at(edges, places + 1, -1)
        return np.cumsum(edges)[: len(codes)] > 0

    begins, wanted = np.flatnonzero(beginning(places, spans)), beginning(places[opened], spans[opened])
    begins, ends = np.repeat(begins, len(gaps)), np.add.outer(begins, gaps).ravel()
    begins, ends = begins[ends < len(codes)], ends[ends < len(codes)]
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), begins, wanted[:0]
    sums = np.r_[np.uint64(0), np.cumsum(codes)]
    hashes, contents = mixed(mixed(codes[begins]) + codes[ends]), sums[ends + 1] - sums[begins]
    order = np.lexsort((begins, contents, hashes))
    hashes, contents, begins, ends = (part[order] for part in (hashes, contents, begins, ends))
    new = (np.diff(begins) > MIN_WORDS) | (hashes[1:] != hashes[:-1]) | (contents[1:] != contents[:-1])
    first = np.flatnonzero(np.r_[True, new])
    lengths = np.maximum.reduceat(ends, first) + EDGE - begins[first]
    return hashes[first].view(np.int64), contents[first].view(np.int64), lengths, np.logical_or.reduceat(wanted[begins], first)


def window_columns(text: Column, pairs: Column) -> Column:
    @F.pandas_udf("hashes array<long>, contents array<long>, lengths array<int>, opens array<boolean>")
    def find(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([windows(*row) for row in zip(*batch)], columns=["hashes", "contents", "lengths", "opens"])

    return find(text, pairs["place"], pairs["span"], pairs["open"])


def window_partners(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and a smaller ``other_node`` that have windows with the same ends around their pairs of seeds, an open one in either.

    Every passage has such windows.  A phrase that is too short for a passage has none, however
    many documents hold it.  Of documents with the same words in a window, the one where they go on longest stands for all.
    """
    ids = stored(pairs.select(F.col("node").alias("doc_id")).distinct(), "list-holders")
    pairs = pairs.groupBy(F.col("node").alias("doc_id")).agg(F.collect_set(F.struct("place", "span", "open")).alias("pairs"))
    found = rows_by_id(texts, ids, "left_semi").join(pairs, "doc_id").select(F.col("doc_id").alias("node"), window_columns(F.col("text"), F.col("pairs")).alias("w"))
    found = found.select("node", F.explode(F.arrays_zip("w.hashes", "w.contents", "w.lengths", "w.opens")).alias("w"))
    found = stored(found.select("node", *(F.col(f"w.{names}").alias(name) for names, name in (("hashes", "hash"), ("contents", "content"), ("lengths", "length"), ("opens", "open")))), "windows")
    wanted = found.where("open").select("node", "hash").distinct()
    holders = found.join(wanted.select("hash").distinct(), "hash", "left_semi").groupBy("hash", "content", "node").agg(F.max("length").alias("length"))
    rank = F.row_number().over(Window.partitionBy("hash", "content").orderBy(F.desc("length"), "node"))
    longest = holders.withColumn("rank", rank).where("rank <= 2").select("hash", F.col("node").alias("other")).distinct()  # the second is for the first itself
    partners = wanted.join(longest, "hash").where("node <> other")
    return partners.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other_node")).distinct()


def matched_open_seeds(seeds_of: DataFrame, passages: DataFrame, texts: DataFrame) -> DataFrame:
    """``node``, ``other`` and their ``matches``, for documents that share two seeds of which one's passages don't tell yet.

    Up to ``SHORT_LIST`` holders of two seeds are all matched, more as :func:`window_partners` finds them.
    Holders of a passage that is reported for both are left out, so copies aren't compared with each other.
    """
    told = passages.groupBy(F.col("doc_id").alias("node")).agg(F.collect_set(F.struct("start", "end")).alias("told"))
    marked = seeds_of.join(told, "node", "left").select("node", F.explode(mark_open(F.col("seeds"), F.col("told"))).alias("s"))
    marked = stored(marked.select("node", "s.*"), "marked-seeds")
    wanted = marked.where("open").select("hash").distinct()
    held = marked.join(wanted, "hash", "left_semi").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "hash", "open"))).alias("seeds"))
    pairs = held.select("node", seed_pairs(F.col("seeds")).alias("s")).select("node", F.explode(F.arrays_zip("s.places", "s.spans", "s.hashes", "s.opens")).alias("s"))
    pairs = stored(pairs.select("node", F.col("s.places").alias("place"), F.col("s.spans").alias("span"), F.col("s.hashes").alias("hash"), F.col("s.opens").alias("open")), "seed-pairs")
    lists = pairs.groupBy("hash").agg(F.count("*").alias("holders"), F.min("node").alias("first"), F.max("node").alias("last"), F.max("open").alias("wanted"))
    listed = stored(pairs.join(lists.where("wanted AND first < last").select("hash", "holders"), "hash"), "listed-pairs")
    short, long = listed.where(F.col("holders") <= SHORT_LIST), listed.where(F.col("holders") > SHORT_LIST)
    names = ["node", "place", "span", "open"]

    def others(pairs: DataFrame) -> DataFrame:
        return pairs.select("hash", *(F.col(name).alias(f"other_{name}") for name in names))

    columns = [*names, *(f"other_{name}" for name in names)]
    both = short.join(others(short), "hash").where("node > other_node AND (open OR other_open)").select(columns)
    apart = long.join(window_partners(long, texts), "node").join(others(long), ["other_node", "hash"]).where("open OR other_open").select(columns)
    both = both.unionByName(apart)
    ends = F.array(*(F.struct(ours.alias("ours"), theirs.alias("theirs"), F.lit(0).alias("span")) for ours, theirs in (
        (F.col("place"), F.col("other_place")), (F.col("place") + F.col("span"), F.col("other_place") + F.col("other_span")))))
    return both.groupBy("node", F.col("other_node").alias("other")).agg(F.flatten(F.collect_list(ends)).alias("matches"))


def aligned_passages(pairs: DataFrame, texts: DataFrame, min_words: int, min_percent: int) -> DataFrame:
    """The passages of each pair of documents with ``matches``, a row for either side."""
    chains = pairs.select("node", "other", F.explode_outer(find_chains(F.col("matches"))).alias("chain"))
    chains = stored(chains.where("chain IS NOT NULL").select("node", "other", "chain.*"), "chains")
    involved = stored(chains.select(F.explode(F.array("node", "other")).alias("doc_id")).distinct(), "passage-holders")
    words = F.transform(ascii_words(F.lower("text")), lambda word: F.hash(word))
    holders = rows_by_id(texts, involved, "left_semi")
    words = stored(holders.select(F.col("doc_id").alias("node"), words.alias("words")), "passage-words")

    for node, places, begin, part in (("node", "ours", "a_from", "a"), ("other", "theirs", "b_from", "b")):
        start = F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0))
        length = F.element_at(places, -1) + RUN + MARGIN - start
        chains = chains.join(words.withColumnRenamed("node", node), node).select(
            *chains.columns, start.alias(begin), F.slice("words", start + 1, length).alias(part))
    aligned = chains.select("node", "other", align_columns(*map(F.col, ("a", "a_from", "b", "b_from", "ours", "theirs"))).alias("p"))
    longer = F.greatest(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start"))
    names = ["doc_id", "start", "end", "other_id", "other_start", "other_end"]
    ours, theirs = ["node", "p.start", "p.end"], ["other", "p.other_start", "p.other_end"]
    sides = [F.struct(*(F.col(c).alias(name) for c, name in zip(side, names)), "p.equal_words") for side in (ours + theirs, theirs + ours)]
    passages = aligned.select(F.explode(F.array(*sides)).alias("side")).select("side.*").where(
        (F.col("end") - F.col("start") >= min_words) & (100 * F.col("equal_words") >= min_percent * longer))
    return passages.select("doc_id", "other_id", "start", "end", "other_start", "other_end", "equal_words")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Passages of ``min_words`` words or more that another document has too.

    ``doc_id`` has words ``start`` to ``end`` (exclusive) in common with words
    ``other_start`` to ``other_end`` of ``other_id``; ``equal_words`` of them are the
    same after lower-casing, ``min_percent`` of the longer side at least.  Each
    passage is reported for every document that holds it, against the first holder of its
    seeds, single or in pairs, and the one before, and for those two as well.  Where that
    leaves shared seeds outside all passages, every other holder is compared; where many hold
    the same words, the one where they go on longest stands for all.  A whole copy is
    reported against the first copy, and only that one's text is searched.  Rows without a text or an id have no passages.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    marked = docs.select(F.col("doc_id").alias("node"), F.md5("text").alias("digest"), F.size(ascii_words(F.col("text"))).alias("words"))
    first = marked.groupBy("digest").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    copies = stored(marked.join(first, "digest").drop("digest").distinct(), "copies")
    later = stored(copies.where("node <> first").select(F.col("node").alias("doc_id")), "later-copies")
    texts = rows_by_id(docs, later, "left_anti")

    seeds_of = shared_seeds(texts)
    passages = stored(aligned_passages(matched_seeds(seeds_of), texts, min_words, min_percent), "passages")
    rest = aligned_passages(matched_open_seeds(seeds_of, passages, texts), texts, min_words, min_percent)
    passages = passages.unionByName(rest.subtract(passages))

    whole = copies.where(F.col("words") >= min_words).select(
        F.col("node").alias("doc_id"), F.when(F.col("node") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("other_id"),
        F.lit(0).alias("start"), F.col("words").alias("end"), F.lit(0).alias("other_start"), F.col("words").alias("other_end"),
        F.col("words").alias("equal_words"))
    return passages.unionByName(whole)
