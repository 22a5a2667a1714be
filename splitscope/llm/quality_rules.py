"""Quality rules as a short-circuit cascade.

A document is rejected if any rule rejects it, so the order of the rules never
changes the verdict, only its cost.  Each rule's cost and rejection rate are
measured on a small sample, and the rules run in falling order of rejections
per second: most bad documents go before an expensive rule is reached.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import ascii_words, bind

SAMPLE_ROWS = 300
REPEATS = 3
TIMINGS = 2
SYMBOLS = "[#*$%&|<>]"


def n_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.size(ascii_words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.length(F.array_join(ascii_words(text), "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters that mark-up and junk are full of and prose is not."""
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def _lines(text: Column) -> Column:
    """Lines with a word in them."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \\t-\\r]"))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def n_repeat_words(text: Column) -> Column:
    """Words that lie in a three-word window which the text has twice or more.

    Windows, as 64-bit hashes, are sorted with their positions, so that repeated
    ones become neighbours; the words that they cover follow from the gaps
    between their positions.
    """

    def windows(words: Column) -> Column:
        hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: x.h.eqNullSafe(F.get(p, k - 1).h) | x.h.eqNullSafe(F.get(p, k + 1).h)),
            lambda x: x.i)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda x, k: F.least(F.coalesce(F.get(places, k + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, F.lit(0).cast("long")).otherwise(bind(repeated(hashes), covered))

    return bind(bind(ascii_words(text), windows), count)


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns a text column into a condition that is true for bad texts."""

    name: str
    rejects: Callable[[Column], Column]


def _share_above(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part > percent * whole


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_RULES = (
    Rule("few words", lambda text: n_words(text) < MIN_WORDS),
    Rule("repeated windows", lambda text: _share_above(n_repeat_words(text), n_words(text), MAX_REPEAT_PERCENT)),
)
FURTHER_RULES = (
    Rule("symbols", lambda text: _share_above(n_symbols(text), n_words(text), 30)),
    Rule("repeated lines", lambda text: bind(
        _lines(text), lambda lines: _share_above(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines), 50))),
    Rule("long words", lambda text: word_chars(text) > 15 * n_words(text)),
    Rule("no letters", lambda text: _share_above(
        F.regexp_count(text, F.lit("(?<![^ \\t-\\r])[^ \\t-\\r\\p{L}]+(?![^ \\t-\\r])")), n_words(text), 40)),
    Rule("capitals", lambda text: _share_above(F.regexp_count(text, F.lit("\\p{Lu}")), F.length(text), 40)),
)
RULES = BASE_RULES + FURTHER_RULES


def order_rules(docs: DataFrame, rules: Iterable[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules in falling order of rejections per second on the first ``sample_rows`` rows that Spark reads.

    A rule answers ``REPEATS`` times for each row, and its time is the shortest of ``TIMINGS`` runs
    after one that compiles it, less that of a rule that does nothing.  What it takes to start a
    job and to read the rows therefore doesn't count.  Rules of about equal worth, within a
    factor of four, keep the order given.  Only the rules' answers reach the driver.
    """

    def measure(rejects: Callable[[Column], Column]) -> tuple[int, float]:
        # each repetition takes part in the answer, so that Spark can't compute one for all
        again = F.transform(F.sequence(F.lit(1), F.lit(REPEATS)), lambda i: rejects(F.when(i > 0, F.col("text"))))
        answers, times = docs.select(F.coalesce(F.element_at(again, -1), F.lit(False)).alias("rejected")).limit(sample_rows), []
        for _ in range(TIMINGS + 1):
            began = time.perf_counter()
            rejected = sum(row.rejected for row in answers.collect())
            times.append(time.perf_counter() - began)
        return rejected, min(times[1:])

    idle = measure(lambda text: text.isNull())[1]
    worth = {}
    for rule in rules:
        rejected, seconds = measure(rule.rejects)
        worth[rule] = round(math.log((rejected + 0.5) / max(seconds - idle, idle / 10), 4))
    return sorted(worth, key=lambda rule: -worth[rule])


def rejecting_rule(text: Column, rules: Iterable[Rule]) -> Column:
    """Name of the first rule that rejects a text, or NULL; later rules aren't evaluated.  A NULL text is empty."""
    text, verdict = F.coalesce(text, F.lit("")), F
    for rule in rules:
        verdict = verdict.when(rule.rejects(text), rule.name)
    return F.lit(None).cast("string") if verdict is F else verdict


def keep_good(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged."""
    return docs.where(rejecting_rule(F.col("text"), order_rules(docs, rules)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs``; a NULL text has no words.

    ``base_failed`` is the verdict of the two base rules, taken from the measures;
    the other rules are only asked about documents that pass those.
    """
    text = F.col("text")
    measures = docs.select(
        "doc_id", "text", n_words(text).alias("n_words"), word_chars(text).alias("word_chars"),
        n_symbols(text).alias("n_symbols"), n_dup_lines(text).alias("n_dup_lines"),
        n_repeat_words(text).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | _share_above(F.col("n_repeat_words"), F.col("n_words"), MAX_REPEAT_PERCENT)
    further = rejecting_rule(text, order_rules(docs, FURTHER_RULES)).isNull()
    return measures.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(further)).drop("text")
