"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines first choose the family; then one machine for each
pair of related languages votes within it.  All are linear in the frequencies of
hashed byte trigrams, so a text of any length costs one pass over its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.shared import portions, stored

FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
"""Closely related languages; any other language is a family of its own."""

BUCKETS = 4096
ROWS_PER_LANGUAGE = 500
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"


def trigram_counts(text: str) -> np.ndarray | None:
    """How often each bucket of byte trigrams occurs in the lower-cased letters of a text; None without letters."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # signs such as "½" are word characters too
        return None
    codes = np.frombuffer(f" {letters} ".encode(), dtype=np.uint8).astype(np.uint32)
    codes = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=BUCKETS)


def trigram_features(text: Column) -> Column:
    """Square roots of the buckets' shares in a text's trigrams, a vector of unit length; NULL without letters."""

    @F.pandas_udf("array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            counts = [trigram_counts(text) for run in portions(batch) for text in run]
            yield pd.Series([None if c is None else np.sqrt(c / c.sum()).astype(np.float32) for c in counts], dtype=object)

    return features(text)


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def fit_svm(features: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) over rows of unit length.

    Accelerated gradient descent; for such rows a step of 1 / (2 + ``penalty``) is safe.
    """
    signs = np.where(positive, 1, -1).astype(np.float32)
    weights = ahead = np.zeros(features.shape[1], dtype=np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (features @ ahead))
        gradient = penalty * ahead - 2 * (signs * slack) @ features / len(features)
        last, weights = weights, ahead - gradient / (2 + penalty)
        ahead = weights + step / (step + 3) * (weights - last)
    return weights


def chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * margin)))


class LanguageModel:
    """A linear SVM for each family against the rest and, within a family, one for every pair of languages."""

    def __init__(self, features: np.ndarray, langs: np.ndarray):
        families = np.array([family_of(lang) for lang in langs])
        self.related = {family: sorted(set(langs[families == family])) for family in sorted(set(families))}
        self.family = {family: fit_svm(features, families == family) for family in self.related}
        self.pairs = {}
        for related in self.related.values():
            for one, other in combinations(related, 2):
                both = (langs == one) | (langs == other)
                self.pairs[one, other] = fit_svm(features[both], langs[both] == one)

    def predict(self, text: str) -> tuple[str, float]:
        counts = trigram_counts(text)
        if counts is None or not self.related:
            return UNDETERMINED, 0.0
        features = np.sqrt(counts / counts.sum())
        margins = {family: features @ weights for family, weights in self.family.items()}
        family = max(margins, key=margins.get)
        related = self.related[family]
        votes = dict.fromkeys(related, 0.0)
        for one, other in combinations(related, 2):
            votes[one] += (first := chance(features @ self.pairs[one, other]))
            votes[other] += 1 - first
        best = max(related, key=votes.get)
        return best, chance(margins[family]) * (votes[best] / (len(related) - 1) if len(related) > 1 else 1.0)


def fit_language_model(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``: of each language the ``rows_per_language`` rows first by a hash of the id.

    Only this sample's trigram counts reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where("lang IS NOT NULL").select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = stored(chosen.where(F.col("place") <= rows_per_language).select("doc_id", F.col("lang").alias("label")), "language-sample")
    sample = labelled.select("doc_id", "text").join(chosen, "doc_id").select("label", trigram_features(F.col("text")).alias("features"))
    rows = sample.toPandas().dropna()  # a filter in Spark would be moved before the join and compute every text's features
    features = np.stack(rows.features) if len(rows) else np.zeros((0, BUCKETS), dtype=np.float32)
    return LanguageModel(features, rows.label.to_numpy(dtype=str))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is kept for testing and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and its ``score`` (0 to 1) for each row's whole text.

    The model learns from the labelled rows that aren't held out.  A text that
    is NULL or has no letters is ``und`` with score 0, and so is every text when
    there is no labelled row to learn from.
    """
    docs = docs.select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))), rows_per_language)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(text) for run in portions(batch) for text in run]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", "p.*")
