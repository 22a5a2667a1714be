"""Exact SentencePiece token counts, also for documents too long to encode at once.

A long text is encoded in overlapping chunks.  Two neighbouring chunks are
spliced inside their overlap at a boundary that is proven stable: the two
characters that meet there stand side by side in no piece of the vocabulary,
so no merge can ever cross it and the tokens on either side don't depend on
the other side.  If an overlap has no such boundary, it is widened until it
has one or reaches the end of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import portions

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
SPACE_MARK = "▁"


class PieceCounter:
    """Counts the tokens of a text by one SentencePiece BPE model."""

    def __init__(self, model_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.adjacent = set()
        for i in range(self.model.get_piece_size()):
            if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)):
                piece = self.model.id_to_piece(i)
                self.adjacent.update(zip(piece, piece[1:]))

    def count_batch(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk_chars]
        counts = iter(map(len, self.model.encode(short, num_threads=1)))
        return [next(counts) if len(t) <= self.chunk_chars else self.count_long(t) for t in texts]

    def _stable(self, text: str, at: int) -> bool:
        """No piece of the vocabulary can span position ``at``, and normalising leaves both characters alone."""
        left, right = text[at - 1], text[at]
        if not (self._plain(left) and self._plain(right)):
            return False
        return (left.replace(" ", SPACE_MARK), right.replace(" ", SPACE_MARK)) not in self.adjacent

    @lru_cache(maxsize=100_000)
    def _plain(self, char: str) -> bool:
        return char == " " or self.model.normalize(f"a{char}a").endswith(f"a{char}a")

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where each token of ``text[begin:end]`` starts, as a position in ``text``."""
        offsets = self.model.encode(text[begin:end], out_type="offset_mapping")["offsets"]
        return [begin + start for start, _ in offsets]

    def count_long(self, text: str) -> int:
        total, begin, splice = 0, 0, 0  # tokens before ``splice`` are counted; the open chunk starts at ``begin``
        while True:
            overlap = self.overlap_chars
            while True:
                end = min(len(text), splice + self.chunk_chars + overlap)
                starts = self._starts(text, begin, end)
                if end == len(text):
                    return total + sum(s >= splice for s in starts)
                following = end - overlap
                seen = set(starts)
                both = [s for s in self._starts(text, following, end) if s > following and s in seen]
                cut = next((s for s in both if self._stable(text, s)), None)
                if cut is not None:
                    break
                overlap *= 2
            total += sum(splice <= s < cut for s in starts)
            begin, splice = following, cut


@lru_cache(maxsize=2)
def _counter(model_file: str, chunk_chars: int, overlap_chars: int) -> PieceCounter:
    return PieceCounter(model_file, chunk_chars, overlap_chars)


def token_count(
    text: Column, model_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> Column:
    """Tokens of each whole text, without added special tokens; a NULL text has as many as an empty one."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file, chunk_chars, overlap_chars)
        for batch in batches:
            yield pd.Series([n for run in portions(batch) for n in counter.count_batch(run)], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens, and whether the document exceeds a context of ``limit`` tokens.

    One row per row of ``docs``; a NULL text counts as empty.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
