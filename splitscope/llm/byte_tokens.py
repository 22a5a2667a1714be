"""Byte-level BPE encoding and decoding by a local rank file.

Long texts are cut before encoding, but only where the split pattern always
ends a match: between a character that is not white space and white space.
The pieces' tokens in a row are then exactly those of the whole text.
Decoding works on raw bytes, since one token may hold part of a character.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import portions

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED = "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
PIECE_CHARS = 50_000
SAFE_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n\t])")
"""A subset of the safe places, on which all regex engines agree."""


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding that a rank file (one base64 token and its rank per line) defines."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into pieces of at least ``piece_chars``, the last one excepted."""
    begin = 0
    while len(text) - begin > piece_chars:
        cut = SAFE_BOUNDARY.search(text, begin + piece_chars)
        if cut is None:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode(encoding: tiktoken.Encoding, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
    """Token ids of a whole text; strings of special tokens are ordinary text."""
    if len(text) <= piece_chars:
        return encoding.encode_ordinary(text)
    return [i for piece in safe_pieces(text, piece_chars) for i in encoding.encode_ordinary(piece)]


def encoded(text: Column, rank_file: str) -> Column:
    """Token ids of a text, their number, and SHA-256 of the ids and of the bytes that they decode to; NULL has no tokens.

    All in one Python step that returns a portion at a time, so that a task holds the
    tokens of few documents and one worker.
    """

    @F.pandas_udf(ENCODED)
    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for run in portions(batch):
                rows = []
                for ids in (encode(encoding, text) for text in run):
                    digests = [hashlib.sha256(data).hexdigest() for data in (",".join(map(str, ids)).encode(), encoding.decode_bytes(ids))]
                    rows.append((np.array(ids, dtype=np.int32), len(ids), *digests))
                yield pd.DataFrame(rows, columns=[column.split()[0] for column in ENCODED.split(", ")])

    return encode_batches(text)


def decoded_bytes(ids: Column, rank_file: str) -> Column:
    """The raw bytes that token ids stand for."""

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            yield pd.Series([encoding.decode_bytes(i.tolist()) for i in batch], dtype=object)

    return raw(ids)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of each row of ``docs``, with SHA-256 of the ids and of their bytes.

    Compare ``decoded_sha256`` with the hash of the source text to audit a tokenised
    corpus.  Ids are hashed as decimals joined by commas.  A NULL text has no tokens.
    """
    return docs.select("doc_id", encoded(F.col("text"), rank_file).alias("e")).select("doc_id", "e.*")


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the raw ``bytes`` that each row's ``token_ids`` stand for."""
    return encoded.select("doc_id", decoded_bytes(F.col("token_ids"), rank_file).alias("bytes"))
