"""The corpus operators over a folder of tables, with production settings.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
``pages`` has ``page_id``, ``url`` and ``html``; ``benchmark`` has ``item_id``
and ``text``; ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  The environment variable ``TOKENIZER_DIR`` names the folder of
tokenizer files.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.llm.benchmark_leaks import find_leaks
from splitscope.llm.byte_tokens import encode_texts
from splitscope.llm.embedding_duplicates import near_duplicate_vectors
from splitscope.llm.language_id import identify_languages
from splitscope.llm.near_duplicates import near_duplicates
from splitscope.llm.personal_data import personal_data
from splitscope.llm.quality_rules import quality_report
from splitscope.llm.repeated_passages import repeated_passages
from splitscope.llm.site_boilerplate import drop_boilerplate
from splitscope.llm.token_counts import token_counts
from splitscope.llm.vector_codes import encode_vectors, fit_codebooks, integer_vectors, with_label_errors
from splitscope.llm.warc import read_archives, write_archives
from splitscope.storage import storage_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    archive = f"{storage_root(spark)}/corpus/archive-{uuid.uuid4().hex}"
    archive = archive if ":" in archive else f"file://{archive}"
    written = write_archives(_table(spark, folder, "pages"), archive)
    return read_archives(written, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of every document, and which exceed a 4,096-token context."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document, with digests of the ids and the decoded bytes."""
    return encode_texts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken")).drop("token_ids")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in a document."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate(_table(spark, folder, "documents")).select("doc_id", "source", "text")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others."""
    return repeated_passages(_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error and a digest of the codebooks."""
    vectors = integer_vectors(_table(spark, folder, "embeddings"))
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = with_label_errors(encode_vectors(vectors, codebooks))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each embedding belongs to."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))
