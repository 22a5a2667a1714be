"""From raw documents to training tokens: filter, clean, deduplicate, decontaminate, encode.

``run`` applies the stages in order to the ``documents`` of a folder of tables.
Each stage works on all that the one before it kept; its result is written to
shared storage and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.llm.benchmark_leaks import drop_leaks
from splitscope.llm.byte_tokens import encode_texts
from splitscope.llm.near_duplicates import drop_near_duplicates
from splitscope.llm.quality_rules import keep_good
from splitscope.llm.shared import stored
from splitscope.llm.site_boilerplate import drop_boilerplate


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines out of texts that stand on many of their source's pages."""
    return drop_boilerplate(docs, site="source").withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts that are left, with digests of the ids and of the bytes they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, rank_file)


STAGES = [
    ("quality rules", quality),
    ("line dedup", boilerplate),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over a folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
