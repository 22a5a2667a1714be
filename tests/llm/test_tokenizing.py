"""Token counts and byte-level tokens against the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

import corpus_pipeline
from splitscope.llm import byte_tokens
from splitscope.llm.token_counts import PieceCounter, token_counts

WORDS = "naïve word, 漢字かな it's 12,345 ×÷  two   spaces\ttab \n\n new-line …".split(" ")
ODD = ["", " ", "\n", "x", "ééé", "<s> </s> <|endoftext|>", "  lead and trail  ", "a" * 500, " " * 300, "漢字" * 300,
       " ".join(WORDS * 60), "\n".join(WORDS * 40), "🙂" * 200]


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("chunk, overlap", [(40, 5), (100, 30), (333, 1)])
def test_spliced_chunks_count_as_the_whole_text(tokenizers, chunk, overlap):
    counter = PieceCounter(f"{tokenizers}/piece_bpe_32k.model", chunk, overlap)
    assert counter.count_batch(ODD) == [len(counter.model.encode(text)) for text in ODD]


@pytest.mark.parametrize("piece", [1, 17, 400])
def test_pieces_encode_as_the_whole_text(tokenizers, piece):
    encoding = byte_tokens.load_encoding(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    for text in ODD:
        assert "".join(byte_tokens.safe_pieces(text, piece)) == text
        assert byte_tokens.encode(encoding, text, piece) == encoding.encode_ordinary(text)


def test_columns(spark, tokenizers):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "twice"), (None, "no id")], "doc_id long, text string")
    rows = token_counts(docs, f"{tokenizers}/piece_bpe_32k.model", limit=0).collect()
    assert sorted((r.n_bytes, r.n_tokens > 0, r.over_limit) for r in rows) == [
        (0, False, False), (0, False, False), (5, True, True), (5, True, True)]
    ranks = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    decoded = byte_tokens.decode_texts(byte_tokens.encode_texts(docs, ranks), ranks).collect()
    assert sorted(bytes(r.bytes).decode() for r in decoded) == ["", "", "no id", "twice"]
    empty = hashlib.sha256(b"").hexdigest()
    digests = byte_tokens.encode_texts(docs, ranks).where("n_tokens = 0").collect()
    assert [(r.ids_sha256, r.decoded_sha256) for r in digests] == [(empty, empty)] * 2
    assert token_counts(docs.limit(0), f"{tokenizers}/piece_bpe_32k.model").count() == 0


def test_last_stage_returns_the_tokens(spark, tokenizers):
    docs = spark.createDataFrame([*enumerate(ODD), (None, None)], "doc_id long, text string")
    encoding = byte_tokens.load_encoding(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    rows = {r.doc_id: r for r in corpus_pipeline.tokens(spark, docs, "").collect()}
    assert len(rows) == len(ODD) + 1
    for i, text in [*enumerate(ODD), (None, "")]:
        ids = encoding.encode_ordinary(text)
        assert (rows[i].token_ids, rows[i].n_tokens) == (ids, len(ids))
        assert (rows[i].ids_sha256, rows[i].decoded_sha256) == (sha256(",".join(map(str, ids)).encode()), sha256(text.encode()))


def test_pipeline_runs_over_a_folder(spark, tokenizers, tmp_path):
    """A copy, a near copy, a short text and a leaked benchmark item go; what is left comes back as tokens."""
    rng = random.Random(12)
    prose = [" ".join(f"word{rng.randrange(3000)}" for _ in range(120)) for _ in range(6)]
    item = " ".join(f"exam{k}" for k in range(30))
    texts = [*prose, prose[0], prose[1] + " end", "too short", f"{prose[2][:200]} {item} {prose[3][:200]}", None]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    encoding = byte_tokens.load_encoding(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    assert {i: r.token_ids for i, r in rows.items()} == {i: encoding.encode_ordinary(text) for i, text in enumerate(prose)}
