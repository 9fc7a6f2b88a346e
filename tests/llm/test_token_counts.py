"""Tests for token counting and the token count cache."""

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit, sha2, trim, unhex

from isotherm.llm.queries import token_counts
from isotherm.llm.token_counts import TokenCache, Tokenizer, count_tokens
from tests.llm.building import read_archived_texts, collect_by_doc_id, corpus, text

PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"

TEXTS = [
    None,
    "",
    " ",
    "a  b" + " " * 40 + "c ",
    "  leading\n\n\ttabs\r\n",
    "<s> </s><unk> <|endoftext|>",
    "▁ a▁b ▁▁c",
    "ﬁne Ｗide é é 😀 \x00 日本語",
    text(1, 3_000),
]


def tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_counts(name: str, texts) -> list[int]:
    if name == PIECES:
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(tokenizer_path(name)).encode(
                    [t or "" for t in texts]
                ),
            )
        )
    encoder = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [len(encoder.encode(text or "", add_special_tokens=False)) for text in texts]


@pytest.fixture
def cache(spark, tmp_path) -> TokenCache:
    return TokenCache(spark, str(tmp_path / "cache"))


def test_tokenizers_sharing_a_cache_match_their_reference_counts(spark, cache):
    for name in (PIECES, BYTE_PAIRS):
        counts_df = count_tokens(
            corpus(spark, TEXTS), Tokenizer.from_file(tokenizer_path(name)), cache
        )
        assert collect_by_doc_id(counts_df, "n_tokens") == dict(
            enumerate(reference_token_counts(name, TEXTS))
        )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_encodes_and_appends_only_distinct_cache_misses(
    spark, cache, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("isotherm.llm.documents._BROADCAST_ROWS", broadcast_rows)
    tokenizer = Tokenizer.from_file(tokenizer_path(PIECES))
    # Seed the cache with a count no tokenizer would return for this text, so seeing it proves a cache hit.
    sentinel_df = spark.range(2).select(
        unhex(sha2(lit("old"), 256)), lit(777).cast("long")
    )
    cache.append(tokenizer, sentinel_df.toDF("content_digest", "n_tokens"))
    for _ in range(2):
        counts_df = count_tokens(
            corpus(spark, ["old", *["new"] * 30, "", None]), tokenizer, cache
        )
        assert sorted(collect_by_doc_id(counts_df, "n_tokens").values()) == [
            0,
            0,
            *[1] * 30,
            777,
        ]
        assert cache.counts(tokenizer).count() == 4


def test_texts_equal_after_normalisation_share_one_cache_entry(spark, cache):
    tokenizer = Tokenizer.from_file(tokenizer_path(PIECES))
    counts_df = count_tokens(
        corpus(spark, ["word", "   word  "]), tokenizer, cache, normalise=trim
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == {0: 1, 1: 1}
    assert cache.counts(tokenizer).count() == 1


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.from_file("ranks.tiktoken")


def test_archive_counts_match_sentencepiece(spark, archive):
    texts = read_archived_texts(archive)
    counts = reference_token_counts(PIECES, texts.values())
    expected = {
        doc_id: (len(text.encode()), n, n > 4_096)
        for (doc_id, text), n in zip(texts.items(), counts)
    }
    assert (
        collect_by_doc_id(
            token_counts(spark, archive), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )
