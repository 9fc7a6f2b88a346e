"""Cached token counting, so that each text is encoded only once per tokenizer."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from isotherm.llm.documents import (
    join_results,
    broadcast_if_small,
    key_columns,
    scratch_tables,
)
from isotherm.llm.tasks import Columns, map_slices
from isotherm.runtime import files
from isotherm.runtime.workspace import materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens long"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that stores its vocabulary as bytes, so executors do not need a copy of the file."""

    library: str
    vocabulary: bytes

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a SentencePiece `.model` file or a Hugging Face tokenizers `.json` file."""
        library = {".model": "sentencepiece", ".json": "tokenizers"}.get(
            Path(path).suffix
        )
        if library is None:
            raise ValueError(f"{path} is neither a .model nor a .json vocabulary")
        return cls(library, Path(path).read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 digest of the library name, library version and vocabulary."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.vocabulary
        ).hexdigest()

    @cached_property
    def encode(self) -> Callable[[str], list[int]]:
        """A function that encodes text as token IDs, without adding special tokens, truncating or padding."""
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            ).encode
        encoder = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda text: encoder.encode(text, add_special_tokens=False).ids

    def __reduce__(self):
        return Tokenizer, (self.library, self.vocabulary)


@dataclass(frozen=True)
class TokenCache:
    """An append-only Parquet table of token counts, keyed by content digest and partitioned by tokenizer digest."""

    spark: SparkSession
    path: str

    def _partition(self, tokenizer: Tokenizer) -> str:
        return f"{self.path}/tokenizer_digest={tokenizer.digest}"

    def counts(self, tokenizer: Tokenizer) -> DataFrame:
        files.make_folder(self.spark, self._partition(tokenizer))
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self._partition(tokenizer))

    def append(self, tokenizer: Tokenizer, counts_df: DataFrame) -> None:
        counts_df.write.mode("append").parquet(self._partition(tokenizer))


def _compute_token_counts(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    tokenizer_bc = texts_df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["content_digest"], [
            len(tokenizer_bc.value.encode(text)) for text in batch["text"].to_pylist()
        ]

    return map_slices(texts_df, count_batch_tokens, _CACHE_SCHEMA)


def count_tokens(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    cache: TokenCache,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add `n_tokens`, the token count of each text. Only cache misses are encoded and appended to the cache.

    `normalise` is applied before both hashing and encoding, and a null result is treated as an empty string.
    Null and empty texts have zero tokens. Duplicate texts and rows are encoded once, regardless of their IDs.
    Duplicate cache entries do not affect the result.
    """
    content = coalesce(normalise(col("text")), lit(""))
    digest = unhex(sha2(content, 256)).alias("content_digest")
    texts_df = docs_df.select(digest, key_columns()[0], content.alias("text"))
    with scratch_tables(docs_df.sparkSession, "token-counts") as checkpoint:
        distinct_df = checkpoint(
            texts_df.groupBy("content_digest").agg(F.min("id").alias("id"))
        )
        misses_df = checkpoint(
            distinct_df.join(cache.counts(tokenizer), "content_digest", "anti")
        )
        if n_misses := misses_df.count():
            uncached_df = texts_df.join(
                broadcast_if_small(misses_df, n_misses), misses_df.columns, "semi"
            )
            cache.append(
                tokenizer,
                checkpoint(
                    _compute_token_counts(
                        uncached_df.dropDuplicates(misses_df.columns), tokenizer
                    )
                ),
            )
        hits_df = cache.counts(tokenizer).join(distinct_df, "content_digest", "semi")
        counts_df = materialize(
            checkpoint(
                hits_df.groupBy("content_digest").agg(
                    F.min("n_tokens").alias("n_tokens")
                )
            )
        )
    return join_results(docs_df, counts_df, [digest])
