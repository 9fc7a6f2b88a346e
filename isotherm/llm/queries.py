"""Queries that run each corpus operator with production settings on the tables in an archive directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and `benchmark`
(item_id, text). Every query returns one row per document, with digests in place of full texts.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from isotherm.llm.decontamination import flag_contamination
from isotherm.llm.labels import in_fold
from isotherm.llm.language_id import fit_language_model, identify_languages
from isotherm.llm.mixing import Weights, mix_sources
from isotherm.llm.near_dedup import NearDedupConfig, group_near_duplicates
from isotherm.llm.quality_classifier import fit_quality_model, score_quality
from isotherm.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from isotherm.llm.substring_dedup import remove_repeated_passages
from isotherm.llm.suffix_dedup import remove_repeated_bytes
from isotherm.llm.token_counts import TokenCache, Tokenizer, count_tokens
from isotherm.llm.toxicity import fit_toxicity, score_toxicity
from isotherm.runtime.workspace import scratch_folder
from isotherm.sources.archive import get_parse_task_count, get_table_bytes

CONTEXT_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is so small that its scan would leave most cores idle."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_tasks = get_parse_task_count(
        get_table_bytes(spark, data_dir, "documents"),
        spark.sparkContext.defaultParallelism,
    )
    return docs if n_tasks is None else docs.repartition(n_tasks, "doc_id")


def rotating_weights(sources: list[str | None]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def _select_score_columns(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, using each document at most three times."""
    mix = mix_sources(read_documents(spark, data_dir), rotating_weights)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each text after removing every 200-byte substring that occurs more than once in the corpus."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir), 200)
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group by linking texts that share 80% of their word bigrams."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), NearDedupConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return _select_score_columns(
        score_toxicity(docs, fit_toxicity(docs, labels.filter(~in_fold(5, 0)))), 0.5
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length.

    The vocabulary defaults to `piece_bpe_32k.model` in `$TOKENIZER_DIR`. Without a `cache_path`, the cache starts
    empty and is discarded after this call.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    # Compute byte lengths first so the text column can be pruned before the join with the token counts.
    docs = read_documents(spark, data_dir).withColumn("n_bytes", n_bytes)
    with scratch_folder(spark, "token-cache") as temp_cache_path:
        counted = count_tokens(
            docs, tokenizer, TokenCache(spark, cache_path or temp_cache_path)
        )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts and whether it passes the quality rules certified for its language."""
    result = apply_quality_rules(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return result.documents.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and similarity scores."""
    flagged = flag_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    return flagged.select(
        "doc_id",
        "contaminated",
        n_items,
        "overlap",
        F.round("cosine", 3).alias("cosine"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return _select_score_columns(
        score_quality(docs, fit_quality_model(docs, labels.filter(~in_fold(5, 0)))), 0.3
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each text after removing every 50-word passage that also occurs in an earlier document."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir), 50)
    normalised_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
