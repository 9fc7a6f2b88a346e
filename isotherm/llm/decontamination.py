"""Detect documents that leak benchmark items, verbatim or paraphrased, using latent semantic retrieval.

1. Fit a latent space on the TF-IDF vectors of corpus and benchmark passages (see `latent_space`).
2. Compare every document passage with the benchmark passages by cosine similarity, one block of items at a time.
3. Compute the longest common subsequence of the item and the text around each candidate passage. A near-verbatim
   match is a leak on its own; a weaker match is a leak only if the item's answer also appears nearby.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from isotherm.llm.documents import (
    KEY_COLUMNS,
    Materializer,
    join_results,
    select_keyed_texts,
    scratch_tables,
)
from isotherm.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    compute_passage_idf,
    randomised_svd,
)
from isotherm.llm.tasks import to_column_batches, map_slices
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.workspace import materialize

_LEAK_SCHEMA = "id long, digest long, item_id long, cosine double, overlap double"
_QUERIES_PER_MATMUL = 1024

# Up to this many passages, the benchmark influences the latent space enough without upweighting.
_SMALL_CORPUS_PASSAGES = 20_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection thresholds and latent space settings.

    Passages with a similarity of at least `min_cosine` are candidates. Overlap is the fraction of an item's words
    that appear in order around a candidate. It must reach `verbatim_overlap`, or `paraphrase_overlap` if the answer
    is also present. A set of words counts as present if the text covers at least `min_content` of their total IDF,
    so stop words alone cannot cause a match. The item's own words must pass the same check, and an item without an
    answer is treated as its own answer.

    Words are hashed into `terms` buckets and reduced to `rank` dimensions. IDF is computed over all passages; the SVD
    is fitted on all passages of the deduplicated corpus and benchmark texts. About `block_bytes` of items are
    broadcast per pass over the corpus.
    """

    min_cosine: float = 0.6
    verbatim_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    min_content: float = 0.5
    min_item_words: int = 5
    terms: int = 1 << 15
    rank: int = 64
    block_bytes: int = 4 << 20
    seed: int = 0


def lcs_length(position_masks: dict[int, int], length: int, other: list[int]) -> int:
    """Return the length of the longest common subsequence using a bit-parallel algorithm (Hyyrö, 2004).

    The first sequence is given by its `length` and `position_masks`, which maps each word to a bitmask of its positions.
    """
    full_mask = (1 << length) - 1
    unmatched = full_mask
    for mask in filter(None, map(position_masks.get, other)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return length - unmatched.bit_count()


def _weighted_overlap(idf_by_word: dict[int, float], words: set[int]) -> float:
    return sum(idf_by_word[word] for word in words.intersection(idf_by_word)) / sum(
        idf_by_word.values()
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item as word hashes. `content` and `answer` map the question and answer words to their IDF."""

    item_id: int | None
    words: list[int]
    content: dict[int, float]
    answer: dict[int, float]

    @cached_property
    def places(self) -> dict[int, int]:
        masks = dict.fromkeys(self.words, 0)
        for position, word in enumerate(self.words):
            masks[word] |= 1 << position
        return masks

    def leaked_overlap(
        self, window: list[int], config: ContaminationConfig
    ) -> float | None:
        """Return the overlap with the words in `window` if it qualifies as a leak, otherwise None."""
        distinct_words = set(window)
        if _weighted_overlap(self.content, distinct_words) < config.min_content:
            return None
        overlap = lcs_length(self.places, len(self.words), window) / len(self.words)
        has_answer = (
            not self.answer
            or _weighted_overlap(self.answer, distinct_words) >= config.min_content
        )
        return (
            overlap
            if overlap
            >= (config.paraphrase_overlap if has_answer else config.verbatim_overlap)
            else None
        )


class _BenchmarkBlock:
    """A block of benchmark items and their passage embeddings."""

    def __init__(
        self, table: pa.Table, space: LatentSpace, config: ContaminationConfig
    ):
        questions, answers = (
            Passages(table[name].combine_chunks(), config.terms)
            for name in ("text", "answer")
        )

        def get_words_and_idf(
            passages: Passages, item_idx: int
        ) -> tuple[list[int], dict[int, float]]:
            word_slice = slice(*passages.words.bounds[item_idx : item_idx + 2])
            words = passages.words.hashes[word_slice].tolist()
            return words, dict(
                zip(words, space.idf[passages.word_terms[word_slice]].tolist())
            )

        self.items = [
            _BenchmarkItem(
                item_id,
                *get_words_and_idf(questions, item_idx),
                get_words_and_idf(answers, item_idx)[1],
            )
            for item_idx, item_id in enumerate(table["item_id"].to_pylist())
        ]
        has_min_words = (
            questions.words.counts[questions.owners] >= config.min_item_words
        )
        vectors = [
            space.term_vectors[:0],
            *(space.embed(terms) for _, terms in questions.slabs()),
        ]
        self.vectors = np.concatenate(vectors)[has_min_words]
        self.owners = questions.owners[has_min_words]
        self.offsets = (questions.starts - questions.words.bounds[questions.owners])[
            has_min_words
        ]
        self.space, self.search = space, config

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage index, benchmark passage index, cosine) for each pair that reaches `min_cosine`."""
        for offset, terms in passages.slabs():
            vectors = self.space.embed(terms)
            for start in range(0, len(self.vectors), _QUERIES_PER_MATMUL):
                cosines = self.vectors[start : start + _QUERIES_PER_MATMUL] @ vectors.T
                candidate_columns = np.flatnonzero(
                    cosines.max(axis=0) >= self.search.min_cosine
                )
                queries, columns = np.nonzero(
                    cosines[:, candidate_columns] >= self.search.min_cosine
                )
                matches = candidate_columns[columns]
                yield from zip(
                    (offset + matches).tolist(),
                    (start + queries).tolist(),
                    cosines[queries, matches].tolist(),
                )

    def leaks(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield one row per document and leaked item, with the best overlap and that match's cosine similarity."""
        passages = Passages(batch["text"], self.search.terms, stride=PASSAGE_WORDS // 2)
        best_scores: dict[tuple[int, int], tuple[float, float]] = {}
        for passage_idx, query_idx, cosine in self.candidates(passages):
            doc_idx, item_idx = passages.owners[passage_idx], self.owners[query_idx]
            item = self.items[item_idx]
            # Estimate where the item starts, and pad the window: a paraphrase may be longer and the answer may follow.
            start = passages.starts[passage_idx] - self.offsets[query_idx]
            padding = PASSAGE_WORDS + len(item.words) // 2
            doc_start, doc_end = passages.words.bounds[doc_idx : doc_idx + 2]
            end = start + len(item.words) + len(item.answer) + padding
            window = passages.words.hashes[
                max(doc_start, start - padding) : min(doc_end, end)
            ].tolist()
            if (overlap := item.leaked_overlap(window, self.search)) is not None:
                best_scores[doc_idx, item_idx] = max(
                    best_scores.get((doc_idx, item_idx), (0, 0)), (overlap, cosine)
                )
        for (doc_idx, item_idx), (overlap, cosine) in best_scores.items():
            yield *(batch[name][doc_idx].as_py() for name in KEY_COLUMNS), self.items[
                item_idx
            ].item_id, cosine, overlap


def _fit_latent_space(
    corpus: DataFrame, items: DataFrame, config: ContaminationConfig
) -> LatentSpace:
    """Fit a latent space on the corpus and benchmark. The SVD input is deduplicated so duplicates cannot dominate it.

    Benchmark items are upweighted to roughly match a large corpus, which would otherwise outweigh them and cause
    paraphrases to be missed.
    """
    idf, n_passages = compute_passage_idf(corpus.union(items), config.terms)
    _, n_item_passages = compute_passage_idf(items.distinct(), config.terms)
    item_weight = 1 + max(n_passages - _SMALL_CORPUS_PASSAGES, 0) / max(
        n_item_passages, 1
    )
    weighted_df = corpus.withColumn("weight", lit(1.0)).union(
        items.withColumn("weight", lit(item_weight))
    )
    deduplicated_df = weighted_df.groupBy("text").agg(F.max("weight").alias("weight"))
    _, singular_vectors = randomised_svd(
        deduplicated_df, idf, config.rank, weight_column="weight", seed=config.seed
    )
    return LatentSpace.of(idf, singular_vectors)


def _find_block_leaks(
    texts: DataFrame, block: _BenchmarkBlock, checkpoint: Materializer
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)
    try:
        return checkpoint(
            map_slices(
                texts,
                lambda batch: to_column_batches(broadcast_block.value.leaks(batch)),
                _LEAK_SCHEMA,
            )
        )
    finally:
        broadcast_block.destroy()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    answer_column: str | None = None,
) -> DataFrame:
    """Add a `contaminated` flag, the sorted leaked `item_ids`, and the maximum `overlap` and `cosine` to each document.

    `benchmark` has `item_id` (integer) and `text` columns. Matching ignores case and punctuation. Null and empty
    documents are clean, with no item ids and null scores, as are all documents if the benchmark is empty. Items that
    are null or shorter than `min_item_words` words never match. An item with a null id flags a document but is not
    listed in `item_ids`. Results do not depend on `doc_id`, and duplicate rows and items are treated identically.
    """
    spark = docs.sparkSession
    answer = col(answer_column) if answer_column else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    with scratch_tables(spark, "decontamination") as checkpoint:
        items = checkpoint(items.filter(F.length("text") > 0).distinct())
        item_bytes = (
            items.agg(F.sum(octet_length(concat_ws(" ", "text", "answer")))).first()[0]
            or 0
        )
        leaks = create_small_df(spark, [], _LEAK_SCHEMA)
        if n_blocks := math.ceil(item_bytes / config.block_bytes):
            space = _fit_latent_space(docs.select("text"), items.select("text"), config)
            for block_idx in range(n_blocks):
                block_items = items.filter(
                    pmod(xxhash64(*items.columns), lit(n_blocks)) == block_idx
                ).toArrow()
                leaks = leaks.union(
                    _find_block_leaks(
                        select_keyed_texts(docs),
                        _BenchmarkBlock(block_items, space, config),
                        checkpoint,
                    )
                )
        leaks_by_doc = leaks.groupBy(*KEY_COLUMNS).agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
            F.max("cosine").alias("cosine"),
        )
        joined_df = join_results(docs, materialize(leaks_by_doc))
    item_ids = coalesce("item_ids", array().cast("array<long>"))
    return joined_df.withColumns(
        {"contaminated": col("overlap").isNotNull(), "item_ids": item_ids}
    )
