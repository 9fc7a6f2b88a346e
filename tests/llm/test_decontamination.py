"""Tests for the latent space and benchmark contamination detection, using synthetic benchmark items."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    flag_contamination,
)
from isotherm.llm.latent_space import Passages, compute_passage_idf, randomised_svd
from isotherm.llm.queries import benchmark_leaks
from isotherm.runtime.frames import create_small_df
from tests.llm import brute_force
from tests.llm.building import (
    read_archived_texts,
    collect_by_doc_id,
    corpus,
    prose,
    make_rare_leak_corpus,
    table,
    text,
)

ITEMS_SCHEMA = "item_id long, text string, solution string"


def perturb_words(item: str, fraction: float, seed: int) -> str:
    """Replace a fraction of the item's words with zero, one or two random words each."""
    rng, words = random.Random(seed), item.split()
    for pos in rng.sample(range(len(words)), round(fraction * len(words))):
        words[pos] = rng.choice(["", text((seed, pos), 1), text((seed, pos), 2)])
    return " ".join(words)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 5), max_size=80), st.lists(st.integers(0, 7), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    position_masks = {
        word: sum(1 << pos for pos, other in enumerate(first) if other == word)
        for word in first
    }
    assert lcs_length(
        position_masks, len(first), second
    ) == brute_force.longest_common_subsequence(first, second)


def test_distributed_svd_matches_top_components_of_dense_svd(spark):
    texts = [
        " ".join(random.Random(n).choices(prose(n % 4, 12), k=5 + n % 40))
        for n in range(200)
    ]
    docs = corpus(spark, texts).select("text")
    idf, n_passages = compute_passage_idf(docs, 256)
    ((_, terms),) = Passages(pa.array(texts), 256).slabs()
    counts = np.array([np.bincount(passage, minlength=256) for passage in terms])
    assert n_passages == len(counts)
    np.testing.assert_allclose(
        idf[1:],
        np.log((len(counts) + 2) / ((counts[:, 1:] > 0).sum(axis=0) + 1)),
        rtol=1e-5,
    )

    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    values, vectors = randomised_svd(docs, idf, 4, power_steps=3)
    np.testing.assert_allclose(values, exact_values[:4], rtol=1e-3)
    assert np.linalg.svd(exact_vectors[:4] @ vectors, compute_uv=False).min() > 0.999


def test_weighted_svd_matches_svd_of_duplicated_rows(spark):
    rows = [(text(n, 5 + n), 1 + n % 4) for n in range(40)]
    duplicated_df = corpus(
        spark, [content for content, weight in rows for _ in range(weight)]
    )
    idf, _ = compute_passage_idf(duplicated_df, 256)
    weighted_df = create_small_df(spark, rows, "text string, times int")
    values, vectors = randomised_svd(weighted_df, idf, 4, weight_column="times")
    expected_values, expected_vectors = randomised_svd(duplicated_df, idf, 4)
    np.testing.assert_allclose(values, expected_values, rtol=1e-4)
    np.testing.assert_allclose(
        vectors @ vectors.T, expected_vectors @ expected_vectors.T, atol=1e-4
    )


@pytest.mark.parametrize("block_bytes", [4_000, 1 << 20])
def test_flags_loose_paraphrase_only_when_answer_is_present(spark, block_bytes):
    items = [(n, text(("item", n), 40), f"result {n}77") for n in range(30)]
    question = items[7][1]
    paraphrase = " ".join(word for pos, word in enumerate(question.split()) if pos % 3)
    inserts = [
        question.upper().replace(" ", ", "),
        f"{paraphrase} so the result is 777",
        paraphrase,
        " ".join(reversed(question.split())),
        "the result is 777",
        f"{question} {text(0, 99)} {items[20][1]}",
    ]
    docs = corpus(
        spark,
        [
            f"{text(n, 300)} {insert} {text(-n, 300)}"
            for n, insert in enumerate(inserts, 1)
        ],
    )
    config = ContaminationConfig(block_bytes=block_bytes)
    flagged_df = flag_contamination(
        docs,
        create_small_df(spark, items, ITEMS_SCHEMA),
        config,
        answer_column="solution",
    )
    assert collect_by_doc_id(flagged_df, "item_ids") == {
        0: [7],
        1: [7],
        2: [],
        3: [],
        4: [],
        5: [7, 20],
    }


def test_handles_null_empty_short_and_duplicate_items(spark):
    items = [
        (1, None, None),
        (2, "", None),
        (3, "?!", None),
        (4, "yes or no", None),
        (None, text(5, 20), None),
    ]
    items += [(6, text(6, 20), None)] * 2
    docs = corpus(spark, ["yes or no?!", text(5, 20), text(6, 20)])
    flagged_df = flag_contamination(docs, create_small_df(spark, items, ITEMS_SCHEMA))
    assert collect_by_doc_id(flagged_df, "contaminated", "item_ids") == {
        0: (False, []),
        1: (True, []),
        2: (True, [6]),
    }


def test_detects_rare_word_leaks_with_large_corpus_and_benchmark(spark):
    texts, items = make_rare_leak_corpus(30)
    flagged_df = flag_contamination(
        corpus(spark, texts), create_small_df(spark, items, "item_id long, text string")
    )
    assert collect_by_doc_id(
        flagged_df.filter("contaminated"), "item_ids", "overlap"
    ) == {n: ([n], 1.0) for n in range(30)}


def test_detects_paraphrased_items_in_large_corpus(spark):
    vocabulary = np.array(prose("vocabulary", 5_000))
    zipf_weights = 1 / np.arange(1, 5_001)
    words = np.random.default_rng(0).choice(
        vocabulary, (3_200, 1_000), p=zipf_weights / zipf_weights.sum()
    )
    items = [" ".join(row[:30]) for row in words[:100]]
    leaks = [
        " ".join([*row[: 20 + n], perturb_words(item, 0.3, n), *row[-20:]])
        for n, (item, row) in enumerate(zip(items, words[100:200]))
    ]
    docs = corpus(spark, [*leaks, *(" ".join(row.tolist()) for row in words[200:])])
    flagged_df = flag_contamination(
        docs, create_small_df(spark, enumerate(items), "item_id long, text string")
    )
    item_ids_by_doc = collect_by_doc_id(flagged_df.filter("contaminated"), "item_ids")
    assert all(item_ids == [doc_id] for doc_id, item_ids in item_ids_by_doc.items())
    assert len(item_ids_by_doc) >= 0.97 * len(leaks)


def test_retrieval_recall_is_close_to_exhaustive_search(spark, small_archive):
    items = table(small_archive, "benchmark").text.tolist()
    base_docs = [
        words
        for text in read_archived_texts(small_archive).values()
        if len(words := text.split()) < 300
    ][:100]
    texts = [
        " ".join(
            [
                *words[: n % 37],
                perturb_words(items[n % len(items)], 0.1 * (1 + n % 3), n),
                *words[n % 37 :],
            ]
        )
        for n, words in enumerate(base_docs)
    ]
    docs = corpus(spark, texts, tasks=8)
    benchmark = spark.read.parquet(f"{small_archive}/benchmark.parquet")

    def find_leaks(config: ContaminationConfig) -> set:
        item_ids_by_doc = collect_by_doc_id(
            flag_contamination(docs, benchmark, config), "item_ids"
        )
        return {
            (doc_id, item_id)
            for doc_id, item_ids in item_ids_by_doc.items()
            for item_id in item_ids
        }

    exhaustive_leaks = find_leaks(ContaminationConfig(min_cosine=-2))
    assert len(exhaustive_leaks) >= 0.95 * len(texts)
    assert len(find_leaks(ContaminationConfig()) & exhaustive_leaks) >= 0.97 * len(
        exhaustive_leaks
    )


def test_flags_exactly_the_verbatim_leaks_in_archive(spark, archive):
    expected = brute_force.find_verbatim_leaks(
        read_archived_texts(archive), table(archive, "benchmark").text.tolist()
    )
    assert expected
    assert (
        set(
            collect_by_doc_id(
                benchmark_leaks(spark, archive).filter("contaminated"), "overlap"
            )
        )
        == expected
    )
