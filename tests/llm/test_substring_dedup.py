"""Tests for removing passages that already appear in earlier documents."""

import hashlib

import pytest

from isotherm.llm.queries import repeated_passages
from isotherm.llm.substring_dedup import remove_repeated_passages
from isotherm.plans.catalogue import get_plan_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.building import (
    read_archived_texts,
    collect_by_doc_id,
    corpus,
    make_overlapping_texts,
    text,
)


@pytest.mark.parametrize(
    ("window", "max_seeds"), [(1, 128), (7, 128), (7, 3), (50, 128), (50, 1)]
)
def test_overlapping_repeats_match_brute_force_with_and_without_anchor_splitting(
    spark, window, max_seeds
):
    fragments = [text(seed, 3 * window + 2) for seed in range(6)] + [
        "la " * 3 * window,
        "a b\n" * 2 * window,
    ]
    texts = dict(
        zip(range(70, -70, -1), make_overlapping_texts(window, 140, fragments))
    )
    deduped_texts = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, texts), window, max_seeds=max_seeds),
        "kept_text",
    )
    assert {
        doc_id: brute_force.words(kept_text)
        for doc_id, kept_text in deduped_texts.items()
    } == brute_force.remove_duplicate_ngrams(texts, window)


def test_removes_maximal_repeat_and_preserves_remaining_whitespace(spark):
    passage = text("passage", 130)
    texts = [f"first {passage}", f" Title\n\n{passage.replace(' ', '\t ')}\nThe  end\n"]
    actual = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, texts)),
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    )
    assert actual == {
        0: (131, 0, [], texts[0]),
        1: (133, 130, [(1, 131)], " Title\n\nThe  end\n"),
    }


def test_keeps_short_repeats_case_variants_and_within_document_repeats(spark):
    short_passage = text(1, 49)
    repeated_passage = text(2, 60)
    cased_passage = text(3, 60)
    texts = [
        f"a {short_passage} b",
        f"c {short_passage} d",
        f"{repeated_passage} {repeated_passage}",
        cased_passage,
        cased_passage.upper(),
    ]
    assert collect_by_doc_id(
        remove_repeated_passages(corpus(spark, texts)), "kept_text"
    ) == dict(enumerate(texts))


def test_archive_results_match_brute_force_and_sql(spark, archive):
    texts = read_archived_texts(archive)
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words in brute_force.remove_duplicate_ngrams(texts, 50).items()
    }
    result = repeated_passages(spark, archive)
    assert collect_by_doc_id(result, "n_words", "n_removed", "kept_sha256") == expected
    assert_same_rows(result, run_sql(archive, get_plan_sql(repeated_passages)))
