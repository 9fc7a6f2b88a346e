"""Tests for training data selection and isolation of held-out folds."""

import zlib

import pytest

from isotherm.llm import queries
from isotherm.llm.documents import scratch_tables
from isotherm.llm.labels import (
    clean_binary_labels,
    sample_labelled_texts,
    get_labelled_texts,
)
from isotherm.runtime.frames import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.building import LABELS_SCHEMA, collect_by_doc_id, corpus, table


def test_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 0, 0),
        (1, None, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, 7, 0),
        (None, 1, 0),
    ]
    assert collect_by_doc_id(
        clean_binary_labels(create_small_df(spark, rows, LABELS_SCHEMA), "quality"),
        "label",
    ) == {0: 1, 1: 0}


def test_deduplicates_labelled_texts_by_text_and_label(spark):
    rows = [
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (5, "unlabelled"),
        (None, "no id"),
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    labels = create_small_df(
        spark, [(n, 1, int(n == 2)) for n in (0, 1, 2, 3, 4, 99, None)], LABELS_SCHEMA
    )
    with scratch_tables(spark, "labels") as store:
        pairs = (
            get_labelled_texts(docs, labels, "toxic", store)
            .orderBy("text", "label")
            .collect()
        )
    assert pairs == [(None, 0), ("", 0), ("a", 0), ("a", 1), ("b", 0)]


def test_selects_exactly_the_labelled_documents_from_large_corpus(spark):
    docs = spark.range(-60_000, 60_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(-60_000, 60_000, 3).selectExpr(
        "int(id) AS doc_id", "1 AS toxic"
    )
    with scratch_tables(spark, "labels") as store:
        texts = (
            get_labelled_texts(docs, labels, "toxic", store)
            .toArrow()["text"]
            .to_pylist()
        )
    assert sorted(map(int, texts)) == list(range(-60_000, 60_000, 3))


def test_sample_limit_counts_only_existing_documents(spark):
    labels = create_small_df(spark, [(n, 1, 0) for n in range(5_000)], LABELS_SCHEMA)
    assert (
        sample_labelled_texts(
            corpus(spark, map(str, range(100))), labels, "quality", 30
        ).count()
        == 30
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.toxicity_scores, 5, 0),
        (queries.quality_scores, 5, 0),
        (queries.predicted_languages, 4, 2),
    ],
)
def test_results_are_independent_of_source_and_held_out_labels(
    spark, small_archive, tmp_path, query, folds, fold
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    docs = table(small_archive, "documents")
    labels = table(small_archive, "labels")
    docs.loc[docs.doc_id.map(is_held_out), "lang"] = "xx"
    labels.loc[labels.doc_id.map(is_held_out), ["quality", "toxic"]] ^= 1
    docs.assign(source="other").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    original = query(spark, small_archive).toArrow()
    assert original["held_out"].to_pylist() == list(
        map(is_held_out, original["doc_id"].to_pylist())
    )
    assert_same_rows(query(spark, str(tmp_path)), original)
