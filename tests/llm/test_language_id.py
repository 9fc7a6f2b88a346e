"""Tests for language identification with error-correcting output codes, using synthetic languages."""

import random
import string

import numpy as np
import pytest

from isotherm.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from isotherm.llm.queries import predicted_languages
from isotherm.runtime.frames import create_small_df
from tests.llm.building import collect_by_doc_id, corpus, prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def make_language_text(language: int, seed: int, n_words: int) -> str:
    rng = random.Random(language)
    syllables = ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(20)]
    return " ".join(prose(seed, n_words, syllables))


def hamming_distances(codewords: np.ndarray) -> np.ndarray:
    return (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(len(codewords), 1)
    ]


@pytest.mark.parametrize(
    ("languages", "least"), [(2, 1), (4, 4), (7, 32), (8, 28), (150, 15)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least):
    assert hamming_distances(build_codewords(languages)).min() >= least


def test_decode_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(5)
    uniform_model = LanguageModel(
        list("abcde"), codewords, np.empty(0), np.full(codewords.shape, 1 / 15)
    )
    assert uniform_model.decode(codewords * np.where(np.arange(15) < 3, -1, 1)).argmax(
        axis=1
    ).tolist() == [0, 1, 2, 3, 4]

    flipped_indices = np.flatnonzero(codewords[0] != codewords[1])[:5]
    bits = codewords[:1].copy()
    reliability = uniform_model.reliability.copy()
    bits[0, flipped_indices] *= -1
    reliability[0], reliability[0, flipped_indices] = 1 / 10, 0
    assert uniform_model.decode(bits).argmax() != 0
    assert (
        LanguageModel(
            uniform_model.languages, codewords, uniform_model.weights, reliability
        )
        .decode(bits)
        .argmax()
        == 0
    )


def test_identifies_imbalanced_languages_and_flags_mixed_text_as_ambiguous(spark):
    languages = [0] * 2_000 + list(range(12)) * 25
    docs = create_small_df(
        spark,
        [
            (n, make_language_text(lang, n, 40), f"l{lang}")
            for n, lang in enumerate(languages)
        ],
        DOCUMENTS_SCHEMA,
    )
    unseen_texts = [make_language_text(lang, -1, 15) for lang in range(12)] + [
        f"{make_language_text(1, -1, 60)} {make_language_text(2, -1, 60)}"
    ]
    model = fit_language_model(docs, texts_per_language=50)
    predictions = collect_by_doc_id(
        identify_languages(corpus(spark, unseen_texts), model), "lang_pred", "ambiguous"
    )
    assert predictions.pop(12) in [("l1", True), ("l2", True)]
    assert predictions == {lang: (f"l{lang}", False) for lang in range(12)}


def test_single_language_model_labels_any_text_containing_a_letter(spark):
    model = fit_language_model(
        create_small_df(
            spark, [(0, "abc", "x"), (1, "def", None), (2, "12", "y")], DOCUMENTS_SCHEMA
        )
    )
    predictions = collect_by_doc_id(
        identify_languages(corpus(spark, ["語", "12 ½ _ 😀", None]), model),
        "lang_pred",
        "score",
    )
    assert predictions == {0: ("x", 1), 1: ("und", 0), 2: ("und", 0)}


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_small_df(
                spark, [(n, "abc", str(n)) for n in range(3)], DOCUMENTS_SCHEMA
            ),
            max_languages=2,
        )


def test_identifies_languages_of_held_out_archive_documents(spark, archive):
    held_out_pdf = (
        predicted_languages(spark, archive)
        .toPandas()
        .merge(table(archive, "documents"))
        .query("held_out")
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.99
    assert held_out_pdf.score.between(0, 1).all()
