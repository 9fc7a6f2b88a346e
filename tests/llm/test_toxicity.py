"""Tests for the toxicity model's clause grammar and learned lexicon. The abusive sentences are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm.grammar import Arc, Token, Transducer
from isotherm.llm.queries import toxicity_scores
from isotherm.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from isotherm.runtime.frames import create_small_df
from tests.llm.building import (
    LABELS_SCHEMA,
    collect_by_doc_id,
    corpus,
    prose,
    table,
    text,
)

MODEL = ToxicityModel({"idiot": 1.6, "nitwi+": 1.6})


def score(sentence: str) -> float:
    return MODEL.score(pa.array([sentence]))[0][0]


def test_composition_matches_running_transducers_sequentially():
    first = Transducer.of(
        0,
        lambda state, token: Arc(
            (state + token) % 3, Token((token + state) % 5), 1.0 + state
        ),
    )
    second = Transducer.of(
        0, lambda state, token: Arc(token % 2, token, 0.5 + state + token)
    )
    composed = first.compose(second)
    for tokens in product(range(4), repeat=4):
        first_state, second_state, expected = 0, 0, 0.0
        for token in tokens:
            first_state, output_token, first_weight = first.arcs[first_state][token]
            second_state, _, second_weight = second.arcs[second_state][output_token]
            expected += first_weight * second_weight
        assert composed.score(tokens, [1.0] * 4) == expected


@pytest.mark.parametrize(
    "sentence",
    [
        "You are an IDIOT!",
        "what nitwits",
        "I'll kill you",
        "Kill yourself.",
        "It is not. Idiot.",
        "Not now, idiot",
    ],
)
def test_insults_and_threats_are_toxic(sentence):
    assert score(sentence) > 0.5


@pytest.mark.parametrize(
    "sentence",
    [
        "You are not an idiot",
        "You aren’t such an idiot",
        'She said "you are an idiot" and left',
        "I will never hurt you",
        "He shouted I will kill you",
        "I will kill the process",
        "These shoes hurt him",
        "An idiomatic nitwi",
        "",
    ],
)
def test_negation_reported_speech_and_benign_uses_are_not_toxic(sentence):
    assert score(sentence) < 0.5


def test_targets_and_intensifiers_raise_score_only_within_their_clause():
    assert (
        score("you are a total idiot")
        > score("you are an idiot")
        > score("it is an idiot")
    )
    assert score("You. An idiot") == score("He said. Idiot") == score("Oh, an idiot")


def test_learns_toxic_stems_of_unknown_language_but_not_cooccurring_words(spark):
    def make_toxic_text(n: int) -> str:
        return " ".join(
            [
                text(n, 30),
                *(f"grax{suffix}" for suffix in prose(-n, 2)),
                "forum" * (n % 10 == 0),
            ]
        )

    texts = [make_toxic_text(n) if n % 5 == 0 else text(n, 30) for n in range(300)]
    labels = create_small_df(
        spark, [(n, 1, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity(corpus(spark, texts), labels)
    unseen_texts = [
        make_toxic_text(1_001),
        text(1_002, 30),
        f"{text(1_003, 30)} forum",
        "they are not graxish graxers",
    ]
    scores = collect_by_doc_id(
        score_toxicity(corpus(spark, unseen_texts), model), "score"
    )
    assert [scores[n] >= 0.5 for n in range(4)] == [True, False, False, False]


def test_calibration_converges_to_optimum_over_all_labelled_texts(spark):
    texts = [f"{n} {'well ' * (n % 7)}{'idiot ' * (n % 3)}" for n in range(25_000)]
    is_toxic = [int(n % 11 <= 4 * (n % 3)) for n in range(len(texts))]
    labels = create_small_df(spark, enumerate(is_toxic), "doc_id long, toxic int")
    model = fit_toxicity(corpus(spark, texts), labels)
    evidence, _, n_words = model.read_clauses(pa.array(texts))
    features = np.array([np.ones(len(texts)), np.log1p(evidence), np.log1p(n_words)])
    gradient = features @ (is_toxic - model.score(pa.array(texts))[0])
    np.testing.assert_allclose(
        gradient, np.subtract(model.calibration, MODEL.calibration), atol=0.05
    )


def test_classifies_held_out_archive_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_pdf = (
        toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "labels"))
        .query("held_out")
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01
