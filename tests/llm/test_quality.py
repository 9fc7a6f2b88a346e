"""Tests for quality signals, rules with certified cutoffs, and the additive classifier. Spam samples are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm.additive_model import BoostingConfig, fit_additive_model
from isotherm.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    binomial_cdf,
    select_certified_level,
)
from isotherm.llm.queries import quality_scores, quality_verdicts
from isotherm.llm.signals import compute_signal_counts
from isotherm.runtime.frames import create_small_df
from tests.llm import brute_force
from tests.llm.building import (
    LABELS_SCHEMA,
    read_archived_texts,
    collect_by_doc_id,
    prose,
    table,
    text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a a a a ", "b ", "é#", "<|>", "\n", "\r\n", " \n", "\xa0", "😀"]
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_signal_counts_match_brute_force(texts):
    counts = compute_signal_counts(pa.array(texts, pa.string()))
    actual = [
        {name: counts[name][i] for name in COUNT_COLUMNS} for i in range(len(texts))
    ]
    assert actual == [brute_force.quality_counts(text) for text in texts]


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 200), (40, 1_000), (7, 7)]
)
def test_binomial_cdf_matches_direct_sum(successes, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected, rel=1e-9)


def test_certifying_five_percent_risk_requires_59_error_free_examples():
    bad_counts = np.array([0, 9, 0])
    assert [
        select_certified_level(np.array([0, 0, n_good]), bad_counts, 0.05, 0.05)
        for n_good in (58, 59)
    ] == [0, 1]


def test_selected_level_has_bounded_risk_violation_rate():
    """Each level rejects another 1% of good documents and enough bad ones that stricter levels are always preferred."""
    probabilities = [0, *[0.01] * 20, 0.8]
    bad_counts = np.array([0, *[1_000] * 20, 0])
    holdouts = np.random.default_rng(0).multinomial(600, probabilities, 500)
    risks = (
        np.array(
            [
                select_certified_level(good_counts, bad_counts, 0.095, 0.1)
                for good_counts in holdouts
            ]
        )
        / 100
    )
    assert (risks > 0.095).mean() <= 0.1
    assert np.median(risks) >= 0.07


def test_certifies_cutoffs_per_stratum(spark):
    def make_symbol_text(seed: int, interval: int) -> str:
        return " ".join(
            word + "#" * (pos % interval == 0)
            for pos, word in enumerate(prose(seed, 60))
        )

    doc_specs = [("prose", 1, 60), ("prose", 0, 4), ("code", 1, 4), ("code", 0, 1)]
    rows = [(n, *doc_specs[n % 4]) for n in range(800)] + [
        (800 + n, "rare", *doc_specs[n % 2][1:]) for n in range(40)
    ]
    unlabelled_rows = [
        (1_000 + n, make_symbol_text(1_000, 4), lang)
        for n, lang in enumerate(["prose", "code", "rare", "unseen", None])
    ]
    docs = create_small_df(
        spark,
        [(n, make_symbol_text(n, interval), lang) for n, lang, _, interval in rows]
        + unlabelled_rows,
        DOCUMENTS_SCHEMA,
    )
    result = apply_quality_rules(
        docs,
        create_small_df(
            spark, [(n, label, 0) for n, _, label, _ in rows], LABELS_SCHEMA
        ),
    )
    kept_by_doc = collect_by_doc_id(result.documents, "kept")
    assert [kept_by_doc[n] for n, _, _ in unlabelled_rows] == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert all(kept_by_doc[n] == label for n, lang, label, _ in rows if lang != "rare")
    assert {row.stratum: row.level > 0 for row in result.cutoffs.collect()} == {
        "prose": 1,
        "code": 1,
        "rare": 0,
    }


def test_base_rule_boundaries(spark):
    repeated_passage = text("twice", 15)
    texts = [
        text(0, 19),
        text(1, 20),
        f"{repeated_passage} {text(2, 70)} {repeated_passage}",
        f"{repeated_passage} {text(3, 69)} {repeated_passage}",
    ]
    docs = create_small_df(
        spark, [(n, content, "en") for n, content in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    verdicts_df = apply_quality_rules(
        docs, create_small_df(spark, [], LABELS_SCHEMA)
    ).documents
    assert collect_by_doc_id(verdicts_df, "base_failed", "kept") == {
        0: (1, 0),
        1: (0, 1),
        2: (0, 1),
        3: (1, 0),
    }


def test_archive_counts_match_brute_force_and_rules_keep_good_documents(spark, archive):
    verdicts_pdf = quality_verdicts(spark, archive).toPandas()
    expected = {
        doc_id: brute_force.quality_counts(text)
        for doc_id, text in read_archived_texts(archive).items()
    }
    assert (
        verdicts_pdf.set_index("doc_id")[list(COUNT_COLUMNS)].to_dict("index")
        == expected
    )
    retention_rates = (
        verdicts_pdf.merge(table(archive, "labels"))
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.6


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).random((3_000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)
    accuracies = []
    for n_pairs in (0, 1):
        model = fit_additive_model(
            features[:2_000], labels[:2_000], BoostingConfig(pairs=n_pairs)
        )
        accuracies.append(
            ((model.probability(features[2_000:]) > 0.5) == labels[2_000:]).mean()
        )
    assert model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 < 0.95 < accuracies[1]


def test_additive_model_fits_non_monotonic_effect_and_ignores_irrelevant_feature():
    features = np.random.default_rng(0).random((2_000, 2))
    model = fit_additive_model(
        features,
        (abs(features[:, 0] - 0.5) < 0.2).astype(float),
        BoostingConfig(pairs=0),
    )
    assert (
        model.probability(np.array([[-9, 0.5], [0.1, 0.5], [0.5, 0.5], [0.9, 0.5]]))
        > 0.5
    ).tolist() == [0, 0, 1, 0]
    assert model.terms[1].table.std() < 0.1 * model.terms[0].table.std()


def test_classifies_held_out_archive_documents(spark, archive):
    held_out_pdf = (
        quality_scores(spark, archive)
        .toPandas()
        .merge(table(archive, "labels"))
        .query("held_out")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9
