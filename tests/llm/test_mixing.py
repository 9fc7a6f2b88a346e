"""Tests for quota apportionment and source mixing."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm.apportionment import allocate_capped_shares, sainte_lague
from isotherm.llm.mixing import MixConfig, mix_sources
from isotherm.llm.queries import rotating_weights, source_mix
from isotherm.runtime.frames import create_small_df
from tests.llm import brute_force
from tests.llm.building import read_archived_texts, collect_by_doc_id, text

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
VOTES_AND_CAPS = st.lists(
    st.tuples(st.integers(0, 40), st.integers(0, 30)), min_size=1, max_size=7
)

# Three sources with 6,000, 1,500 and 300 words.
ROWS = [
    (n, text(n, 30), source)
    for n, source in enumerate(["large"] * 200 + ["middle"] * 50 + [None] * 10)
]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(VOTES_AND_CAPS, st.integers(0, 120))
def test_sainte_lague_matches_brute_force_and_is_monotonic_in_seats(
    votes_and_caps, seats
):
    votes, caps = map(np.array, zip(*votes_and_caps))
    allocation = sainte_lague(votes.astype(float), seats, caps)
    assert allocation.tolist() == brute_force.allocate_seats_sequentially(
        votes.tolist(), seats, caps.tolist()
    )
    assert (sainte_lague(votes.astype(float), seats + 1, caps) >= allocation).all()


def test_sainte_lague_scales_to_100_billion_seats():
    allocation = sainte_lague(np.array([1.0, 2.0, 7.0]), 10**11 + 1, np.full(3, 10**12))
    assert allocation.tolist() == [10**10, 2 * 10**10, 7 * 10**10 + 1]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 10_000), st.integers(1, 3)), min_size=1, max_size=9
    )
)
def test_redistributes_excess_over_cap(sources):
    sizes, weights = zip(*sources)
    expected = brute_force.mix_targets(dict(enumerate(sizes)), dict(enumerate(weights)))
    assert allocate_capped_shares(
        sum(sizes), weights, [3 * size for size in sizes]
    ) == pytest.approx(list(expected.values()))


def test_shards_meet_source_quotas_with_fixed_size_text_blocks(spark):
    config = MixConfig(block_words=25, shard_blocks=52)
    mix = mix_sources(
        create_small_df(spark, ROWS, DOCUMENTS_SCHEMA),
        {"large": 1, "middle": 1, None: 1},
        config,
    )
    documents = mix.documents.toPandas().fillna("none")
    excerpts = mix.excerpts.toPandas().fillna("none")
    targets = {"large": 3_450, "middle": 3_450, "none": 900}
    assert documents.groupby("source").target.first().to_dict() == targets
    assert documents.groupby("source").taken.sum().to_dict() == targets
    assert documents.groupby("source").taken.max().to_dict() == {
        "large": 30,
        "middle": 90,
        "none": 90,
    }
    assert documents[documents.source == "middle"].taken.min() == 60

    block_sizes = excerpts.groupby(["shard", "source", "block"]).n_words.sum()
    assert set(block_sizes) == {25}
    block_counts = Counter((shard, source) for shard, source, _ in block_sizes.index)
    assert block_counts == {
        (shard, source): target // 150
        for shard in range(6)
        for source, target in targets.items()
    }
    sampled_words = documents.set_index("doc_id").taken
    assert (
        excerpts.groupby("doc_id").n_words.sum().to_dict()
        == sampled_words[sampled_words > 0].to_dict()
    )
    for row in excerpts.itertuples():
        assert (
            row.text.split()
            == ROWS[row.doc_id][1].split()[row.first_word :][: row.n_words]
        )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def count_sampled_words(rows, n_partitions, seed):
        docs = create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
        return collect_by_doc_id(
            mix_sources(docs, {"large": 1}, MixConfig(share=0.3, seed=seed)).documents,
            "taken",
        )

    baseline = count_sampled_words(ROWS, 1, 0)
    assert sum(baseline.values()) == sum(baseline[n] for n in range(200)) == 2_340
    assert (
        baseline
        == count_sampled_words(ROWS[::-1], 5, 0)
        != count_sampled_words(ROWS, 1, 1)
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "￿", "a", "Z", ""]
    docs = create_small_df(
        spark,
        [(n, text(n, 12), source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    actual = collect_by_doc_id(
        mix_sources(docs, rotating_weights).documents, "target", "taken"
    )
    assert actual == {
        n: (n_words, n_words) for n, n_words in enumerate([18, 12, 6, 18, 12, 6])
    }


def test_rejects_too_many_sources_and_negative_weights(spark):
    docs = create_small_df(spark, ROWS, DOCUMENTS_SCHEMA)
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(docs, rotating_weights, MixConfig(max_sources=2))
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"large": -1})


def test_archive_mix_meets_source_targets(spark, archive):
    mixed_pdf = source_mix(spark, archive).toPandas()
    sizes = {
        doc_id: len(brute_force.words(text))
        for doc_id, text in read_archived_texts(archive).items()
    }
    assert dict(zip(mixed_pdf.doc_id, mixed_pdf["size"])) == sizes
    by_source = mixed_pdf.groupby("source")
    targets = brute_force.mix_targets(
        by_source["size"].sum().to_dict(), rotating_weights(sorted(by_source.groups))
    )
    assert (mixed_pdf.source_size == by_source["size"].transform("sum")).all()
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.01)
    assert (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()
