"""Tests for SuperMinHash signatures, union-find and near-duplicate grouping."""

import random

import numpy as np
import pytest

from isotherm.llm import near_dedup
from isotherm.llm.components import connected_components
from isotherm.llm.documents import scratch_tables
from isotherm.llm.near_dedup import NearDedupConfig, group_near_duplicates
from isotherm.llm.queries import near_duplicate_groups
from isotherm.llm.superminhash import band_keys, compute_signatures, slots_at_rank
from isotherm.plans.catalogue import get_plan_sql
from isotherm.runtime.frames import create_small_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.building import read_archived_texts, collect_by_doc_id, corpus, prose


def make_signature_pairs(
    n_pairs: int, shared: int, own: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    elements = np.random.default_rng(7).integers(
        0, 2**64, (n_pairs, shared + 2 * own), np.uint64
    )
    return compute_signatures(list(elements[:, own:]), size), compute_signatures(
        list(elements[:, :-own]), size
    )


def apply_word_edits(words: list[str], n_edits: int, seed) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"{word}{seed}" if pos in positions else word for pos, word in enumerate(words)
    )


def test_slot_ranking_is_a_permutation_for_each_element():
    keys = np.random.default_rng(0).integers(0, 2**16, (4, 300), np.uint16)
    slots = np.array([slots_at_rank(keys, rank, 512) for rank in range(512)])
    assert (np.sort(slots, axis=0) == np.arange(512)[:, None]).all()


def test_signature_with_early_stopping_equals_minimum_of_element_signatures():
    elements = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    element_signatures = compute_signatures(list(elements[:, None]), 64)
    assert (
        compute_signatures([elements, elements[:5]], 64)
        == [element_signatures.min(axis=0), element_signatures[:5].min(axis=0)]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_signature_pairs(3_000, shared=40, own=20, size=128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("own", [1, 30])
def test_pairs_at_similarity_threshold_share_an_lsh_band(own):
    left, right = (
        band_keys(signatures, 64)
        for signatures in make_signature_pairs(3_000, 8 * own, own, 512)
    )
    assert (left == right).any(axis=1).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(400, 600))]
    edges += [rng.sample(range(1_000, 1_400), 2) for _ in range(250)]
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark, "test") as store:
        edges_df = create_small_df(
            spark, [(max(edge), min(edge)) for edge in edges], "id long, parent long"
        )
        roots = dict(connected_components(edges_df, store).collect())
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_similarity_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    words = prose(1, 102)
    texts = [" ".join(words[:101]), " ".join(words[:81]), " ".join(words[21:102])]
    texts += ["One", " oNE\n", "É", "é", "a b", "b a"]
    groups_df = group_near_duplicates(
        corpus(spark, texts), NearDedupConfig(shingle_words=2)
    )
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id") == dict(
        enumerate(
            [(100, 0), (80, 0), (80, 2), (1, 3), (1, 3), (1, 5), (1, 6), (1, 7), (1, 8)]
        )
    )


@pytest.mark.parametrize("block_size", [4, 512])
def test_sparsely_connected_groups_match_brute_force_regardless_of_block_size(
    spark, block_size
):
    variants = [apply_word_edits(prose(n % 3, 150), n % 11, n) for n in range(240)]
    texts = dict(zip(random.Random(1).sample(range(-500, 500), 240), variants))
    groups_df = group_near_duplicates(
        corpus(spark, texts), NearDedupConfig(3, block_size=block_size)
    )
    expected = brute_force.near_duplicate_groups(texts, 3)
    assert 3 < len(set(expected.values())) < 200
    assert collect_by_doc_id(groups_df, "component_id") == expected


def test_large_near_duplicate_group_uses_bounded_tiles_and_linear_work(
    spark, monkeypatch
):
    original_verify = near_dedup._verify
    tile_sizes = []

    def verify_spy(tiles, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    texts = [apply_word_edits(prose(0, 200), 1, n) for n in range(4_000)]
    assert set(
        collect_by_doc_id(
            group_near_duplicates(corpus(spark, texts)), "component_id"
        ).values()
    ) == {0}
    assert max(tile_sizes) < 700
    assert sum(tile_sizes) < 1.3 * len(texts)


def test_archive_results_match_brute_force_and_sql(spark, archive):
    texts = read_archived_texts(archive)
    expected = {
        doc_id: (len(brute_force.shingles(texts[doc_id], 2)), root, doc_id == root)
        for doc_id, root in brute_force.near_duplicate_groups(texts, 2).items()
    }
    result = near_duplicate_groups(spark, archive)
    assert collect_by_doc_id(result, "n_shingles", "component_id", "kept") == expected
    assert_same_rows(result, run_sql(archive, get_plan_sql(near_duplicate_groups)))
