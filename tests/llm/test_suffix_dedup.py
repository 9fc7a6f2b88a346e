"""Tests for the longest-common-prefix (LCP) merge sort and byte-level substring deduplication."""

import hashlib
import os
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import string_merge, suffix_dedup
from isotherm.llm.documents import select_keyed_texts
from isotherm.llm.queries import repeated_bytes
from isotherm.llm.string_merge import (
    front_code,
    merge_runs,
    decode_run,
    subset_prefix_lengths,
)
from isotherm.llm.suffix_dedup import BucketPartitioner, remove_repeated_bytes
from isotherm.llm.words import common_prefix
from tests.llm import brute_force
from tests.llm.building import (
    read_archived_texts,
    collect_by_doc_id,
    corpus,
    make_overlapping_texts,
    text,
)


def encode_and_merge_runs(runs: list[list[bytes]]) -> list[tuple]:
    return list(
        merge_runs([decode_run(front_code(sorted(run)), sorted(run)) for run in runs])
    )


def assert_matches_brute_force(spark, texts, length, **options):
    actual = collect_by_doc_id(
        remove_repeated_bytes(corpus(spark, texts), length, **options),
        "kept_bytes",
        "spans",
    )
    expected = brute_force.remove_repeated_substrings(texts, length)
    assert [(actual[n][0], len(actual[n][1])) for n in range(len(texts))] == expected


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.text("ab\x00", max_size=7).map(str.encode)), max_size=11))
def test_merge_returns_sorted_keys_with_lcp_lengths(runs):
    keys = sorted(key for run in runs for key in run)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *keys])]
    assert encode_and_merge_runs(runs) == list(zip(lcp_lengths, keys, keys))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("ab", max_size=7).map(str.encode), min_size=1), st.data())
def test_subset_prefix_lengths_match_recomputed_values(run, data):
    lcp_lengths, keys, _ = zip(*encode_and_merge_runs([run]))
    selected_ranks = sorted(
        data.draw(st.sets(st.integers(0, len(keys) - 1), min_size=1))
    )
    subset = [keys[rank] for rank in selected_ranks]
    assert front_code(
        subset, subset_prefix_lengths(np.array(lcp_lengths), selected_ranks)
    ) == front_code(subset)


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        sorted(b"x" * 500 + text((run, n), 3).encode() for n in range(40))
        for run in range(7)
    ]
    decoded_runs = [list(decode_run(front_code(run), run)) for run in runs]
    matched_lengths = []

    def common_prefix_spy(left, right, known_length):
        matched_lengths.append(common_prefix(left, right, known_length) - known_length)
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(
        lcp for lcp, _, _ in merge_runs(list(map(iter, decoded_runs)))
    )
    assert sum(matched_lengths) == merged_lcp_total - sum(
        lcp for run in decoded_runs for lcp, _, _ in run
    )


@pytest.mark.parametrize("length", [1, 9, 200])
def test_overlapping_repeats_match_brute_force(spark, length):
    texts = make_overlapping_texts(
        length, 90, [text(seed, length // 2 + 2) for seed in range(25)]
    )
    assert_matches_brute_force(
        spark, [*texts, "ab" * 300, "é" * 101, None, ""], length, bucket_suffixes=50
    )


@pytest.mark.parametrize(("length", "fan_out"), [(9, 3), (200, 6)])
def test_multi_level_shuffle_matches_brute_force(spark, length, fan_out):
    texts = make_overlapping_texts(
        length, 60, [text(seed, length // 2 + 2) for seed in range(25)]
    )
    padded_passages = [
        f"{text(n, 1)} {text('passage', 26)} {text(-n, 1)}" for n in range(1, 20)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, *texts[:9], *padded_passages, None],
        length,
        bucket_suffixes=200,
        fan_out=fan_out,
    )


@pytest.mark.parametrize(
    ("count", "widths"), [(1, [1]), (10, [1]), (11, [4, 1]), (1000, [100, 10, 1])]
)
def test_shuffle_uses_minimum_levels_for_fan_out(count, widths):
    assert BucketPartitioner([], count, frozenset(), count).group_widths(10) == widths


def test_intermediate_merge_reduces_cross_partition_duplicates_regardless_of_row_order():
    partitioner = BucketPartitioner([], 16, frozenset(), 16)
    duplicate_text = text("copied", 60)

    def simulate_shuffle(rows) -> list[pa.RecordBatch]:
        rows_by_task = defaultdict(list)
        for row in rows:
            rows_by_task[row[0]].append(row)
        return [
            pa.record_batch(list(zip(*task_rows)), names=list("tsbp"))
            for task_rows in rows_by_task.values()
        ]

    def shuffle_and_merge(rows) -> set[tuple]:
        return {
            row
            for batch in simulate_shuffle(rows)
            for row in suffix_dedup._merge_and_repartition_runs([batch], partitioner, 1)
        }

    input_batches = [
        pa.record_batch({"id": [n], "digest": [0], "text": [duplicate_text]})
        for n in range(200)
    ]
    map_output = [
        row
        for batch in input_batches
        for row in suffix_dedup._build_sorted_runs(batch, 200, partitioner, 4)
    ]
    assert max(map(len, simulate_shuffle(map_output))) < 100
    assert (
        max(
            map(
                len,
                simulate_shuffle(
                    row for row in shuffle_and_merge(map_output) if row[1]
                ),
            )
        )
        <= 4
    )
    assert shuffle_and_merge(map_output) == shuffle_and_merge(reversed(map_output))


def test_retried_task_emits_same_runs_regardless_of_input_order(spark):
    texts = [(n, text(n % 3, 60)) for n in range(9)]
    partitioner = BucketPartitioner([], 4, frozenset(), 4)

    def collect_shuffled_runs(rows) -> set[tuple]:
        docs = corpus(spark, dict(rows), tasks=1)
        return set(
            map(
                tuple,
                suffix_dedup._shuffle_runs(
                    select_keyed_texts(docs), 200, partitioner, 4
                ).collect(),
            )
        )

    assert (
        collect_shuffled_runs(texts) == collect_shuffled_runs(reversed(texts)) != set()
    )


def test_repeats_must_meet_min_length_and_cannot_span_documents(spark):
    long_repeat, short_repeat, split_repeat = (
        text(seed, 60).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"<{long_repeat[:200]}>",
        f"[{long_repeat[:200]}]",
        f"<{short_repeat[:199]}>",
        f"[{short_repeat[:199]}]",
    ]
    texts += [
        split_repeat[:150],
        split_repeat[151:300],
        split_repeat[:150] + "\n" + split_repeat[151:300],
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_bytes(corpus(spark, texts, tasks=1)), "n_removed"
    )
    assert removed_counts == dict(enumerate([200, 200, 0, 0, 0, 0, 0]))


def test_spreads_skewed_passage_across_buckets(spark, monkeypatch):
    passage, partitioners = text("passage", 28), []
    texts = [f"{text(n, 1)} {passage} {text(-n, 1)}" for n in range(1, 400)]
    plan_buckets = suffix_dedup._plan_buckets
    monkeypatch.setattr(
        suffix_dedup,
        "_plan_buckets",
        lambda *args: partitioners.append(plan_buckets(*args)) or partitioners[0],
    )
    assert_matches_brute_force(
        spark, texts, len(passage.encode()) + 6, bucket_suffixes=50
    )
    assert partitioners[0].crowded


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    deduped_df = remove_repeated_bytes(corpus(spark, ["xé12345", "yũ12345"]), 6)
    assert collect_by_doc_id(deduped_df, "kept_bytes", "kept_text") == {
        0: (b"x\xc3", "x"),
        1: (b"y\xc5", "y"),
    }


def test_archive_results_match_brute_force(spark, small_archive):
    texts = read_archived_texts(small_archive)
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, n_spans) in zip(
            texts.items(),
            brute_force.remove_repeated_substrings(list(texts.values()), 200),
        )
    }
    assert (
        collect_by_doc_id(
            repeated_bytes(spark, small_archive),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
