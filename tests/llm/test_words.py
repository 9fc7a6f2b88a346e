"""Tests for word splitting, hashing and winnowing."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm.tasks import slice_by_bytes
from isotherm.llm.words import (
    Words,
    as_bytes,
    common_prefix,
    normalise_texts,
    cumulative_offsets,
    winnow,
)
from tests.llm import brute_force

ALPHABET = " \t\n\x0b\x0c\r\x00\x1c\x85\xa0abcdefghijklé😀"
TEXTS = st.lists(st.none() | st.text(ALPHABET, max_size=90), min_size=1, max_size=6)


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_words_split_only_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(as_bytes(pa.array(texts, pa.string())))
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    variants = [
        b"a" * pos + b"b" + b"a" * (length - pos - 1)
        for length in range(1, 70)
        for pos in range(length)
    ]
    assert len(set(Words(variants).hashes)) == len(variants)


def test_normalisation_lowercases_and_strips_punctuation_but_keeps_clause_boundaries():
    (text,) = normalise_texts(pa.array(["“ÉTÉ”—it's HOT! ¿Sí?"]))
    assert [line.split() for line in text.decode().split("\n")] == [
        ["été", "it", "s", "hot"],
        ["sí"],
        [],
    ]


def test_winnow_selects_one_anchor_per_window_at_same_offset_for_equal_windows():
    values = np.random.default_rng(1).integers(0, 2, 150_000, np.uint8)
    bounds = cumulative_offsets([5, 0, 70_000, 12, 79_983])
    batches = winnow(values, bounds[:-1], bounds[1:], gram=4, window=12)
    anchors = [
        anchor for batch in batches for anchor in zip(batch.first, batch.at, batch.end)
    ]
    window_anchors = [
        (start, pos) for first, pos, end in anchors for start in range(first, end - 11)
    ]
    assert [start for start, _ in window_anchors] == [
        pos for low, high in pairwise(bounds) for pos in range(low, high - 11)
    ]
    window_offsets = {
        (values[start : start + 12].tobytes(), pos - start)
        for start, pos in window_anchors
    }
    assert len(window_offsets) == len(dict(window_offsets))


@settings(deadline=None, derandomize=True)
@given(st.binary(), st.binary(), st.binary())
def test_common_prefix_length_with_and_without_known_prefix(prefix, left, right):
    expected = len(prefix) + len(os.path.commonprefix([left, right]))
    assert common_prefix(prefix + left, prefix + right) == expected
    assert common_prefix(prefix + left, prefix + right, len(prefix)) == expected


def test_slices_keep_texts_intact_and_respect_byte_and_row_limits():
    texts = pa.array(["x" * 30_000, None, *["y" * 3_000] * 9, *[""] * 50])
    batches = [
        texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 10_000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(
        len(batch) <= 10 and sum(len(text or "") for text in batch[:-1]) <= 10_000
        for batch in batches
    )
