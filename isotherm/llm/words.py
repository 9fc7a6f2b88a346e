"""Vectorised word splitting and hashing for a batch of texts within a single task."""

import re
import string
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The only word delimiters: ASCII whitespace, matching `bytes.split`.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(),
    "".join("\n" if char in ".!?;" else " " for char in string.punctuation).encode(),
)
# Matches UTF-8 encoded Latin-1 symbols and the General Punctuation and CJK punctuation blocks.
_WIDE_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80\x81].|\xe3\x80.")

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_WINDOWS_PER_CHUNK = 1 << 16


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts, replacing clause-ending punctuation with newlines and other punctuation with spaces."""
    lowered = (
        text.translate(_PUNCTUATION_TO_SPACE) for text in as_bytes(pc.utf8_lower(texts))
    )
    return [
        (
            _WIDE_PUNCTUATION.sub(b" ", text)
            if any(lead in text for lead in b"\xc2\xe2\xe3")
            else text
        )
        for text in lowered
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram by repeatedly doubling the hashed length."""
    if len(values) < ngram_size:
        return np.empty(0, np.uint64)
    unigrams = values.astype(np.uint64, copy=False)
    hashes, length = unigrams, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_HASH_BASE, length, 1 << 64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + unigrams[length:]
            length += 1
    return mix64(hashes)


def cumulative_offsets(sizes) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Words:
    """A flat index of the words in a batch of texts. Text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: list[bytes]):
        self.buffer = b"\n".join([b"", *texts, b" " * 8])
        self._inside = np.frombuffer(self.buffer.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, cumulative_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        first_block = uint64_view[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]
        hashes = mix64(
            first_block + self.lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        )
        pending_idx = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending_idx] - offset
            block = (
                uint64_view[self.starts[pending_idx] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ block)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx, start, length in zip(
            pending_idx, self.starts[pending_idx], self.lengths[pending_idx]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.buffer[start : start + length]
            )
        return hashes

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.buffer, np.uint8)[self._inside]
        offsets = cumulative_offsets(self.lengths)
        return pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def line_bounds(self) -> np.ndarray:
        """Return the index of each line's first word, followed by the total word count. Each text starts a new line."""
        return np.searchsorted(
            self.starts,
            np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == ord("\n")),
        )

    def count_by_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. `selection` is a boolean mask or an array of word indices."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))


class Anchors(NamedTuple):
    """Winnowing fingerprints. The windows that selected the n-gram at position `at` together span `first:end`."""

    text: np.ndarray
    first: np.ndarray
    at: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def winnow(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, gram: int, window: int
) -> Iterator[Anchors]:
    """Select the leftmost minimum-hash n-gram in each sliding window of each text `values[starts[i]:ends[i]]`.

    Selection depends only on the window's contents, so identical windows select the same n-gram at the same offset.
    Each window maps to exactly one anchor. Anchors are yielded in order, in chunks of bounded size.
    """
    for offset in range(0, len(values) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = ngram_hashes(
            values[offset : offset + _WINDOWS_PER_CHUNK + window - 1], gram
        ).view(np.int64)
        minima = _sliding_minimum(
            (hashes & -(1 << 32)) | np.arange(len(hashes)), window - gram + 1
        )
        change_idx = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        pos = minima[np.append(0, change_idx)] & 0xFFFFFFFF
        text_idx = np.searchsorted(starts, offset + pos, side="right") - 1
        first = np.maximum(offset + np.append(0, change_idx), starts[text_idx])
        end = np.minimum(
            offset + np.append(change_idx, len(minima)) + window - 1, ends[text_idx]
        )
        yield Anchors(
            *(
                column[end - first >= window]
                for column in (text_idx, first, offset + pos, end, hashes[pos])
            )
        )


def common_prefix(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the length of the longest common prefix. The first `start` bytes are assumed equal and skipped."""
    end = min(len(left), len(right))
    if start == end or left[start] != right[start]:
        return start
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8


def word_boundaries(text: bytes) -> np.ndarray:
    """Return the byte offsets that split a text into words, each including its trailing whitespace."""
    return np.concatenate([[0], Words([text]).starts[1:] - 1, [len(text)]])
