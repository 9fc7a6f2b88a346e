"""Language-agnostic text quality signals that distinguish prose from lists, spam and boilerplate."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isotherm.llm.words import WHITE_SPACE, Words, as_bytes, ngram_hashes, mix64

REPEAT_WINDOW = 8

_SHORT_WORD_BYTES = 3

# Byte values included in each count. Non-ASCII characters are counted by their leading UTF-8 byte.
_COUNTED_BYTES = {
    "word_chars": [
        byte
        for byte in range(256)
        if byte not in WHITE_SPACE and not 0x80 <= byte < 0xC0
    ],
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}

# The (numerator, denominator) counts of each ratio. All ratios range from 0 to 1.
RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "stops": ("n_stops", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "words_per_char": ("n_words", "word_chars"),
    "lines_per_word": ("n_lines", "n_words"),
}


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _in_repeated_window(words: Words, salted_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    window_hashes = ngram_hashes(salted_hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(window_hashes)
    duplicates = np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    starts = np.flatnonzero(
        pc.is_in(pa.array(window_hashes), pa.array(duplicates)).to_numpy(
            zero_copy_only=False
        )
    )
    is_covered = np.zeros(len(salted_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def compute_signal_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts referenced by `RATIOS`, with one value per text."""
    contents = as_bytes(texts)
    words = Words(contents)
    histogram = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in contents]
    )
    counts = {
        name: histogram[:, list(values)].sum(axis=1)
        for name, values in _COUNTED_BYTES.items()
    }
    counts["n_lines"], counts["n_dup_lines"] = np.array(
        [_line_counts(text) for text in contents]
    ).T.copy()

    # Salt hashes with the text index so words only match within a text and windows spanning two texts never match.
    salted_hashes = words.hashes ^ mix64(np.arange(len(contents)))[words.owners]
    sorted_keys = np.sort(words.owners.astype(np.uint64) << 48 | words.hashes >> 16)
    return counts | {
        "n_words": words.counts,
        "n_repeat_words": words.count_by_text(
            _in_repeated_window(words, salted_hashes)
        ),
        "n_doubled_words": words.count_by_text(
            np.flatnonzero(salted_hashes[1:] == salted_hashes[:-1])
        ),
        "n_short_words": words.count_by_text(words.lengths <= _SHORT_WORD_BYTES),
        "n_distinct_words": words.counts
        - words.count_by_text(np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])),
    }


def share(counts: dict[str, np.ndarray], name: str) -> np.ndarray:
    """Compute the named ratio from `RATIOS`, returning 0 where the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return counts[numerator] / np.maximum(counts[denominator], 1)
