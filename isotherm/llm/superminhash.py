"""Shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from itertools import pairwise

import numpy as np

from isotherm.llm.words import Words, ngram_hashes, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words becomes a single shingle. A text with no words has no shingles.
    """
    words = Words([text.lower() for text in texts])
    shingles = ngram_hashes(words.hashes, shingle_size)
    hash_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            hash_sets.append(ngram_hashes(words.hashes[start:end], max(1, end - start)))
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            hash_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return hash_sets


def slots_at_rank(keys: np.ndarray, rank: int, n_slots: int) -> np.ndarray:
    """Return the slot at position `rank` in each element's permutation of `n_slots` slots.

    The permutation alternates keyed affine maps with xorshifts, all bijective when `n_slots` is a power of two.
    Unlike a Fisher-Yates shuffle, it needs no per-element table. `keys` holds 16-bit values with shape (4, n_elements).
    """
    mask = np.uint16(n_slots - 1)
    shift = n_slots.bit_length() // 2
    slots = (np.uint16(rank) * (keys[0] | 1) + keys[1]) & mask
    slots ^= slots >> shift
    slots = (slots * (keys[2] | 1) + keys[3]) & mask
    return slots ^ (slots >> shift)


def compute_signatures(hash_sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of length `n_slots` for each set, one per row.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element's candidate value for a slot is a distinct rank plus a random fraction. This reduces variance by
    keeping one element from being the minimum in many slots by chance. Ranks are processed in ascending order, so a
    set is complete once all its slots are filled.
    """
    if not 2 <= n_slots <= 1 << 16 or n_slots & (n_slots - 1):
        raise ValueError("the signature size must be a power of two from 2 to 65536")
    signatures = np.full((len(hash_sets), n_slots), _EMPTY_SLOT, np.uint64)
    set_sizes = np.array([len(elements) for elements in hash_sets])
    active_sets = np.flatnonzero(set_sizes)
    elements = np.concatenate(hash_sets)
    keys = mix64(elements).view(np.uint16).reshape(-1, 4).T.copy()
    row_offsets = np.repeat(np.arange(len(hash_sets)) * n_slots, set_sizes)
    for rank, multiplier in enumerate(mix64(np.arange(1, n_slots + 1)) | 1):
        candidates = (elements * multiplier >> 17) | np.uint64(rank << 47)
        np.minimum.at(
            signatures.reshape(-1),
            row_offsets + slots_at_rank(keys, rank, n_slots),
            candidates,
        )
        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            active_idx = np.flatnonzero(
                np.repeat(has_empty_slot, set_sizes[active_sets])
            )
            elements, keys, row_offsets = (
                elements[active_idx],
                keys.take(active_idx, axis=1),
                row_offsets[active_idx],
            )
            active_sets = active_sets[has_empty_slot]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands of consecutive slots and hash each band to a 64-bit key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix64(keys ^ slot_values)
    return keys.view(np.int64)
