"""Front coding of sorted byte string runs, and a loser tree merge that uses longest common prefix (LCP) lengths."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from isotherm.llm.words import common_prefix, cumulative_offsets

# (LCP length with the previous key, key, payload)
type Entry[T] = tuple[int, bytes, T]

_EXHAUSTED = (-1, b"", None)


def compress(content: bytes) -> bytes:
    return zstandard.compress(content, 1)


def pack_strings(strings: Sequence[bytes]) -> bytes:
    header = np.array([len(strings), *map(len, strings)], np.uint32)
    return compress(b"".join([header.tobytes(), *strings]))


def unpack_strings(packed: bytes) -> Iterator[bytes]:
    content = zstandard.decompress(packed)
    count = int(np.frombuffer(content, np.uint32, 1)[0])
    offsets = cumulative_offsets(np.frombuffer(content, np.uint32, count, 4)) + 4 * (
        count + 1
    )
    return (content[start:end] for start, end in pairwise(offsets.tolist()))


def front_code(keys: Sequence[bytes], shared: Sequence[int] | None = None) -> bytes:
    """Encode each sorted key as its LCP length with the previous key (`shared`) and its remaining bytes."""
    if shared is None:
        shared = [
            common_prefix(previous, key) for previous, key in pairwise([b"", *keys])
        ]
    return pack_strings(
        [
            np.array(shared, np.uint32).tobytes(),
            *(key[lcp:] for key, lcp in zip(keys, shared)),
        ]
    )


def subset_prefix_lengths(shared: np.ndarray, indices: Sequence[int]) -> list[int]:
    """Derive the LCP lengths for a subset of a run from the run's LCP array, without reading any keys."""
    return [
        0,
        *np.minimum.reduceat(
            shared[1 : indices[-1] + 1], np.array(indices[:-1], int)
        ).tolist(),
    ]


def decode_run[T](encoded: bytes, payloads: Iterable[T]) -> Iterator[Entry[T]]:
    """Decode a front-coded run. Entries include their LCP lengths so the merge need not recompute them."""
    suffixes = unpack_strings(encoded)
    key = b""
    for lcp, suffix, payload in zip(
        np.frombuffer(next(suffixes), np.uint32).tolist(), suffixes, payloads
    ):
        key = key[:lcp] + suffix
        yield lcp, key, payload


def merge_runs[T](runs: Sequence[Iterator[Entry[T]]]) -> Iterator[Entry[T]]:
    """Merge sorted runs into one, yielding each entry with its LCP length relative to the previous output key.

    Each tree node stores the run that lost there, and `lcps` holds the LCP length between that run's key and the key
    that beat it. Along the last winner's path these lengths all refer to the same key, so the longer LCP wins
    without reading any bytes. Only ties need a key comparison, which starts after the known common prefix.
    """
    if not runs:
        return
    n_runs = len(runs)
    lcps, keys, payloads = (
        list(column) for column in zip(*(next(run, _EXHAUSTED) for run in runs))
    )
    losers: list[int | None] = [None] * n_runs

    def sift_up(run: int) -> int | None:
        """Sift a run's key up the tree and return the winner. During initialisation, stop at the first empty node."""
        node = (run + n_runs) >> 1
        lcp = lcps[run]
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = run
                return None
            if lcps[opponent] > lcp:
                losers[node], run, lcp = run, opponent, lcps[opponent]
            elif lcps[opponent] == lcp >= 0:
                pair_lcp = common_prefix(keys[run], keys[opponent], lcp)
                if (
                    keys[opponent][pair_lcp : pair_lcp + 1]
                    < keys[run][pair_lcp : pair_lcp + 1]
                ):
                    losers[node], run = run, opponent
                lcps[losers[node]] = pair_lcp
            node >>= 1
        return run

    *_, winner = map(sift_up, range(n_runs))
    while lcps[winner] >= 0:
        yield lcps[winner], keys[winner], payloads[winner]
        lcps[winner], keys[winner], payloads[winner] = next(runs[winner], _EXHAUSTED)
        winner = sift_up(winner)
