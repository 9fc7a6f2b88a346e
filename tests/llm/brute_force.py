"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def _coverage_mask(length: int, starts, size: int) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + size] = [True] * size
    return mask


def remove_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Remove repeated substrings and return each text's remaining bytes and number of removed spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window for encoded in encoded_texts for window in windows(encoded, length)
    )
    results = []
    for encoded in encoded_texts:
        starts = (
            start
            for start, window in enumerate(windows(encoded, length))
            if counts[window] > 1
        )
        mask = _coverage_mask(len(encoded), starts, length)
        num_spans = sum(
            current and not previous for previous, current in zip([False, *mask], mask)
        )
        results.append(
            (
                bytes(
                    byte for byte, is_removed in zip(encoded, mask) if not is_removed
                ),
                num_spans,
            )
        )
    return results


def remove_duplicate_ngrams(
    texts: dict[int, str | None], n: int
) -> dict[int, list[str]]:
    """Return each document's words, excluding those in any n-gram seen in a document with a lower ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens = tuple(words(texts[doc_id]))
        mask = _coverage_mask(
            len(tokens),
            (i for i, ngram in enumerate(windows(tokens, n)) if ngram in seen),
            n,
        )
        results[doc_id] = [
            token for token, is_removed in zip(tokens, mask) if not is_removed
        ]
        seen.update(windows(tokens, n))
    return results


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = tuple(words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")))
    return set(windows(tokens, min(size, len(tokens)))) if tokens else set()


def smallest_reachable(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, int]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        if not 0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right)):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    return smallest_reachable(
        sets,
        (pair for pair in combinations(sets, 2) if is_similar(*map(sets.get, pair))),
    )


def quality_counts(text: str | None) -> dict[str, int]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeat_starts = (
        start
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": sum(_coverage_mask(len(tokens), repeat_starts, 8)),
    }


def allocate_seats_sequentially(
    votes: list[float], seats: int, caps: list[int]
) -> list[int]:
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible_parties := [
            party
            for party, vote in enumerate(votes)
            if vote and allocated[party] < caps[party]
        ]:
            allocated[
                max(
                    eligible_parties,
                    key=lambda party: votes[party] / (2 * allocated[party] + 1),
                )
            ] += 1
    return allocated


def mix_targets(sizes: dict, weights: dict, max_repeats: int = 3) -> dict:
    """Allocate the total size across sources by weight, iteratively redistributing any excess over the caps."""
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            max_repeats * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: (
                max_repeats * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source
                for source, size in sizes.items()
                if targets[source] > max_repeats * size
            }
        ):
            return targets
        capped |= over_cap


def longest_common_subsequence(left: list, right: list) -> int:
    lengths = defaultdict(int)
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            skip_length = max(lengths[i - 1, j], lengths[i, j - 1])
            lengths[i, j] = (
                lengths[i - 1, j - 1] + 1 if left_item == right_item else skip_length
            )
    return lengths[len(left) - 1, len(right) - 1]


def find_verbatim_leaks(
    texts: dict[int, str | None], benchmark_items: list[str]
) -> set[int]:
    """Return the IDs of texts that contain a benchmark item verbatim, ignoring case and punctuation."""

    def normalize(text: str | None) -> str:
        return f" {' '.join(re.findall(r'\w+', (text or '').lower()))} "

    normalized_items = [normalize(item) for item in benchmark_items]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, normalized_items))
    }
