"""Remove repeated byte strings using a suffix array built by a distributed, prefix-aware merge sort.

The suffix array is sparse but finds every repeat. Each window of `length` bytes has an anchor that depends only on
its content, so identical windows share an anchor and only suffixes at anchors need sorting. Each suffix is truncated
at the end of its last window and carries its left context back to the start of its first window.

1. Sample the suffixes to choose range partition boundaries (splitters).
2. Each task sorts the suffixes of its texts and sends one front-coded run to each bucket.
3. Each bucket merges its runs with a loser tree, producing its partition of the suffix array and the LCP array.
4. Suffixes in an LCP interval of depth d share a window if their preceding `length - d` bytes also match.

With very many buckets, runs would shrink to single suffixes, and a bucket would receive a copy of a frequent suffix
from every task. The shuffle is therefore multi-level: a run goes to any one task in a group of buckets, which merges
its input, deduplicates identical suffixes, and repartitions the result into smaller groups.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when
from xxhash import xxh3_64_intdigest

from isotherm.llm.documents import (
    KEY_COLUMNS,
    Materializer,
    annotate,
    join_results,
    select_keyed_texts,
    scratch_tables,
)
from isotherm.llm.spans import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    merge_spans,
    split_around_spans,
    group_spans_by_document,
)
from isotherm.llm.string_merge import (
    Entry,
    compress,
    front_code,
    merge_runs,
    pack_strings,
    decode_run,
    subset_prefix_lengths,
    unpack_strings,
)
from isotherm.llm.tasks import (
    Columns,
    to_column_batches,
    map_partitions,
    map_slices,
    iter_rows,
)
from isotherm.llm.words import as_bytes, common_prefix, cumulative_offsets, winnow
from isotherm.runtime.workspace import materialize

# (suffix, reversed left context, offset in the task's concatenated texts)
Suffix = tuple[bytes, bytes, int]
# (reversed left context, document id, document digest, offset in the document, bucket)
Occurrence = tuple[bytes, int, int, int, int]

# A sorted run and the task that will merge it. If `suffixes` is null, `places` holds known duplicate spans.
_RUN_SCHEMA = "task int, suffixes binary, befores binary, places binary"
_RUN_BYTES = 8 << 20
_ANCHOR_BYTES = 32
_SAMPLES_PER_BUCKET = 512
_MAX_RANGES = 512


@dataclass(frozen=True)
class BucketPartitioner:
    """Range partitioner that hashes each range into `fan` buckets by anchor to limit the number of splitters.

    A hot (`crowded`) anchor has more distinct suffixes than a bucket should hold, so there are fewer hot anchors
    than buckets. Its windows are sorted as separate suffixes and hash-partitioned by their full content.
    """

    splitters: list[bytes]
    fan: int
    crowded: frozenset[int]
    count: int

    def of_anchor(self, anchor: bytes) -> int:
        return (
            bisect_right(self.splitters, anchor) * self.fan
            + xxh3_64_intdigest(anchor) % self.fan
        )

    def of_window(self, window: bytes) -> int:
        return xxh3_64_intdigest(window) % self.count

    def group_widths(self, fan_out: int) -> list[int]:
        """Return the buckets per group at each level, down to 1, so each task sends to at most `fan_out` groups."""
        levels = 1
        while fan_out**levels < self.count:
            levels += 1
        factor = next(
            factor for factor in range(1, fan_out + 1) if factor**levels >= self.count
        )
        return [factor**level for level in reversed(range(levels))]

    def receiver(self, group: int, width: int, locations: bytes) -> int:
        """Return a run's target task. A group has one task per bucket, so each gets about one bucket of data."""
        first_task = group * width
        return first_task + xxh3_64_intdigest(locations) % min(
            width, self.count - first_task
        )


def _pack_places(columns: Iterable[Iterable[int]]) -> bytes:
    return compress(np.array(list(columns), np.int64).tobytes())


def _unpack_places(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64).reshape(4, -1)


def _anchor_bytes(length: int) -> int:
    return min(_ANCHOR_BYTES, (length + 1) // 2)


def _anchored_suffixes(texts: list[bytes], length: int) -> Iterator[Suffix]:
    content = b"\n".join(texts)
    starts = cumulative_offsets([len(text) + 1 for text in texts])
    for anchors in winnow(
        np.frombuffer(content, np.uint8),
        starts[:-1],
        starts[1:] - 1,
        _anchor_bytes(length),
        length,
    ):
        for first, pos, end in zip(
            anchors.first.tolist(), anchors.at.tolist(), anchors.end.tolist()
        ):
            yield content[pos:end], content[first:pos][::-1], pos


def _plan_buckets(
    texts: DataFrame, length: int, bucket_suffixes: int, store: Materializer
) -> BucketPartitioner:
    """Plan evenly sized buckets from a sample. Sampling affects only the partitioning, never the result."""
    anchor_bytes = _anchor_bytes(length)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_suffixes = 1 + 2 * total_bytes / (length - anchor_bytes + 2)
    n_buckets = max(
        math.ceil(estimated_suffixes / bucket_suffixes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    buckets_per_range = math.ceil(n_buckets / _MAX_RANGES)
    n_ranges = math.ceil(n_buckets / buckets_per_range)

    def sample_rows(batch: pa.RecordBatch) -> Iterator[Columns]:
        suffixes = _anchored_suffixes(as_bytes(batch["text"]), length)
        return to_column_batches(
            {
                (key[:anchor_bytes], xxh3_64_intdigest(before + key) >> 1)
                for key, before, _ in suffixes
            }
        )

    sampled_texts = texts.sample(
        min(1.0, _SAMPLES_PER_BUCKET * n_buckets / estimated_suffixes), seed=0
    )
    sample = store(
        map_slices(sampled_texts, sample_rows, "anchor binary, context long").distinct()
    )
    hot_threshold = max(2, sample.count() // n_buckets)
    hot_anchors = (
        sample.groupBy("anchor").count().filter(col("count") > hot_threshold).collect()
    )
    anchors = sorted(
        bytes(row.anchor)
        for row in sample.orderBy("context").limit(128 * n_ranges).collect()
    )
    splitters = (
        [anchors[len(anchors) * i // n_ranges] for i in range(1, n_ranges)]
        if anchors
        else []
    )
    return BucketPartitioner(
        splitters,
        buckets_per_range,
        frozenset(xxh3_64_intdigest(row.anchor) for row in hot_anchors),
        n_ranges * buckets_per_range,
    )


def _deduplicate_suffixes(
    suffixes: Iterable[Suffix], is_repeated: np.ndarray
) -> Iterator[Suffix]:
    """Yield each distinct suffix once, and mark the bytes of every copy of a duplicated suffix in `is_repeated`."""
    first_positions: dict[tuple[bytes, bytes], int] = {}
    for key, before, pos in suffixes:
        first_pos = first_positions.setdefault((key, before), pos)
        if first_pos == pos:
            yield key, before, pos
        else:
            for offset in (first_pos, pos):
                is_repeated[offset - len(before) : offset + len(key)] = True


def _build_sorted_runs(
    batch: pa.RecordBatch, length: int, partitioner: BucketPartitioner, width: int
) -> Iterator[tuple]:
    """Yield one front-coded run per group of `width` buckets, plus one row for any repeats within the batch."""
    texts = as_bytes(batch["text"])
    starts = cumulative_offsets([len(text) + 1 for text in texts])
    anchor_bytes = _anchor_bytes(length)

    def resolve_positions(*positions: Iterable[int]) -> list[np.ndarray]:
        """Convert batch positions to document keys and document-relative offsets."""
        columns = np.array(positions)
        doc_indices = np.searchsorted(starts, columns[0], side="right") - 1
        keys = [batch[name].to_numpy()[doc_indices] for name in KEY_COLUMNS]
        return [*keys, *(columns - starts[doc_indices])]

    is_repeated = np.zeros(starts[-1], bool)
    runs: dict[int, list[tuple[*Suffix, int]]] = defaultdict(list)
    hot_segments = []
    for key, before, pos in _deduplicate_suffixes(
        _anchored_suffixes(texts, length), is_repeated
    ):
        anchor = key[:anchor_bytes]
        if xxh3_64_intdigest(anchor) in partitioner.crowded:
            hot_segments.append((before[::-1] + key, pos - len(before)))
        else:
            bucket = partitioner.of_anchor(anchor)
            runs[bucket // width].append((key, before, pos, bucket))
    windows = (
        (segment[offset : offset + length], b"", start + offset)
        for segment, start in hot_segments
        for offset in range(len(segment) - length + 1)
    )
    for window in _deduplicate_suffixes(windows, is_repeated):
        bucket = partitioner.of_window(window[0])
        runs[bucket // width].append((*window, bucket))

    for group, run in runs.items():
        keys, left_contexts, positions, destinations = zip(*sorted(run))
        locations = _pack_places([*resolve_positions(positions), destinations])
        yield partitioner.receiver(group, width, locations), front_code(
            keys
        ), pack_strings(left_contexts), locations
    if is_repeated.any():
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        duplicate_spans = _pack_places(
            resolve_positions(boundaries[::2], boundaries[1::2])
        )
        yield partitioner.of_window(duplicate_spans), None, None, duplicate_spans


def _merge_received_runs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Iterator[Entry[Occurrence]], list[bytes]]:
    """Return a task's merged runs and known duplicate spans. Runs are sorted first so retries merge identically."""
    rows = [row[1:] for batch in batches for row in iter_rows(batch)]
    runs = [
        decode_run(
            suffixes,
            zip(unpack_strings(left_contexts), *_unpack_places(locations).tolist()),
        )
        for suffixes, left_contexts, locations in sorted(
            row for row in rows if row[0] is not None
        )
    ]
    return merge_runs(runs), [
        locations for suffixes, _, locations in rows if suffixes is None
    ]


def _merge_and_repartition_runs(
    batches: Iterator[pa.RecordBatch], partitioner: BucketPartitioner, width: int
) -> Iterator[tuple]:
    """Merge a task's runs, deduplicate identical suffixes, and repartition into groups of `width` buckets."""
    merged, duplicate_spans = _merge_received_runs(batches)
    entries = list(merged)
    first_ranks: dict[tuple[bytes, bytes, int], int] = {}
    groups: dict[int, list[int]] = defaultdict(list)
    duplicate_ranks = set()
    for rank, (_, key, (before, *_, bucket)) in enumerate(entries):
        if (first_rank := first_ranks.setdefault((key, before, bucket), rank)) == rank:
            groups[bucket // width].append(rank)
        else:
            duplicate_ranks.update((first_rank, rank))

    lcps = np.array([entry[0] for entry in entries], np.uint32)
    for group, ranks in groups.items():
        _, keys, occurrences = zip(*(entries[rank] for rank in ranks))
        left_contexts, *location_columns = zip(*occurrences)
        suffixes, locations = front_code(
            keys, subset_prefix_lengths(lcps, ranks)
        ), _pack_places(location_columns)
        yield partitioner.receiver(group, width, locations), suffixes, pack_strings(
            left_contexts
        ), locations
    if duplicate_ranks:
        repeats = (entries[rank][1:] for rank in duplicate_ranks)
        spans = (
            (doc_id, digest, pos - len(before), pos + len(key))
            for key, (before, doc_id, digest, pos, _) in repeats
        )
        duplicate_spans.append(_pack_places(zip(*sorted(spans))))
    yield from (
        (partitioner.of_window(locations), None, None, locations)
        for locations in duplicate_spans
    )


def _find_repeated_spans(
    merged: Iterable[Entry[Occurrence]], length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Traverse the LCP intervals of a suffix array bottom-up and yield the repeated span around each suffix."""
    anchor_bytes = _anchor_bytes(length)
    match_lengths: dict[Occurrence, tuple[int, int]] = {}

    def close_interval(depth: int, members: list[Occurrence]) -> list[Occurrence]:
        """Record an interval's matches. Sorting by left context puts each member next to its longest left match."""
        members = sorted(
            member for member in members if len(member[0]) + depth >= length
        )
        for pair in pairwise(members):
            left_length = common_prefix(pair[0][0], pair[1][0])
            if left_length + depth >= length:
                for member in pair:
                    best_left_length, right_length = match_lengths.get(
                        member, (0, depth)
                    )
                    match_lengths[member] = (
                        max(left_length, best_left_length),
                        right_length,
                    )
        return members

    intervals: list[tuple[int, list[Occurrence]]] = []
    previous = None
    for lcp, _, occurrence in chain(merged, [(0, b"", None)]):
        if intervals or lcp >= anchor_bytes:
            members = [previous]
            while intervals and intervals[-1][0] > lcp:
                depth, earlier_members = intervals.pop()
                members = close_interval(depth, earlier_members + members)
            if intervals and intervals[-1][0] == lcp:
                intervals[-1][1].extend(members)
            elif lcp >= anchor_bytes:
                intervals.append((lcp, members))
            else:
                for (_, doc_id, digest, pos, _), (
                    left_length,
                    right_length,
                ) in match_lengths.items():
                    yield doc_id, digest, pos - left_length, pos + right_length
                match_lengths.clear()
        previous = occurrence


def _merge_bucket(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    merged, duplicate_spans = _merge_received_runs(batches)
    yield from map(_unpack_places, duplicate_spans)
    yield from to_column_batches(_find_repeated_spans(merged, length))


def _shuffle_runs(
    texts: DataFrame, length: int, partitioner: BucketPartitioner, fan_out: int
) -> DataFrame:
    """Build sorted runs and shuffle them into one partition per bucket.

    A suffix's routing depends on the other texts in its batch. Each task therefore sorts its texts first, so a retry
    sends pending downstream tasks exactly the same shuffle output as the failed attempt.
    """
    partitioner_bc = texts.sparkSession.sparkContext.broadcast(partitioner)
    first_width, *remaining_widths = partitioner.group_widths(fan_out)

    def build_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        return to_column_batches(
            _build_sorted_runs(batch, length, partitioner_bc.value, first_width)
        )

    def regroup(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
        return to_column_batches(
            _merge_and_repartition_runs(batches, partitioner_bc.value, width)
        )

    sorted_texts = texts.sortWithinPartitions(*KEY_COLUMNS)
    runs = map_slices(
        sorted_texts, build_runs, _RUN_SCHEMA, _RUN_BYTES
    ).repartitionById(partitioner.count, "task")
    for width in remaining_widths:
        runs = map_partitions(
            runs, partial(regroup, width=width), _RUN_SCHEMA
        ).repartitionById(partitioner.count, "task")
    return runs


def _remove_spans(texts: pa.Array, found: pa.Array) -> Columns:
    rows = []
    for text, spans in zip(as_bytes(texts), found.to_pylist()):
        spans = merge_spans(map(tuple, spans or []))
        segments = split_around_spans(text, spans)
        kept_bytes = b"".join(segments)
        kept_text = "".join(segment.decode(errors="ignore") for segment in segments)
        rows.append(
            (
                len(text) - len(kept_bytes),
                spans,
                *((kept_bytes, kept_text) if spans else (None, None)),
            )
        )
    return list(zip(*rows))


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    *,
    bucket_suffixes: int = 100_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Matches never span
    document boundaries. Adds `n_bytes`, `n_removed`, `spans` (the maximal removed ranges), `kept_bytes`, and
    `kept_text`, which omits partially removed characters. Each task merges about `bucket_suffixes` suffixes, and a
    sorted run is split at most `fan_out` ways; neither setting affects the result.

    Nothing is removed from null or empty texts, or from texts shorter than `length`. Ids do not affect matching: a
    row with a null id is treated like any other, and a duplicate row counts as another occurrence of its substrings.
    """
    if length < 1 or fan_out < 2:
        raise ValueError("length must be positive, and fan_out at least 2")
    with scratch_tables(docs.sparkSession, "suffix-dedup") as store:
        partitioner = _plan_buckets(docs.select("text"), length, bucket_suffixes, store)
        runs = _shuffle_runs(select_keyed_texts(docs), length, partitioner, fan_out)
        spans = store(
            map_partitions(runs, partial(_merge_bucket, length=length), SPAN_SCHEMA)
        )
        doc_spans = materialize(group_spans_by_document(spans))

    schema = (
        f"n_removed long, spans {SPAN_ARRAY_TYPE}, kept_bytes binary, kept_text string"
    )
    deduped = annotate(
        join_results(docs, doc_spans),
        _remove_spans,
        schema,
        when(col("spans").isNotNull(), col("text")),
        "spans",
    )
    text = coalesce("text", lit(""))
    return deduped.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "kept_bytes": coalesce("kept_bytes", text.cast("binary")),
            "kept_text": coalesce("kept_text", text),
        }
    )
