"""Remove passages that occur in an earlier document, using seed-and-extend matching on winnowed anchors.

Each word window's anchor depends only on its content, so documents that share a window also share its anchor.

1. Join documents on their anchors, without the text column. Most anchors occur in one document and are filtered out.
2. Attach to each remaining seed the words its windows cover. Group seeds by anchor and extend each in both
   directions against seeds from earlier documents.
3. Merge extensions of at least the window length into maximal repeats and remove them.

A hot anchor, with too many seeds for one task, is split into individual windows that are matched by aggregation.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, size, when
from xxhash import xxh3_128_digest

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
from isotherm.llm.tasks import (
    Columns,
    to_column_batches,
    map_groups,
    map_slices,
    iter_rows,
)
from isotherm.llm.words import Words, as_bytes, common_prefix, winnow, word_boundaries
from isotherm.runtime.workspace import materialize

_SEED_SCHEMA = "anchor long, id long, digest long, first int, at int, end int"
_CONTEXT_SCHEMA = (
    "anchor long, id long, digest long, at int, before binary, after binary"
)
_WINDOW_SLICE_BYTES = 16 << 20


def _extract_seeds(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    words = Words(as_bytes(batch["text"]))
    for anchors in winnow(
        words.hashes, words.bounds[:-1], words.bounds[1:], max(1, window // 3), window
    ):
        text_starts = words.bounds[anchors.text]
        keys = (batch[name].to_numpy()[anchors.text] for name in KEY_COLUMNS)
        yield anchors.hash, *keys, anchors.first - text_starts, anchors.at - text_starts, anchors.end - text_starts


def _find_candidate_texts(
    texts: DataFrame, window: int, max_seeds: int, store: Materializer
) -> DataFrame:
    """Return texts that share an anchor with another document, with their `ordinary` and hot (`crowded`) seeds."""
    seeds = store(
        map_slices(texts, lambda batch: _extract_seeds(batch, window), _SEED_SCHEMA)
    )
    anchors = seeds.groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("is_shared"),
        (count("*") > max_seeds).alias("is_crowded"),
    )
    shared_anchors = store(anchors.filter("is_shared").drop("is_shared"))
    seed = array("anchor", "first", "at", "end")
    is_hot = col("is_crowded")
    seeds_by_doc = (
        seeds.join(shared_anchors, "anchor")
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_set(when(~is_hot, seed)).alias("ordinary"),
            collect_set(when(is_hot, seed)).alias("crowded"),
        )
    )
    return store(
        texts.withColumn("text", col("text").cast("binary")).join(
            store(seeds_by_doc), KEY_COLUMNS
        )
    )


def _normalise_spacing(text: bytes) -> tuple[bytes, list[int]]:
    """Return the text with a single space around each word, and its word start offsets followed by the end offset."""
    words = text.split()
    return b" ".join([b"", *words, b""]), list(
        accumulate((len(word) + 1 for word in words), initial=1)
    )


def _extract_seed_contexts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each seed with its left and right context, both read outward from the anchor and space-terminated."""
    for doc_id, digest, text, seeds in iter_rows(batch):
        content, starts = _normalise_spacing(text)
        for anchor, first, pos, end in seeds:
            before = content[starts[first] - 1 : starts[pos] - 1]
            after = content[starts[pos] : starts[end]]
            yield anchor, doc_id, digest, pos, before[::-1], after


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    return left.count(b" ", 0, common_prefix(left, right))


def _extend_seeds(seeds: list[tuple], window: int) -> Iterator[tuple]:
    """For each seed of an anchor, yield the span covered by matches of at least `window` words in earlier documents."""
    first_ids: dict[tuple[bytes, bytes], int] = {}
    for doc_id, digest, pos, before, after in sorted(seeds):
        if first_ids.setdefault((before, after), doc_id) < doc_id:
            yield doc_id, digest, pos - before.count(b" "), pos + after.count(b" ")
            continue
        extensions = (
            (
                _count_common_prefix_words(before, other_before),
                _count_common_prefix_words(after, other_after),
            )
            for (other_before, other_after), other_id in first_ids.items()
            if other_id < doc_id
        )
        if matches := [
            (left, right) for left, right in extensions if left + right >= window
        ]:
            left_lengths, right_lengths = zip(*matches)
            yield doc_id, digest, pos - max(left_lengths), pos + max(right_lengths)


def _fingerprint_windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """Yield each seed's windows with their 128-bit fingerprints.

    A seed whose words match an earlier document in the batch is a known duplicate, so it is emitted as a single span
    with a null fingerprint.
    """
    first_ids: dict[bytes, int] = {}
    for doc_id, digest, text, seeds in iter_rows(batch.sort_by("id")):
        content, starts = _normalise_spacing(text)
        for _, first, _, end in seeds:
            if (
                first_ids.setdefault(
                    xxh3_128_digest(content[starts[first] : starts[end]]), doc_id
                )
                < doc_id
            ):
                yield doc_id, digest, first, end, None
                continue
            for pos in range(first, end - window + 1):
                yield doc_id, digest, pos, pos + window, xxh3_128_digest(
                    content[starts[pos] : starts[pos + window]]
                )


def _find_hot_anchor_repeats(
    candidates: DataFrame, window: int, store: Materializer
) -> DataFrame:
    windows = store(
        map_slices(
            candidates.filter(size("crowded") > 0).select(
                *KEY_COLUMNS, "text", "crowded"
            ),
            lambda batch: to_column_batches(_fingerprint_windows(batch, window)),
            f"{SPAN_SCHEMA}, fingerprint binary",
            _WINDOW_SLICE_BYTES,
        )
    )
    is_known_duplicate = col("fingerprint").isNull()
    first_ids = store(
        windows.filter(~is_known_duplicate)
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"))
    )
    duplicates = (
        windows.join(first_ids, "fingerprint").filter("id > first_id").drop("first_id")
    )
    return (
        windows.filter(is_known_duplicate).unionByName(duplicates).drop("fingerprint")
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> Columns:
    contents = as_bytes(texts)
    rows = []
    for text, spans in zip(contents, found.to_pylist()):
        spans, kept_text = merge_spans(map(tuple, spans or [])), None
        if spans:
            offsets = word_boundaries(text)
            kept_text = b"".join(
                split_around_spans(
                    text, [(offsets[start], offsets[end]) for start, end in spans]
                )
            )
        rows.append((sum(end - start for start, end in spans), spans, kept_text))
    return Words(contents).counts, *zip(*rows)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, max_seeds: int = 128
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Adds `n_words`, `n_removed`, `spans` (the maximal repeats, as word offsets) and `kept_text`, in which remaining
    words keep their trailing whitespace. Anchors with more than `max_seeds` seeds are split to limit skew, which
    does not affect the result.

    Null and empty texts, texts shorter than `window`, and repeats within a document are left unchanged. Rows with
    the same id, including duplicate rows, are not deduplicated against each other. Null ids sort last.
    """
    if window < 1:
        raise ValueError("window must be positive")
    with scratch_tables(docs.sparkSession, "substring-dedup") as store:
        candidates = _find_candidate_texts(
            select_keyed_texts(docs), window, max_seeds, store
        )
        ordinary = candidates.select(*KEY_COLUMNS, "text", "ordinary")
        contexts = map_slices(
            ordinary,
            lambda batch: to_column_batches(_extract_seed_contexts(batch)),
            _CONTEXT_SCHEMA,
        )
        extended_spans = map_groups(
            contexts, lambda seeds: _extend_seeds(seeds, window), SPAN_SCHEMA
        )
        spans = store(
            extended_spans.unionByName(
                _find_hot_anchor_repeats(candidates, window, store)
            )
        )
        doc_spans = materialize(group_spans_by_document(spans))

    schema = f"n_words long, n_removed long, spans {SPAN_ARRAY_TYPE}, kept_text string"
    deduped = annotate(
        join_results(docs, doc_spans), _remove_spans, schema, "text", "spans"
    )
    return deduped.withColumn("kept_text", coalesce("kept_text", "text"))
