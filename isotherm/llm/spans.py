"""Utilities for half-open [start, end) spans that mark text for removal."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set

from isotherm.llm.documents import KEY_COLUMNS

Span = tuple[int, int]

SPAN_SCHEMA = "id long, digest long, start long, end long"
SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect distinct spans into one row per document. The span count is bounded by the document's length."""
    return spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(array("start", "end")).alias("spans")
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    """Return the text segments outside the given byte spans, which must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
