"""Cross-validation folds and training sets for labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    crc32,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from isotherm.llm.documents import Materializer

_BITMAP_SLOTS = 1 << 25


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, labels other than 0 and 1, and conflicting labels."""
    raw_labels = labels.select("doc_id", col(label_column).cast("int").alias("label"))
    by_id = raw_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    return (
        by_id.agg(F.min("label").alias("label"), F.max("label").alias("top"))
        .filter("label = top")
        .drop("top")
    )


def _prefilter_by_bitmap(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Filter `docs` to the selected ids with a 4 MB broadcast bitmap. Hash collisions can cause false positives."""
    slot = pmod(xxhash64("doc_id"), lit(_BITMAP_SLOTS)) + 1
    bucket = bitmap_bucket_number(slot)
    bit = bitmap_bit_position(slot)
    bitmaps = selected_ids.groupBy(bucket.alias("bucket")).agg(
        bitmap_construct_agg(bit).alias("bitmap")
    )
    byte = conv(F.hex(substring("bitmap", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return docs.join(
        broadcast(bitmaps),
        (bucket == col("bucket")) & (getbit(byte, bit % 8) == 1),
        "semi",
    )


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, store: Materializer
) -> DataFrame:
    """Materialize and return the distinct (`text`, `label`) pairs for all labelled ids.

    Labels are joined and deduplicated on ids and digests first, so no text is shuffled twice and few unneeded texts
    are shuffled at all.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("digest"), "text")
    labelled_keys = texts.drop("text").join(
        clean_binary_labels(labels, label_column), "doc_id"
    )
    unique_keys = store(
        labelled_keys.groupBy("digest", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    pairs = _prefilter_by_bitmap(texts, unique_keys).join(
        unique_keys, ["doc_id", "digest"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("doc_id", "digest")
    )
    return store(
        pairs.withColumn("copy", row_number).filter("copy = 1").select("text", "label")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Return the distinct (`text`, `label`) pairs for a hash-based sample of at most `max_documents` ids."""
    texts = docs.select("doc_id", "text")
    matched_labels = clean_binary_labels(labels, label_column).join(
        texts, "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))
