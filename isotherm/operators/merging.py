"""Upsert new rows into stored data and identify batch retries."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, row_number, struct, when

from isotherm.operators.keyed import lookup_join
from isotherm.runtime.workspace import materialize


def merge_with_action(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    *,
    if_changed: str,
    if_equal: str,
) -> DataFrame:
    """Upsert rows with unique keys and record the outcome in the `action` column.

    Unmatched rows on either side keep their values and action. Matched rows take the new values.
    """
    value_columns = [name for name in new.columns if name not in (*keys, "action")]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*value_columns).alias(side),
            col("action").alias(f"{side}_action"),
        )

    is_equal = col("stored") == col("new")
    action = (
        when(is_equal, if_equal)
        .when(~is_equal, if_changed)
        .otherwise(coalesce("new_action", "stored_action"))
    )
    joined_df = pack_values(stored, "stored").join(
        pack_values(new, "new"), list(keys), "full"
    )
    merged_df = joined_df.select(
        *keys, coalesce("new", "stored").alias("winner"), action.alias("action")
    )
    return merged_df.select(*keys, "winner.*", "action")


def find_retried_batches(df: DataFrame) -> DataFrame:
    """Return the batches that were written more than once, identifying attempts by `inserted_at`.

    `n_surplus` counts the rows from all attempts but the last, which a plain append leaves as duplicates.
    """
    attempts = df.groupBy("batch_id", "inserted_at").agg(count("*").alias("n"))
    batches = attempts.groupBy("batch_id").agg(
        count("*").alias("n_attempts"),
        F.min("inserted_at").alias("first_attempt_at"),
        F.max("inserted_at").alias("last_attempt_at"),
        F.sum("n").alias("n_rows"),
        (F.sum("n") - max_by("n", "inserted_at")).alias("n_surplus"),
    )
    return batches.filter(col("n_attempts") > 1)


def iter_batch_attempts(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per attempt number: the rows of every batch's first attempt, then the second, and so on."""
    keys = ["batch_id", "inserted_at"]
    attempt_number = row_number().over(
        Window.partitionBy("batch_id").orderBy("inserted_at")
    )
    retry_attempts = (
        df.select(*keys)
        .distinct()
        .withColumn("_attempt", attempt_number)
        .filter("_attempt > 1")
    )
    numbered_df = lookup_join(df, retry_attempts, keys, "left")
    yield numbered_df.filter("_attempt IS NULL").select(*df.columns)

    # Retries are rare, so materialise them once instead of scanning the full table for each attempt.
    retried_df = materialize(numbered_df.filter("_attempt IS NOT NULL"))
    for attempt in range(2, (retried_df.agg(F.max("_attempt")).first()[0] or 1) + 1):
        yield retried_df.filter(col("_attempt") == attempt).select(*df.columns)
