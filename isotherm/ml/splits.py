"""Train/test split expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, md5, rand, substring, when

from isotherm.functions.columns import ColumnOrName, as_column

TRAIN_PERCENT = 90


def is_train_by_hash(
    key: ColumnOrName = "reading_id", percent: int = TRAIN_PERCENT
) -> Column:
    """Flag training rows by key hash. The split is deterministic and independent of row order and other rows."""
    hash_prefix = conv(
        substring(md5(as_column(key).cast("string")), 1, 8), 16, 10
    ).cast("bigint")
    return hash_prefix % 100 < percent


def is_train_at_random(percent: int = TRAIN_PERCENT, seed: int | None = None) -> Column:
    """Randomly flag training rows that have no key. Materialise before use, as task retries may change the split."""
    return rand(seed) < percent / 100


def split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")
