"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from isotherm.runtime.frames import create_small_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = "ba ke li mo nu ra se ti vo wu pa ge di fo zu ché nü".split()


def prose(seed, num_words: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(seed, num_words: int) -> str:
    return " ".join(prose(seed, num_words))


def corpus(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[str | None],
    tasks: int = 3,
) -> DataFrame:
    """Create a DataFrame of documents in `tasks` partitions, using the given IDs or numbering from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        tasks, "doc_id"
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to its column value, or to a tuple of values for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    return {
        doc_id: tuple(values) if len(values) > 1 else values[0]
        for doc_id, *values in rows
    }


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_archived_texts(data_dir: str) -> dict[int, str]:
    return table(data_dir, "documents").set_index("doc_id").text.to_dict()


def make_rare_leak_corpus(num_leaks: int) -> tuple[list[str], list[tuple[int, str]]]:
    """Return a large corpus and a large benchmark whose first `num_leaks` texts and items are identical.

    Each leaked text has a unique vocabulary, so a latent space only covers its terms if fitted on that text.
    """
    leaks = [
        " ".join(f"term{n}x{position}" for position in range(8))
        for n in range(num_leaks)
    ]
    texts = [*leaks, *(f"{n} {'a b c d ' * 4_000}" for n in range(100))]
    return texts, list(
        enumerate([*leaks, *(f"{n} {'unrelated' * 2_000}" for n in range(100, 250))])
    )


def make_overlapping_texts(
    seed: int, num_texts: int, source_texts: list[str]
) -> list[str]:
    """Generate texts with varied overlaps by concatenating random substrings of `source_texts`."""
    rng = random.Random(seed)

    def sample_substring() -> str:
        source_text = rng.choice(source_texts)
        return source_text[rng.randrange(len(source_text) // 2) :][
            : rng.randrange(len(source_text))
        ]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(4)))
        for _ in range(num_texts)
    ]
