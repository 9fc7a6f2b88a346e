"""Mix sources to target weights by apportioning fixed-length blocks.

Each source's documents are shuffled with a seed and concatenated, over several epochs if the source is upsampled.
This word stream is split into blocks. The mix has one slot per block. Sainte-Lague apportionment allocates the slots
to sources, and shards are filled in descending quotient order, so every shard has integer quotas close to the target
weights. Blocks are then sampled to fill the slots. No text is moved until the mix is read.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from isotherm.llm.apportionment import allocate_capped_shares, sainte_lague
from isotherm.llm.documents import (
    KEY_COLUMNS,
    Materializer,
    annotate,
    join_results,
    key_columns,
    scratch_tables,
    explode_structs,
)
from isotherm.llm.tasks import Columns, to_column_batches, map_partitions, make_text_udf
from isotherm.llm.words import Words, as_bytes, word_boundaries
from isotherm.runtime.frames import create_small_df
from isotherm.runtime.workspace import materialize

Weights = Mapping[str | None, float]

_EXCERPT_SCHEMA = "shard long, block long, first_word long, n_words long, text string"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, using each word at most `max_repeats` times.

    If a source is so small that whole blocks miss its target by more than `tolerance`, it ends with a partial block.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 256
    shard_blocks: int = 4096
    tolerance: float = 0.01
    seed: int = 0
    max_sources: int = 100_000


class SourceAllocation(NamedTuple):
    """The allocation for one source: `words` words from its stream, which repeats every `size` words."""

    source: str | None
    rows: int
    size: int
    target: float
    words: int


def _allocate_sources(
    source_stats: list[tuple], weights: Weights, config: MixConfig
) -> list[SourceAllocation]:
    source_weights = [weights.get(source, 0) for source, _, _ in source_stats]
    if any(not 0 <= weight < math.inf for weight in source_weights):
        raise ValueError("weights must be finite and not negative")
    caps = [config.max_repeats * size for _, _, size in source_stats]
    targets = np.array(
        allocate_capped_shares(
            config.share * sum(size for _, _, size in source_stats),
            source_weights,
            caps,
        )
    )
    block_counts = sainte_lague(
        targets,
        round(targets.sum() / config.block_words),
        np.array(caps, int) // config.block_words,
    )
    words = block_counts * config.block_words
    words = np.where(
        np.abs(words - targets) <= config.tolerance * targets,
        words,
        np.round(targets).astype(int),
    )
    return [
        SourceAllocation(*stats, *planned)
        for stats, *planned in zip(source_stats, targets.tolist(), words.tolist())
    ]


def _sample_blocks(
    allocation: SourceAllocation, slots: range, config: MixConfig
) -> Iterator[tuple[int, int]]:
    """Yield (block index, word count) for each of a source's slots.

    Full epochs use every block. The remainder is sampled without replacement from the next epoch's blocks, using a
    seeded affine permutation that any task can evaluate for any slot.
    """
    full_epochs = allocation.words // allocation.size
    pool_start = -(-full_epochs * allocation.size // config.block_words)
    pool_size = (full_epochs + 1) * allocation.size // config.block_words - pool_start
    rng = Random(f"{config.seed} {allocation.source}")
    shift = rng.getrandbits(60)
    stride = rng.getrandbits(60)
    while pool_size > 0 and math.gcd(stride, pool_size) > 1:
        stride += 1
    for slot in slots:
        block = (
            pool_start + (slot * stride + shift) % pool_size
            if 0 <= slot - pool_start < pool_size
            else slot
        )
        yield block, min(
            config.block_words, allocation.words - slot * config.block_words
        )


def _fill_shards(
    shards: list[int], allocations: list[SourceAllocation], config: MixConfig
) -> Iterator[tuple]:
    """Yield (source index, block index, shard, word count) for every slot in the given shards.

    A source's quota in a shard is the number of slots it gains when the apportioned total grows by that shard.
    """
    targets = np.array([allocation.target for allocation in allocations])
    block_counts = np.array(
        [-(-allocation.words // config.block_words) for allocation in allocations]
    )
    for shard in shards:
        starts, ends = (
            sainte_lague(targets, n * config.shard_blocks, block_counts)
            for n in (shard, shard + 1)
        )
        for index in np.flatnonzero(ends > starts).tolist():
            for block, words in _sample_blocks(
                allocations[index], range(starts[index], ends[index]), config
            ):
                yield index, block, shard, words


def _with_offsets(df: DataFrame, seed: int, store: Materializer) -> DataFrame:
    """Add each row's `offset` in its source's shuffled stream.

    The running total for a source of n rows is computed in sqrt(n) stripes of about sqrt(n) rows each, so no single
    task processes a whole source.
    """
    row_hash = xxhash64(lit(seed), *KEY_COLUMNS)
    striped = df.withColumn("stripe", pmod(row_hash, ceil(sqrt("rows"))))
    preceding = (Window.unboundedPreceding, -1)
    stripe_sizes = striped.groupBy("number", "stripe").agg(F.sum("size").alias("size"))
    base_offset = F.sum("size").over(
        Window.partitionBy("number").orderBy("stripe").rowsBetween(*preceding)
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("number", "stripe")
        .orderBy(row_hash, *KEY_COLUMNS)
        .rowsBetween(*preceding)
    )
    stripe_offsets = stripe_sizes.select(
        "number", "stripe", coalesce(base_offset, lit(0)).alias("base")
    )
    offset = col("base") + coalesce(local_offset, lit(0))
    doc_offsets = striped.join(stripe_offsets, ["number", "stripe"]).withColumn(
        "offset", offset
    )
    return store(doc_offsets.drop("stripe", "base", "rows"))


def _split_into_segments(
    doc_offsets: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row for each document segment covered by a sampled block."""
    width = config.block_words
    last_epoch = least(expr("words div source_size"), lit(config.max_repeats - 1))
    starts = transform(
        sequence(lit(0), last_epoch),
        lambda epoch: col("offset") + epoch * col("source_size"),
    )
    overlapping_blocks = sequence(
        expr(f"start div {width}"), expr(f"(start + size - 1) div {width}")
    )
    segment_start = greatest("start", col("block") * width)
    segment_end = least(
        col("start") + col("size"), col("block") * width + col("block_words")
    )
    return (
        doc_offsets.filter("size > 0")
        .withColumn("start", explode(starts))
        .withColumn("block", explode(overlapping_blocks))
        .join(blocks, ["number", "block"])
        .withColumns(
            {
                "first_word": segment_start - col("start"),
                "n_words": segment_end - segment_start,
            }
        )
        .filter("n_words > 0")
        .select(
            *KEY_COLUMNS,
            "source_key",
            "offset",
            "shard",
            "block",
            "first_word",
            "n_words",
        )
    )


def _row_key(source_column: str) -> list[Column]:
    return [
        *key_columns(),
        xxhash64(col(source_column).cast("string")).alias("source_key"),
    ]


def _cut_excerpts(texts: pa.Array, pieces: pa.Array) -> Columns:
    def slice_text(text: bytes, segments: list[list[int]]) -> list[tuple]:
        bounds = word_boundaries(text)
        return [
            (*location, start, count, text[bounds[start] : bounds[start + count]])
            for *location, start, count in segments
        ]

    return [list(map(slice_text, as_bytes(texts), pieces.to_pylist()))]


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    `documents` has one row per input row, with `doc_id`, `source`, its `size` in words, its source's `source_size` and
    `target`, and the number of words `taken`. `excerpts` is the mixed dataset: one row per sampled segment, with the
    input columns, `text` sliced to the segment, and its `shard`, source `block`, `first_word` and `n_words`.
    """

    documents: DataFrame
    excerpts: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    config: MixConfig = MixConfig(),
    source_column: str = "source",
) -> Mix:
    """Mix the sources according to `weights`.

    `weights` is a mapping, or a function that builds one from the sources (in code-point order, null last).

    Null is treated as a separate source, and sources without a weight contribute nothing. Texts that are null or have
    no words get size 0 and are never sampled. Null ids and duplicate rows are mixed like any other row. The result
    depends on the rows and the seed, not on row order or partitioning. Raises `ValueError` if there are more than
    `config.max_sources` sources.
    """
    spark = docs.sparkSession
    join_key = _row_key(source_column)
    keyed_docs = docs.select(
        *join_key, "doc_id", col(source_column).cast("string").alias("source"), "text"
    )
    with scratch_tables(spark, "mix") as store:
        doc_sizes = store(
            annotate(
                keyed_docs, lambda texts: [Words(as_bytes(texts)).counts], "size long"
            ).drop("text")
        )
        source_stats = (
            doc_sizes.groupBy("source")
            .agg(F.count("*"), F.sum("size"))
            .limit(config.max_sources + 1)
            .collect()
        )
        if len(source_stats) > config.max_sources:
            raise ValueError(
                f"{source_column} has more than {config.max_sources} values"
            )
        source_stats.sort(key=lambda row: (row.source is None, row.source))
        allocations = _allocate_sources(
            source_stats,
            (
                weights([row.source for row in source_stats])
                if callable(weights)
                else weights
            ),
            config,
        )

        def sample_shard_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from to_column_batches(
                    _fill_shards(batch["id"].to_pylist(), allocations, config)
                )

        num_blocks = sum(
            -(-allocation.words // config.block_words) for allocation in allocations
        )
        shards = spark.range(-(-num_blocks // config.shard_blocks))
        blocks = store(
            map_partitions(
                shards,
                sample_shard_blocks,
                "number long, block long, shard long, block_words long",
            )
        )
        schema = "number long, source string, rows long, source_size long, target double, words long"
        sources = create_small_df(
            spark,
            [(index, *allocation) for index, allocation in enumerate(allocations)],
            schema,
        )
        sources = sources.withColumn("source_key", xxhash64("source")).drop("source")
        doc_offsets = _with_offsets(
            doc_sizes.join(broadcast(sources), "source_key"), config.seed, store
        )
        segments = materialize(_split_into_segments(doc_offsets, blocks, config))

        doc_totals = segments.groupBy("source_key", "offset").agg(
            F.sum("n_words").alias("taken")
        )
        words_taken = (
            when(col("size") > 0, coalesce("taken", lit(0))).otherwise(0).alias("taken")
        )
        doc_stats = doc_offsets.join(doc_totals, ["source_key", "offset"], "left")
        documents = materialize(
            doc_stats.select(
                "doc_id", "source", "size", "source_size", "target", words_taken
            )
        )

    segment_list = collect_list(array("shard", "block", "first_word", "n_words")).alias(
        "block"
    )
    sampled_docs = join_results(
        docs,
        segments.groupBy(*KEY_COLUMNS, "source_key").agg(segment_list),
        join_key,
        once=True,
    ).filter("block IS NOT NULL")
    excerpts = make_text_udf(
        spark, _cut_excerpts, f"excerpts array<struct<{_EXCERPT_SCHEMA}>>"
    )("text", "block")
    return Mix(
        documents, explode_structs(sampled_docs, excerpts["excerpts"], _EXCERPT_SCHEMA)
    )
