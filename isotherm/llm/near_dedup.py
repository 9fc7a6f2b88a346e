"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification on full shingle sets, and union-find.

Candidate pairs are never materialized. Texts with identical shingle sets are deduplicated first. Those that share a
band are assigned to tiles of bounded size, and a task verifies only pairs that its union-find has not yet connected.

1. The initial tiles group documents by the smallest id in any of their buckets. Each tile also gets one representative
   of every hot bucket that it overlaps, which connects a very large group of near duplicates in linear time.
2. A bucket is resolved if its members were compared in one tile or now belong to one component. For the rest, blocks
   of documents are compared pairwise wherever a bucket still spans two components, so no candidate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from isotherm.llm.components import connected_components
from isotherm.llm.documents import (
    KEY_COLUMNS,
    NO_ID,
    Materializer,
    annotate,
    join_results,
    select_keyed_texts,
    scratch_tables,
)
from isotherm.llm.superminhash import band_keys, shingle_sets, compute_signatures
from isotherm.llm.tasks import Columns, map_groups, map_slices
from isotherm.llm.words import as_bytes, cumulative_offsets
from isotherm.runtime.workspace import materialize

_SKETCH_SCHEMA = (
    "id long, digest long, n_shingles long, set_key binary, bands array<long>"
)

# A document counts as one unit towards the block size, plus one unit per this many shingles.
_SHINGLES_PER_SIZE_UNIT = 4096


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity, LSH and blocking settings for the near-duplicate search.

    A pair with Jaccard similarity s shares no band with a probability of about `(1 - s ** band_slots) ** bands`.
    With the defaults that is 8e-6 at s = 0.8 and 1e-9 at 0.85. A block holds about `block_size` documents.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 64
    band_slots: int = 8
    block_size: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need at least one word, and the similarity must lie in (0, 1]"
            )


def _compute_sketches(
    batch: pa.RecordBatch, search: NearDedupConfig
) -> Iterator[Columns]:
    sets = shingle_sets(as_bytes(batch["text"]), search.shingle_words)
    keys = band_keys(
        compute_signatures(sets, search.bands * search.band_slots), search.bands
    )
    yield batch["id"], batch["digest"], list(map(len, sets)), list(
        map(xxh3_128_digest, sets)
    ), list(keys)


def _link_tile(members: list[tuple], threshold: float) -> Iterator[tuple[int, int]]:
    """Merge the components of members that share a band and meet the Jaccard threshold.

    Returns an (old id, new id) edge for each changed component. The new id is the smallest of those merged.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    initial_components, bands, shingles = zip(*members)
    components = np.array(initial_components)
    bands = np.array(bands)
    sizes = np.array([len(hashes) // 8 for hashes in shingles])
    unique_hashes, shingle_ids = np.unique(
        np.frombuffer(b"".join(shingles), np.uint64), return_inverse=True
    )
    sets = np.split(shingle_ids, np.cumsum(sizes))
    in_current_set = np.zeros(len(unique_hashes), np.int32)
    for member in range(1, len(members)):
        candidates = np.flatnonzero(components[:member] != components[member])
        candidates = candidates[(bands[candidates] == bands[member]).any(axis=1)]
        if not len(candidates):
            continue
        in_current_set[sets[member]] = 1
        candidate_shingles = np.concatenate(
            [sets[candidate] for candidate in candidates]
        )
        overlap = np.add.reduceat(
            in_current_set[candidate_shingles],
            cumulative_offsets(sizes[candidates])[:-1],
        )
        in_current_set[sets[member]] = 0
        matches = candidates[
            denominator * overlap
            >= numerator * (sizes[member] + sizes[candidates] - overlap)
        ]
        to_merge = components[np.append(matches, member)]
        components[np.isin(components, to_merge)] = to_merge.min()
    return (
        (old, new)
        for old, new in set(zip(initial_components, components.tolist()))
        if old != new
    )


def _verify(
    tiles: DataFrame, candidates: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Verify the candidates in each tile, given (tile, id, component) rows, and return the edges between components."""
    members = tiles.join(candidates, "id").select(
        "tile", "component", "bands", "shingles"
    )
    return map_groups(
        members,
        lambda tile: _link_tile(tile, search.similarity),
        "id long, parent long",
    )


def _assign_blocks(
    nodes: DataFrame, group_key: Column, search: NearDedupConfig, store: Materializer
) -> DataFrame:
    """Add `group` and `block`, salting a group into several blocks if its total `places` exceeds the block size."""
    nodes = nodes.withColumn("group", group_key)
    block_counts = store(
        nodes.groupBy("group").agg(
            ceil(F.sum("places") / search.block_size).alias("parts")
        )
    )
    block = xxhash64("group", pmod(xxhash64("id"), "parts"))
    return store(
        nodes.join(block_counts, "group").withColumn("block", block).drop("parts")
    )


def _find_shared_buckets(sets: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of multi-member buckets, with the bucket's `size` and its smallest id as `head`."""
    members = sets.select(explode("bands").alias("bucket"), "id")
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("head"), count("*").alias("size")
    )
    return store(members.join(store(buckets.filter("size > 1")), "bucket"))


def _build_initial_tiles(
    shared: DataFrame, nodes: DataFrame, search: NearDedupConfig, store: Materializer
) -> DataFrame:
    hot_buckets = shared.filter(col("size") > search.block_size // 4)
    representatives = store(
        hot_buckets.groupBy("bucket").agg(
            min_by("id", xxhash64("id", "bucket")).alias("delegate")
        )
    )
    block_representatives = (
        hot_buckets.join(representatives, "bucket")
        .join(nodes, "id")
        .select("block", "delegate")
    )
    tiles = nodes.select("block", "id").union(block_representatives).distinct()
    return store(
        tiles.select(col("block").alias("tile"), "id", col("id").alias("component"))
    )


def _find_unresolved_members(
    shared: DataFrame, nodes: DataFrame, store: Materializer
) -> DataFrame:
    """Return the members of buckets that span multiple blocks and multiple components."""
    members = shared.select("bucket", "id").join(nodes, "id")
    is_unresolved = (F.min("block") < F.max("block")) & (
        F.min("component") < F.max("component")
    )
    buckets = store(
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    return store(
        shared.select("bucket", "id")
        .join(buckets, "bucket", "semi")
        .join(nodes.drop("block"), "id")
    )


def _build_remaining_tiles(
    members: DataFrame, search: NearDedupConfig, store: Materializer
) -> DataFrame:
    """Pair each member with every block where it shares a bucket with a similar-sized set from another component.

    Large components get dedicated blocks, so their members are not compared with each other again. Pairings are
    computed per (bucket, block) instead of per member, and a member appears once per tile, not once per band.
    """
    nodes = store(members.drop("bucket").distinct())
    large_components = store(
        nodes.groupBy("component").count().filter(col("count") > search.block_size // 4)
    )
    is_large = col("count").isNotNull()
    group_key = xxhash64(
        is_large, when(is_large, col("component")).otherwise(col("family"))
    )
    blocks = _assign_blocks(
        nodes.join(large_components, "component", "left"), group_key, search, store
    )
    size_bounds = F.min("fewest").alias("fewest"), F.max("most").alias("most")
    component_bounds = F.min("component").alias("low"), F.max("component").alias("high")
    grouped = (
        members.select("bucket", "id")
        .join(blocks, "id")
        .groupBy("bucket", "group", "block")
    )
    bucket_blocks = store(
        grouped.agg(collect_list("id").alias("ids"), *component_bounds, *size_bounds)
    )

    bucket_groups = bucket_blocks.groupBy("bucket", "group").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), *size_bounds
    )
    left = bucket_groups.alias("ours")
    right = bucket_blocks.alias("theirs")
    max_intersection = least("ours.most", "theirs.most")
    min_union = greatest("ours.fewest", "theirs.fewest")
    pairings = (
        left.join(right, "bucket")
        .filter(least("ours.low", "theirs.low") < greatest("ours.high", "theirs.high"))
        .filter(max_intersection >= floor(search.similarity * min_union))
        .select("bucket", "ours.group", col("theirs.block").alias("other"))
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other")).alias("tile")
    by_tile = bucket_blocks.join(store(pairings), ["bucket", "group"]).groupBy(tile)
    tile_members = by_tile.agg(
        array_distinct(flatten(collect_list("ids"))).alias("ids")
    )
    return store(
        tile_members.select("tile", explode("ids").alias("id")).join(
            blocks.select("id", "component"), "id"
        )
    )


def _find_component_roots(
    sets: DataFrame, texts: DataFrame, search: NearDedupConfig, store: Materializer
) -> DataFrame:
    """Map the id of each distinct shingle set to the smallest id in its component, omitting the roots themselves."""

    def compute_shingles(batch: pa.Array) -> Columns:
        return [
            [
                hashes.tobytes()
                for hashes in shingle_sets(as_bytes(batch), search.shingle_words)
            ]
        ]

    shared = _find_shared_buckets(sets, store)
    candidate_sets = store(
        sets.join(shared.groupBy("id").agg(F.min("head").alias("family")), "id")
    )
    with_text = (
        candidate_sets.select(*KEY_COLUMNS, "bands")
        .join(texts, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
    )
    candidates = store(
        annotate(with_text, compute_shingles, "shingles binary").select(
            "id", "bands", "shingles"
        )
    )
    size_units = F.sum(1 + col("n_shingles") / _SHINGLES_PER_SIZE_UNIT).alias("places")
    size_bounds = F.min("n_shingles").alias("fewest"), F.max("n_shingles").alias("most")
    nodes = _assign_blocks(
        candidate_sets.groupBy("id", "family").agg(size_units, *size_bounds),
        col("family"),
        search,
        store,
    )

    roots = connected_components(
        _verify(_build_initial_tiles(shared, nodes, search, store), candidates, search),
        store,
    )
    nodes = (
        nodes.join(roots, "id", "left")
        .withColumn("component", coalesce("root", "id"))
        .drop("root")
    )
    unresolved = _find_unresolved_members(shared, store(nodes), store)
    if unresolved.isEmpty():
        return roots
    edges = _verify(
        _build_remaining_tiles(unresolved, search, store), candidates, search
    )
    return connected_components(edges.union(roots), store)


def _find_duplicate_groups(docs: DataFrame, search: NearDedupConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        sketches = store(
            map_slices(
                texts, lambda batch: _compute_sketches(batch, search), _SKETCH_SCHEMA
            )
        )
        is_eligible = (col("n_shingles") > 0) & (col("id") != NO_ID)
        representative = F.min(struct(*KEY_COLUMNS, "n_shingles", "bands")).alias(
            "first"
        )
        sets = store(
            sketches.filter(is_eligible)
            .groupBy("set_key")
            .agg(representative)
            .select("set_key", "first.*")
        )
        roots = _find_component_roots(sets.drop("set_key"), texts, search, store)
        set_roots = sets.join(roots, "id", "left").select(
            "set_key", coalesce("root", "id").alias("smallest")
        )
        component = when(is_eligible, col("smallest")).otherwise(col("id"))
        groups = sketches.drop("bands").distinct().join(set_roots, "set_key", "left")
        return materialize(
            groups.select(
                *KEY_COLUMNS,
                "n_shingles",
                nullif(component, lit(NO_ID)).alias("component_id"),
                (component == col("id")).alias("kept"),
            )
        )


def group_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's smallest `doc_id`) and `kept` (whether that is the row's id).

    Texts are linked if the Jaccard similarity of their word shingles, with A-Z lowercased, is at least
    `search.similarity`. Every link is verified on the full sets of 64-bit shingle hashes. A text with too few words
    becomes a single shingle. Texts that are null or have no words are never linked. Rows that share an id, including
    duplicate rows, count as one document. A row with a null id has no component and is kept.
    """
    return join_results(docs, _find_duplicate_groups(docs, search))


def drop_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with its columns, deduplicated on id and text."""
    return join_results(docs, _find_duplicate_groups(docs, search), once=True).filter(
        "kept"
    )
