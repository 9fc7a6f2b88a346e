"""A Parquet table with upserts by key, whose write cost scales with the write size rather than the table size."""

import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from isotherm.functions.columns import any_of
from isotherm.functions.times import DAY, is_plausible_epoch, period_number
from isotherm.operators.dealing import (
    ROW_BYTES,
    TASK_COLUMN,
    repartition_balanced,
    estimate_task_count,
)
from isotherm.operators.keyed import MAX_BROADCAST_ROWS, latest_per_key, lookup_join
from isotherm.runtime import files
from isotherm.runtime.frames import as_struct, extend_schema, create_small_df
from isotherm.runtime.workspace import scratch_folder
from isotherm.schema import READING_KEY
from isotherm.sources.manifest import Manifest
from isotherm.sources.tables import FileTable

# Maps each partition folder name to its commits and their size in bytes in that partition, oldest first.
Layers = dict[str, dict[str, int]]

MAX_LAYERS = 8

# Heuristics for estimating partition sizes. They affect how work is distributed, not the results.
_ROWS_PER_SAMPLE = 200
_MEMORY_PER_STORED_BYTE = 16


def _partition_folder_name(spark: SparkSession, partition: str) -> str:
    """Return the folder name Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString("part", partition)


def _layer_folders(layers: Layers) -> list[str]:
    return [
        f"{commit}/{partition}"
        for partition, commits in layers.items()
        for commit in commits
    ]


def _select_layers_to_compact(commits: dict[str, int]) -> dict[str, int]:
    """Select at least the two newest layers, starting at the oldest one no larger than all newer layers combined."""
    sizes = list(commits.values())
    start = next(
        (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
    return dict(list(commits.items())[start:])


class KeyedTable:
    """A merge-on-read table: each write adds a layer to the affected partitions, and reads deduplicate by key.

    The row with the highest `version` is kept, with nulls ranked lowest; without that column, or on a tie, the last
    write wins. A key must always map to the same `partition`, so partition a growing table by time. When a partition
    exceeds `MAX_LAYERS` layers, its small layers are compacted. Every change is atomic. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
        version: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self.keys, self.version = list(keys), version
        self._partition = (
            lit("all")
            if partition is None
            else coalesce(partition.cast("string"), lit("other"))
        )
        self._stored_schema = extend_schema(self.schema, "_commit long")
        self._manifest = Manifest(spark, path)
        self._superseded: list[str] = []

    def read(self) -> DataFrame:
        return self._winners(self._layers())

    def latest_of(self, df: DataFrame, order_col: str) -> DataFrame:
        """Deduplicate rows before a write, keeping the one with the highest `order_col` for each key.

        Rows are repartitioned by table partition and keep `TASK_COLUMN`, so writing them needs no further shuffle.
        If a single hot key would fill a task, they are reduced map-side instead and repartitioned on write.
        """
        sample_df = df.select(self._partition.alias("_part"), *self.keys).sample(
            1 / _ROWS_PER_SAMPLE, seed=0
        )
        key_sizes_df = sample_df.groupBy("_part", *self.keys).agg(
            (F.count("*") * _ROWS_PER_SAMPLE * ROW_BYTES).alias("_size")
        )
        estimates = (
            key_sizes_df.groupBy("_part").agg(F.sum("_size"), F.max("_size")).collect()
        )
        sizes = {partition: size for partition, size, _ in estimates}
        total_bytes = sum(sizes.values())
        num_tasks = estimate_task_count(self.spark, total_bytes)
        if any(
            max_key_bytes > total_bytes / num_tasks for *_, max_key_bytes in estimates
        ):
            return latest_per_key(df, self.keys, order_col)
        repartitioned_df = repartition_balanced(
            df, self._partition, self.keys, sizes, num_tasks
        )
        return latest_per_key(repartitioned_df, [*self.keys, TASK_COLUMN], order_col)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, which must have unique keys. Existing rows are read only if compaction is needed."""
        layers = self._commit(df)
        if to_compact := {
            part: _select_layers_to_compact(commits)
            for part, commits in layers.items()
            if len(commits) > MAX_LAYERS
        }:
            self._commit(self._winners(to_compact), replacing=to_compact)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet. Input keys must be unique.

        Existing keys are pruned before any shuffle: first by range filters on the last key column, by which files
        are sorted, and then by a broadcast join with the input keys if there are few enough.
        """
        if not self._layers():
            self.upsert(df)
            return
        with self._staged(df) as (staged_df, affected_layers, _):
            last_key = col(self.keys[-1])
            key_ranges = (
                staged_df.groupBy(self._partition)
                .agg(F.min(last_key), F.max(last_key), F.count("*"))
                .collect()
            )
            candidates_df = self._scan(affected_layers).filter(
                any_of([last_key.between(low, high) for _, low, high, _ in key_ranges])
            )
            keys_df = staged_df.select(*self.keys)
            can_broadcast = sum(count for *_, count in key_ranges) <= MAX_BROADCAST_ROWS
            existing_df = candidates_df.join(
                broadcast(keys_df) if can_broadcast else keys_df, self.keys, "left_semi"
            )
            self.upsert(staged_df.join(existing_df, self.keys, "left_anti"))

    def replace_groups(self, df: DataFrame) -> None:
        """Replace all existing rows for each input key. The input may have any number of rows per key.

        A table with multiple rows per key must be written only through this method.
        """

        def merge_groups(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return lookup_join(
                existing_df,
                new_df.select(*self.keys).distinct(),
                self.keys,
                "left_anti",
            ).unionByName(new_df)

        self.merge(df, merge_groups)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching `keys`, which must also include the columns used by `partition`."""
        if self._layers():
            padded_df = create_small_df(self.spark, [], self.schema).unionByName(
                keys, allowMissingColumns=True
            )
            self.merge(
                padded_df,
                lambda existing_df, deletes_df: existing_df.join(
                    deletes_df, self.keys, "left_anti"
                ),
            )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        dealt: bool = False,
    ) -> None:
        """Rewrite the affected partitions as `merge_fn(existing_df, df)`. Intended for bulk changes.

        The first write to a table stores the rows unchanged. With `dealt`, which requires unique keys, both sides
        are co-partitioned. If `merge_fn` also joins on `TASK_COLUMN` and keeps it, no further shuffle is needed.
        """
        if not self._layers():
            self._commit(df)
            return
        with self._staged(df) as (staged_df, affected_layers, sizes):
            sides = [self._winners(affected_layers), staged_df]
            if dealt:
                num_tasks = estimate_task_count(self.spark, sum(sizes.values()))
                sides = [
                    repartition_balanced(
                        side, self._partition, self.keys, sizes, num_tasks
                    )
                    for side in sides
                ]
            self._commit(merge_fn(*sides), replacing=affected_layers)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by earlier runs. They can be deleted while no write is in progress."""
        referenced = set(_layer_folders(self._layers()))
        all_folders = (
            f"{commit}/{partition}"
            for commit in files.children(self.spark, self.path, "commit-")
            for partition in files.children(
                self.spark, f"{self.path}/{commit}", "part="
            )
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _layers(self) -> Layers:
        return self._manifest.load().get("layers", {})

    def _scan(self, layers: Layers) -> DataFrame:
        if not layers:
            return create_small_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{f}" for f in _layer_folders(layers))
        )

    def _winners(self, layers: Layers) -> DataFrame:
        """Read the current rows. Only partitions with multiple layers need deduplication."""
        multi_layer = {
            part: commits for part, commits in layers.items() if len(commits) > 1
        }
        df = self._scan(
            {
                part: commits
                for part, commits in layers.items()
                if part not in multi_layer
            }
        )
        if multi_layer:
            order_col = struct(self.version, "_commit") if self.version else "_commit"
            df = df.unionByName(
                latest_per_key(self._scan(multi_layer), self.keys, order_col)
            )
        return df.drop("_commit")

    def _write(self, df: DataFrame, folder: str, commit_number: int) -> list[str]:
        """Write the rows to a new folder and return its partition folder names."""
        schema = extend_schema(self._stored_schema, "part string")
        is_repartitioned = TASK_COLUMN in df.columns
        table = FileTable(
            self.spark,
            folder,
            schema,
            "part",
            regroup=not is_repartitioned,
            order=self.keys[-1],
        )
        table.append(
            df.withColumns({"_commit": lit(commit_number), "part": self._partition})
        )
        return files.children(self.spark, folder, "part=")

    @contextmanager
    def _staged(
        self, df: DataFrame
    ) -> Iterator[tuple[DataFrame, Layers, dict[str, int]]]:
        """Stage the rows so retries cannot change them; yield them with the affected partitions' layers and sizes.

        A partition's size is the estimated in-memory size of its existing and new rows.
        """
        with scratch_folder(self.spark, "staged") as folder:
            staging_table = FileTable(self.spark, folder, self.schema)
            staging_table.append(df)
            staged_df = staging_table.read()
            layers = self._layers()
            affected_layers = {}
            sizes = {}
            for partition, count in (
                staged_df.groupBy(self._partition).count().collect()
            ):
                sizes[partition] = count * ROW_BYTES
                if (name := _partition_folder_name(self.spark, partition)) in layers:
                    affected_layers[name] = layers[name]
                    sizes[partition] += (
                        sum(layers[name].values()) * _MEMORY_PER_STORED_BYTE
                    )
            yield staged_df, affected_layers, sizes

    def _commit(self, df: DataFrame, replacing: Layers | None = None) -> Layers:
        previous_manifest = self._manifest.load()
        commit_number, layers = previous_manifest.get(
            "commit", 0
        ) + 1, previous_manifest.get("layers", {})
        commit = f"commit-{commit_number:012d}-{secrets.token_hex(4)}"
        self._manifest.made(commit)
        for partition in self._write(df, f"{self.path}/{commit}", commit_number):
            self._manifest.made(f"{commit}/{partition}")
            size = files.size_in_bytes(self.spark, f"{self.path}/{commit}/{partition}")
            layers.setdefault(partition, {})[commit] = size
        for partition, commits in (replacing or {}).items():
            layers[partition] = {
                name: size
                for name, size in layers[partition].items()
                if name not in commits
            }
        layers = {
            partition: commits for partition, commits in layers.items() if commits
        }
        metadata = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "version": self.version,
        }
        self._manifest.save({**metadata, "commit": commit_number, "layers": layers})

        # Retain replaced layers for one more commit so that in-flight readers can finish.
        self._manifest.release(self._superseded)
        unreferenced_commits = (
            {commit}.union(*(replacing or {}).values()).difference(*layers.values())
        )
        self._superseded = [*_layer_folders(replacing or {}), *unreferenced_commits]
        return layers


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table, such as an index or a stream summary, using the schema and keys in its manifest."""
    metadata = Manifest(spark, path).load()
    if "keys" not in metadata:
        raise FileNotFoundError(f"there is no keyed table in {path}")
    schema = StructType.fromJson(metadata["schema"])
    return KeyedTable(
        spark, path, schema, metadata["keys"], version=metadata["version"]
    ).read()


def create_measurement_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    period: int = DAY,
    version: str | None = None,
) -> KeyedTable:
    """Create a table keyed by device and epoch, partitioned into intervals of `period` seconds.

    The period is fixed for the lifetime of the table. Implausible epochs from faulty clocks share one partition.
    """
    period_start = when(
        is_plausible_epoch("timestamp_epoch"),
        period_number("timestamp_epoch", period) * period,
    )
    return KeyedTable(spark, path, schema, READING_KEY, period_start, version)
