"""Parquet tables whose writes can be retried after a failure without duplicating rows."""

import secrets
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from isotherm.functions.columns import any_of
from isotherm.runtime import files
from isotherm.runtime.frames import as_struct, extend_schema, create_small_df
from isotherm.runtime.session import default_settings
from isotherm.sources.cursor import BatchOffsets
from isotherm.sources.manifest import Manifest

# Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
_TIMESTAMP_WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_BATCHES_PER_GROUP = 1_000


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. It includes the stream id because batch numbers restart with each new checkpoint."""

    stream_id: str
    number: int

    @classmethod
    def of_folder(cls, name: str) -> "Batch":
        stream_id, _, number = name.partition("=")[2].rpartition("-")
        return cls(stream_id, int(number))

    @property
    def key(self) -> str:
        return f"{self.stream_id}-{self.number:012d}"

    @property
    def shelf(self) -> str:
        """The parent folder for this batch's group, named after the last batch in the group's range."""
        last_number = (
            self.number - self.number % _BATCHES_PER_GROUP + _BATCHES_PER_GROUP - 1
        )
        return f"shelf={Batch(self.stream_id, last_number).key}"

    @property
    def folder(self) -> str:
        return f"{self.shelf}/batch={self.key}"

    def is_after(self, offsets: BatchOffsets) -> bool:
        return self.number > offsets.get(self.stream_id, -1)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the metadata columns `batch` and `inserted_at`. A sync can track the latter to catch late readings."""
        return df.withColumns(
            {"inserted_at": lit(datetime.now(UTC)), "batch": lit(self.key)}
        )


class FileTable:
    """A Parquet folder with an explicit schema, so that it can be read before the first write.

    Rows are rebalanced by the partition column before a write, which avoids small files even when partitions
    are skewed. Disable `regroup` for writes to only one or two partitions. If `order` is set, files are
    sorted by that column to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        *,
        regroup: bool = True,
        order: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self.partition_by = partition_by
        self.regroup = regroup
        self.order = order

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`.

        The overwrite is not atomic, so use it for data that can be recomputed, and a keyed table otherwise.
        """
        if self.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        # Only adaptive query execution can split a skewed partition, and stateful streams disable it.
        if (
            self.partition_by
            and self.regroup
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            df = df.hint("rebalance", self.partition_by)
        if self.order:
            df = df.sortWithinPartitions(*filter(None, [self.partition_by, self.order]))
        # With the default attempt id, which all jobs share, a commit would also publish the files of a crashed job.
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        with default_settings(df.sparkSession, _TIMESTAMP_WRITE_SETTINGS):
            df.write.options(**options).parquet(self.path, mode, self.partition_by)


class BatchTable:
    """An append-only streaming sink. Each batch overwrites its own partition, so retries are idempotent.

    Batches are grouped into folders of 1,000, so an up-to-date reader avoids listing old batches and their files.
    `compact` replaces many batches with a single folder containing a few files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self._stamped = extend_schema(schema, "inserted_at timestamp, batch string")
        self._manifest = Manifest(spark, path)

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        group_table = FileTable(
            self.spark,
            f"{self.path}/{batch.shelf}",
            self._stamped,
            "batch",
            regroup=False,
        )
        group_table.replace_partitions(batch.stamp(df))
        self._manifest.made(batch.folder)

    def read(self) -> DataFrame:
        return self.batches_after({})[0].drop("inserted_at", "batch")

    def batches_after(self, offsets: BatchOffsets) -> tuple[DataFrame, BatchOffsets]:
        """Return the rows of the batches after `offsets`, including metadata columns, and the new end offsets."""
        metadata = self._manifest.load()
        unread_compacted = [
            batch
            for offset in metadata.get("marks", {}).items()
            if (batch := Batch(*offset)).is_after(offsets)
        ]
        advanced_offsets = offsets | {
            batch.stream_id: batch.number for batch in unread_compacted
        }
        batches = self._list_batches(advanced_offsets)
        df = self._scan([batch.folder for batch in batches], basePath=self.path)
        if unread_compacted:
            already_read = any_of(
                [
                    col("batch").between(Batch(s, 0).key, Batch(s, last).key)
                    for s, last in offsets.items()
                ]
            )
            df = df.unionByName(self._scan([metadata["folder"]]).filter(~already_read))
        return df, advanced_offsets | {
            batch.stream_id: batch.number for batch in batches
        }

    def compact(
        self, df: DataFrame, offsets: BatchOffsets, note: str | None = None
    ) -> None:
        """Atomically replace the batches up to `offsets` with `df` and save `note`. `df` needs the metadata columns."""
        previous_folder = self._manifest.load().get("folder")
        folder = f"compacted-{uuid.uuid4().hex}"
        FileTable(self.spark, f"{self.path}/{folder}", self._stamped).append(
            df.hint("rebalance")
        )
        self._manifest.made(folder)
        self._manifest.save({"folder": folder, "marks": offsets, "note": note})
        self._manifest.release([previous_folder, *self._folded(offsets)])

    def compaction_note(self) -> str | None:
        return self._manifest.load().get("note")

    def unused_folders(self) -> list[str]:
        """List other runs' folders superseded by compaction. They can be deleted while no compaction is running."""
        metadata = self._manifest.load()
        stale_folders = sorted(
            set(files.children(self.spark, self.path, "compacted-"))
            - {metadata.get("folder")}
        )
        return [
            f"{self.path}/{folder}"
            for folder in [*stale_folders, *self._folded(metadata.get("marks", {}))]
        ]

    def _folded(self, offsets: BatchOffsets) -> list[str]:
        return [
            batch.folder
            for batch in self._list_batches({})
            if not batch.is_after(offsets)
        ]

    def _list_batches(self, offsets: BatchOffsets) -> list[Batch]:
        def list_newer(folder: str, prefix: str) -> list[Batch]:
            batches = map(Batch.of_folder, files.children(self.spark, folder, prefix))
            return [batch for batch in batches if batch.is_after(offsets)]

        return [
            batch
            for group_end in list_newer(self.path, "shelf=")
            for batch in list_newer(f"{self.path}/{group_end.shelf}", "batch=")
        ]

    def _scan(self, folders: list[str], **options: str) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self._stamped)
        reader = self.spark.read.schema(self._stamped).options(**options)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *self._stamped.names
        )
