"""The manifest file that tracks a table's active folders."""

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from isotherm.runtime import files

_RETAINED_VERSIONS = 3


class Manifest:
    """A versioned table manifest. A commit writes new folders, then the next version; the highest version is current.

    Each version is published atomically by renaming to a new path. An interrupted commit therefore leaves the
    table unchanged, even on file systems that cannot overwrite a file atomically.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark, self._table_path = spark, table_path
        self._made: set[str] = set()

    def load(self) -> dict:
        version = self._latest_edition()
        return (
            json.loads(
                files.read_text(self._spark, f"{self._table_path}/_manifest/{version}")
            )
            if version
            else {}
        )

    def save(self, content: dict) -> None:
        version = self._latest_edition() + 1
        files.write_text(
            self._spark, f"{self._table_path}/_manifest/{version}", json.dumps(content)
        )
        self.made(f"_manifest/{version}")
        self.release([f"_manifest/{version - _RETAINED_VERSIONS}"])

    def made(self, *folders: str) -> None:
        """Record folders written by this run, as paths relative to the table."""
        self._made.update(folders)

    def release(self, folders: Iterable[str]) -> None:
        """Delete the given obsolete folders if this run wrote them. Folders from other runs are left in place."""
        for folder in self._made.intersection(folders):
            file_system, hadoop_path = files.resolve_hadoop_path(
                self._spark, f"{self._table_path}/{folder}"
            )
            file_system.delete(hadoop_path, True)
            self._made.remove(folder)

    def _latest_edition(self) -> int:
        names = files.children(self._spark, f"{self._table_path}/_manifest", "")
        return max((int(name) for name in names if name.isdigit()), default=0)
