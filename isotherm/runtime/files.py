"""Small-file operations on any file system Spark is configured for."""

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

# Spark's CSV reader treats a line containing only spaces and control characters as blank.
_BLANK_CHARS = "".join(map(chr, range(33)))
_BYTE_ORDER_MARK = "\ufeff"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with `prefix`, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name
        for entry in entries
        if (name := entry.getPath().getName()).startswith(prefix)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _local_file(spark: SparkSession, path: str) -> Path | None:
    """Return a `Path` if `path` is on a locally mounted file system, otherwise None."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def read_text(spark: SparkSession, path: str) -> str:
    if local_path := _local_file(spark, path):
        return local_path.read_bytes().decode()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_lines(spark: SparkSession, uris: Iterable[str]) -> dict[str, str]:
    """Return the first non-blank line of each file that has one, without reading the rest of the file.

    Takes URIs as returned by `inputFiles` and keys the result by `_metadata.file_path`. As in a CSV scan, files are
    decompressed based on their extension, and a byte order mark is stripped from the start of both the file and the
    line. LF is the only line terminator.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop = jvm.org.apache.hadoop
    open_file = jvm.org.apache.spark.io.HadoopCodecStreams.createInputStream
    new_uri = jvm.java.net.URI
    new_path = hadoop.fs.Path
    new_reader = hadoop.util.LineReader
    new_text = hadoop.io.Text

    def read_first_line(uri: str) -> tuple[str, str | None]:
        hadoop_path = new_path(new_path(new_uri(uri)).toString())
        path = hadoop_path.toUri().toString()
        line_buffer = new_text()
        file_bom = _BYTE_ORDER_MARK
        with closing(new_reader(open_file(hadoop_conf, hadoop_path), b"\n")) as reader:
            while reader.readLine(line_buffer):
                line, file_bom = line_buffer.toString().removeprefix(file_bom), ""
                if line.strip(_BLANK_CHARS):
                    return path, line.removeprefix(_BYTE_ORDER_MARK)
        return path, None

    # Use threads because opening files on remote storage is I/O-bound.
    with ThreadPoolExecutor() as pool:
        return {
            path: line
            for path, line in pool.map(read_first_line, uris)
            if line is not None
        }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path and rename it, so that readers never see a partial write."""
    suffix = f".{uuid.uuid4().hex}.draft"
    if local_path := _local_file(spark, path):
        # Replace atomically: Hadoop deletes the target before renaming, so a crash in between would leave it missing.
        local_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = local_path.with_name(local_path.name + suffix)
        temp_path.write_bytes(text.encode())
        temp_path.replace(local_path)
        return
    file_system, temp_path = resolve_hadoop_path(spark, path + suffix)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, resolve_hadoop_path(spark, path)[1], options)
