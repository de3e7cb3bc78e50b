"""File access on any file system Spark is configured for.

Listing and small-file I/O use the Hadoop FileSystem API, so they work wherever Spark can read. Large binary
files are streamed through ``pyarrow.fs``, which is also available on executors.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession


def _get_hadoop_location(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _get_hadoop_location(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_location(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_location(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(
    spark: SparkSession, pattern: str, files_only: bool = False
) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_hadoop_location(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sorted(
        status.getPath().toString()
        for status in statuses
        if not files_only or status.isFile()
    )


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the path, size and modification time of a file or of each folder entry, for change detection."""
    fs, hadoop_path = _get_hadoop_location(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return tuple(
        sorted(
            f"{s.getPath().toString()} {s.getLen()} {s.getModificationTime()}"
            for s in statuses
        )
    )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_hadoop_location(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the ``with`` block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_hadoop_location(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging folder that survives interruptions and is deleted only if the ``with`` block succeeds."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_hadoop_location(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging folder from ``draft_folder`` to its final path, which must not exist yet."""
    fs, hadoop_path = _get_hadoop_location(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_hadoop_location(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"cannot publish {staging_path} as {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_hadoop_location(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_hadoop_location(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


@lru_cache(maxsize=64)
def _filesystem_from_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


def get_arrow_location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path. Absolute paths without a scheme are local."""
    scheme, _, rest = (f"file:{path}" if path.startswith("/") else path).partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    folder, _, name = rest.rpartition("/")
    fs, fs_path = _filesystem_from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(folder, safe='/:@')}"
    )
    return fs, f"{fs_path.rstrip('/')}/{name}"


def is_published(path: str) -> bool:
    """Return whether a file exists at a fully qualified path."""
    fs, fs_path = get_arrow_location(path)
    return fs.get_file_info(fs_path).is_file


def list_entries(path: str) -> list[pyarrow.fs.FileInfo]:
    """List a fully qualified folder non-recursively. Unlike Spark's listing, this includes empty and hidden files."""
    fs, fs_path = get_arrow_location(path)
    return fs.get_file_info(pyarrow.fs.FileSelector(fs_path))


def open_binary(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random access."""
    fs, fs_path = get_arrow_location(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish_binary(path: str) -> Iterator[pa.NativeFile]:
    """Write to a staging file and move it to the fully qualified path once it is complete.

    Each attempt has its own hidden staging file, so retried and speculative tasks cannot interleave writes.
    """
    fs, fs_path = get_arrow_location(path)
    folder = fs_path.rpartition("/")[0]
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(staging_path) as stream:
        yield stream
    fs.move(staging_path, fs_path)
