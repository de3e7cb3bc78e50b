"""Read and write folders of text files as tables of ``file_name``, ``line_no`` and ``line_text``.

Spark writes each logical file as a partition directory ``file_name=<name>`` of numbered part files, so no single task
has to write it all and no rename or copy is needed afterwards. The parts are read as one file, concatenated in
numeric order. Plain files may exist alongside these directories; a plain file with the same name precedes the parts.

Lines end with LF or CRLF. Any other carriage return is treated as text.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from spectraloom.layout import KINDS
from spectraloom.runtime import broadcast_if_small, materialize
from spectraloom.sources import files
from spectraloom.sources.tables import Folder

# File name components that follow the kind, for worker shards and merged files.
SHARD_STEM = "rank"
COMBINED_STEM = "combined"
SUFFIX = ".dat"

# Large files are read in parallel splits. Lines are ordered by split, then by sequence number within the split.
_FILE_SPLIT_KEY = ["file_name", "part", "offset"]
SCAN_ORDER = (*_FILE_SPLIT_KEY, "serial")


def name_pattern(stem: str) -> str:
    """Return a glob pattern that matches files of both kinds with this stem."""
    return f"{{{','.join(KINDS)}}}_{stem}*{SUFFIX}"


def list_file_names(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the names of the files that match a glob pattern, including empty files."""
    names = {
        path.rpartition("/")[2]
        for path in files.glob_paths(spark, f"{folder}/{pattern}", files_only=True)
    }
    return names | {
        unquote(path.rpartition("=")[2])
        for path in files.glob_paths(spark, f"{folder}/file_name={pattern}")
    }


def scan_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the matching files as ``line_text`` plus ``SCAN_ORDER`` columns, which are not stable across evaluations."""

    def with_scan_order(df: DataFrame, file_name: Column, part: Column) -> DataFrame:
        value = make_valid_utf8("value")
        return df.select(
            file_name.alias("file_name"),
            part.alias("part"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("serial"),
            when(value.endswith("\r"), left(value, length(value) - 1))
            .otherwise(value)
            .alias("line_text"),
        )

    basename = col("_metadata.file_name")
    plain_files = Folder(spark, folder).loose_files(
        spark.read.format("text").option("lineSep", "\n"), pattern
    )
    lines = with_scan_order(
        plain_files, url_decode(replace(basename, lit("+"), lit("%2B"))), lit(-1)
    )
    if partition_dirs := files.glob_paths(spark, f"{folder}/file_name={pattern}"):
        reader = spark.read.schema("value string, file_name string").option(
            "basePath", folder
        )
        parts = reader.text(partition_dirs, lineSep="\n")
        lines = lines.union(
            with_scan_order(
                parts, col("file_name"), regexp_extract(basename, r"\d+", 0).cast("int")
            )
        )
    return lines


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the files whose names match a glob pattern. Line numbers start at 1 in each file.

    Numbering materializes the lines once. A row-for-row ``transform`` can be applied first to reduce their size.
    """
    lines = materialize(transform(scan_lines(spark, folder, pattern)))
    splits = lines.groupBy(*_FILE_SPLIT_KEY).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("part", "offset")
    )
    line_offsets = materialize(
        splits.select(
            *_FILE_SPLIT_KEY, (last_line_no - col("last_serial")).alias("shift")
        )
    )
    return lines.join(broadcast_if_small(line_offsets), _FILE_SPLIT_KEY).select(
        "file_name",
        (col("serial") + col("shift")).alias("line_no"),
        *lines.drop(*SCAN_ORDER).columns,
    )


def write_lines(
    lines: DataFrame, out: Folder, name: str, stem: str, order_by: Sequence[str] = ()
) -> None:
    """Write the folder ``name`` with one file ``<kind>_<stem>.dat`` per kind, without a shuffle.

    Lines are written in partition order, sorted by ``order_by`` within each partition.
    """
    lines = lines.withColumn("target", concat("kind", lit(f"_{stem}{SUFFIX}")))
    ordered = lines.sortWithinPartitions("target", *order_by).select(
        col("target").alias("file_name"), "line_text"
    )
    ordered.write.mode("overwrite").partitionBy("file_name").text(out.claim(name))
