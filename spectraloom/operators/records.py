"""Parsing, deduplication and joins for the records that a sweep writes to its shards.

Records have no id. Their parameters, compared numerically, are the only join key to the design and to the
other kind. Reruns can duplicate a sample any number of times, so records are always deduplicated by an
aggregation before any join.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    least,
    lit,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spectraloom.functions.numeric import all_of, is_finite
from spectraloom.layout import KINDS
from spectraloom.operators.keyed import first_per_key, last_per_key, skew_safe_join
from spectraloom.sources.packed_text import is_clean, parse_lines
from spectraloom.sources.text_folders import SHARD_STEM, SUFFIX

LINE_KEY = ("file_name", "line_no")


def parameter_columns(df: DataFrame) -> list[str]:
    """Return the parameter columns of records, design samples or examples: their only scalar double columns."""
    return [name for name, data_type in df.dtypes if data_type == "double"]


def sample_key(records: DataFrame) -> list[str]:
    """Return the deduplication key. ``kind`` is last, as sorting is fastest with a high-cardinality first column."""
    return [*parameter_columns(records), "kind"]


def file_kind(stem: str = SHARD_STEM) -> Column:
    """Extract the kind from a ``file_name`` matching ``<kind>_<stem>*.dat``, or null for any other file."""
    name = col("file_name")
    return coalesce(
        *[
            when(name.startswith(f"{kind}_{stem}") & name.endswith(SUFFIX), kind)
            for kind in KINDS
        ]
    )


def worker_rank() -> Column:
    """Extract the worker rank from a shard's ``file_name``, or -1 if the rank is missing or not numeric."""
    digits = regexp_extract(
        "file_name", rf"\A[a-z]+_{SHARD_STEM}([0-9]{{1,9}})\{SUFFIX}\z", 1
    )
    return coalesce(digits.try_cast("int"), lit(-1))


def filter_shard_lines(lines: DataFrame, stem: str = SHARD_STEM) -> DataFrame:
    """Keep only the lines from files that match the shard name pattern, and add their ``kind``."""
    return lines.withColumn("kind", file_kind(stem)).filter(col("kind").isNotNull())


def parse_clean_records(
    lines: DataFrame,
    n_modes: int,
    parameters: Sequence[str],
    with_spectrum: bool = True,
) -> DataFrame:
    """Parse shard lines and return the clean records with their source metadata, kind, parameters and spectrum."""
    parsed = parse_lines(filter_shard_lines(lines), n_modes, parameters, with_spectrum)
    return parsed.filter(is_clean()).drop(
        "verdict", "n_tokens", "bad_position", "rejected_text"
    )


def get_time_range(lines: DataFrame) -> tuple[int, int]:
    """Return the min and max ``written_at`` in epoch microseconds (time zone independent), or zeros if none exist."""
    return tuple(
        lines.agg(
            *[
                coalesce(unix_micros(agg("written_at")), lit(0))
                for agg in (F.min, F.max)
            ]
        ).first()
    )


def written_between(start: int, end: int) -> Column:
    """Return an inclusive ``written_at`` filter from epoch microseconds that supports Parquet predicate pushdown."""
    return col("written_at").between(
        timestamp_micros(lit(start)), timestamp_micros(lit(end))
    )


def split_by_time(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split lines into batches covering equal ``written_at`` intervals. Null timestamps go in the first batch."""
    min_ts, max_ts = get_time_range(lines)
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // n_batches for i in range(n_batches + 1)
    ]
    conditions = [
        written_between(start, stop - 1) for start, stop in pairwise(boundaries)
    ]
    return [
        lines.filter(condition)
        for condition in [conditions[0] | isnull("written_at"), *conditions[1:]]
    ]


def get_first_records(records: DataFrame) -> DataFrame:
    """Return the first record for each sample and kind, ordered by file name and then line number."""
    return first_per_key(records, sample_key(records), struct(*LINE_KEY))


def recency_key() -> Column:
    """Return the sort key for recency: timestamp (nulls are oldest), then file name and line number."""
    return struct("written_at", *LINE_KEY)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each sample and kind."""
    return last_per_key(records, sample_key(records), recency_key())


def pivot_by_kind(records: DataFrame) -> DataFrame:
    """Pivot to one row per sample with its first ``linear`` and first ``boost`` record, or null where missing.

    A single aggregation both deduplicates and pivots, so spectra are shuffled only once.
    """
    record = struct(*LINE_KEY, "spectrum")
    return records.groupBy(*parameter_columns(records)).agg(
        *[F.min(when(col("kind") == kind, record)).alias(kind) for kind in KINDS]
    )


def has_both_kinds() -> Column:
    """Return a condition matching the ``pivot_by_kind`` rows that have a record of both kinds."""
    return col("linear").isNotNull() & col("boost").isNotNull()


def with_sample_id(records: DataFrame, design: DataFrame) -> DataFrame:
    """Add the smallest ``sample_id`` among the design samples that match each record's finite parameters."""
    parameters = parameter_columns(design)
    sample_ids = (
        design.filter(all_of(map(is_finite, parameters)))
        .groupBy(*parameters)
        .agg(F.min("sample_id").alias("sample_id"))
    )
    return skew_safe_join(records, sample_ids, parameters, "left")


def with_record_counts(design: DataFrame, lines: DataFrame, n_modes: int) -> DataFrame:
    """Add ``n_linear`` and ``n_boost``, the counts of clean records that match each design sample's parameters."""
    parameters = parameter_columns(design)
    counts = (
        parse_clean_records(
            lines.select("file_name", "line_text"),
            n_modes,
            parameters,
            with_spectrum=False,
        )
        .groupBy(*parameters)
        .agg(*[count_if(col("kind") == kind).alias(f"n_{kind}") for kind in KINDS])
    )
    return skew_safe_join(design, counts, parameters, "left").fillna(
        0, ["n_linear", "n_boost"]
    )


def find_incomplete_samples(
    design: DataFrame, lines: DataFrame, n_modes: int
) -> DataFrame:
    """Return the design samples that are missing a clean record for at least one kind."""
    sample_counts = with_record_counts(design, lines, n_modes)
    return sample_counts.filter(least("n_linear", "n_boost") == 0).select(
        *design.columns
    )
