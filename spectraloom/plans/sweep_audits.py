"""Audit reports on sweep output: progress, failures, reruns and invalid values."""

import math
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnan,
    least,
    lit,
    struct,
    substring_index,
    translate,
    when,
)

from spectraloom.functions.curves import explode_modes
from spectraloom.functions.numeric import is_positive, relative_difference
from spectraloom.layout import KINDS, PARAMETER_BINS
from spectraloom.operators.axis import with_wavenumber
from spectraloom.operators.design import by_parameter
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import find_consecutive_runs
from spectraloom.operators.records import (
    LINE_KEY,
    filter_shard_lines,
    sample_key,
    find_incomplete_samples,
    with_record_counts,
    worker_rank,
)
from spectraloom.plans.inputs import read_sweep_lines, read_sweep_records
from spectraloom.runtime import materialize
from spectraloom.sources.packed_text import is_clean, is_record, parse_lines
from spectraloom.sources.tables import Folder


def sweep_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shards, lines, clean records and failed samples per worker rank, with its first and last write times.

    Shards without a plain number in their file name are reported under rank -1.
    """
    data = Folder(spark, data_dir)
    lines = filter_shard_lines(data.read("shard_lines").drop("line_no"))
    parsed = parse_lines(lines, data.n_modes, data.parameters, with_spectrum=False)
    worker_stats = parsed.groupBy(worker_rank().alias("worker_rank")).agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_lines"),
        *[
            count_if(is_clean() & (col("kind") == kind)).alias(f"n_{kind}")
            for kind in KINDS
        ],
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    failures = (
        data.read("sweep_failures")
        .groupBy("worker_rank")
        .agg(count_distinct("sample_id").alias("n_failed_samples"))
    )
    count_cols = ["n_files", "n_lines", "n_linear", "n_boost", "n_failed_samples"]
    return (
        worker_stats.join(failures, "worker_rank", "full")
        .fillna(0, count_cols)
        .select("worker_rank", *count_cols, "first_written", "last_written")
    )


def sweep_sample_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every design sample with the shards and the failure log.

    A sample is 'done' if it has clean records of both kinds and 'half' if it has only one kind. With no
    clean records, it is 'failed' if a failure was logged and 'missing' otherwise.
    """
    data = Folder(spark, data_dir)
    failures = (
        data.read("sweep_failures")
        .distinct()
        .groupBy("sample_id")
        .agg(count("*").alias("n_failures"))
    )
    status = (
        when(least("n_linear", "n_boost") > 0, "done")
        .when(greatest("n_linear", "n_boost") > 0, "half")
        .when(col("n_failures") > 0, "failed")
        .otherwise("missing")
    )
    return (
        with_record_counts(
            data.read("design_samples"), data.read("shard_lines"), data.n_modes
        )
        .join(failures, "sample_id", "left")
        .fillna(0, ["n_failures"])
        .select(
            "sample_id", "n_linear", "n_boost", "n_failures", status.alias("status")
        )
    )


def pending_sample_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete samples as ranges of consecutive ids for resubmission."""
    data = Folder(spark, data_dir)
    pending = find_incomplete_samples(
        data.read("design_samples"), data.read("shard_lines"), data.n_modes
    )
    return find_consecutive_runs(pending, "sample_id").withColumn(
        "n_samples", col("last_id") - col("first_id") + 1
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the failure log and group it by cause, counting the affected samples and worker ranks.

    The cause is the text before the first colon, trimmed and lowercased (ASCII only), or 'unknown' if null or empty.
    """
    error_prefix = btrim(substring_index("error_text", ":", 1), lit(" \t\r\n"))
    normalized_prefix = translate(
        error_prefix, string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        Folder(spark, data_dir)
        .read("sweep_failures")
        .distinct()
        .groupBy(
            when(error_prefix != "", normalized_prefix)
            .otherwise("unknown")
            .alias("cause")
        )
        .agg(
            count("*").alias("n_failures"),
            count_distinct("sample_id").alias("n_samples"),
            count_distinct("worker_rank").alias("n_ranks"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
    )


def failure_rate_by_parameter(
    spark: SparkSession, data_dir: str, n_bins: int = PARAMETER_BINS
) -> DataFrame:
    """Compute the fraction of samples that failed at least once, per bin of each parameter's range.

    Shows the regions of the parameter space where the solver fails. Out-of-range values go to bin -1.
    """
    data = Folder(spark, data_dir)
    failed = (
        data.read("sweep_failures")
        .select("sample_id", lit(True).alias("failed"))
        .distinct()
    )
    samples = data.read("design_samples").join(failed, "sample_id", "left")
    return (
        by_parameter(samples, data.ranges(), n_bins, "failed")
        .groupBy("param", col("stratum").cast("int").alias("bin_idx"))
        .agg(count("*").alias("n_samples"), count("failed").alias("n_failed"))
        .withColumn("failure_rate", col("n_failed") / col("n_samples"))
    )


def rerun_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples with duplicate records and measure how much their spectra differ.

    ``n_versions`` is the number of distinct spectra, and ``max_spread`` is the maximum relative range across
    modes. Each group of duplicates is identified by its first line.
    """
    data = Folder(spark, data_dir)
    records = materialize(read_sweep_records(data))
    key_cols = sample_key(records)
    duplicates = materialize(
        records.groupBy(*key_cols)
        .agg(count("*").alias("n_records"), F.min(struct(*LINE_KEY)).alias("first"))
        .filter(col("n_records") > 1)
        .select("first.*", "kind", *data.parameters, "n_records")
    )
    versions = (
        skew_safe_join(records.drop(*LINE_KEY), duplicates, key_cols)
        .select(*LINE_KEY, "spectrum")
        .distinct()
    )
    conflict_stats = (
        versions.select(*LINE_KEY, explode_modes("spectrum", "value"))
        .groupBy(*LINE_KEY, "mode_idx")
        .agg(
            count("*").alias("n_versions"),
            relative_difference(F.max("value"), F.min("value")).alias("spread"),
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.max("n_versions").alias("n_versions"), F.max("spread").alias("max_spread")
        )
    )
    return duplicates.join(conflict_stats, list(LINE_KEY))


def bad_values_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with NaN, infinite, zero or negative values per kind and wavenumber."""
    data = Folder(spark, data_dir)
    value = col("value")
    counts = (
        parse_lines(
            filter_shard_lines(read_sweep_lines(data)).drop(*LINE_KEY),
            data.n_modes,
            data.parameters,
        )
        .filter(is_record())
        .select("kind", explode_modes("spectrum", "value"))
        .groupBy("kind", "mode_idx")
        .agg(
            count("*").alias("n_records"),
            count_if(isnan(value)).alias("n_nan"),
            count_if(F.abs(value) == math.inf).alias("n_inf"),
            count_if(value == 0).alias("n_zero"),
            count_if(is_positive(-value)).alias("n_negative"),
        )
    )
    return with_wavenumber(counts, data.axis())
