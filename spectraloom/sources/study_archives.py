"""Read and validate the NPZ files of studies: externally generated datasets, each with its own axis.

A study has numbered batches. A batch may contain a design and, per kind and split, a pair of
``<prefix><kind>_params_<split>.npz`` and ``<prefix><kind>_logpower_<split>.npz``. Files are rows of ``study``,
``batch_id``, ``file_name`` and ``source``, and axes are rows of ``study`` and ``modes``, so one query plan handles any
number of studies. Invalid inputs get a status and a reason instead of failing the job.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spectraloom.functions.curves import explode_modes
from spectraloom.functions.matrices import NewColumns
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import with_position
from spectraloom.sources.archive_rows import (
    PARAMS,
    Labels,
    inspect_archives,
    is_sound,
    judge_designs,
    judge_pairs,
    list_files,
    list_folders,
    pair_files,
    read_archives,
    scan_archives,
    top_folder,
)

DESIGN_FILE = "design.npz"
DESIGN_KEY = ("study", "batch_id")
PAIR_KEY = ("study", "batch_id", "prefix", "kind", "split")


def list_study_files(
    spark: SparkSession, folder: str, study: str | None = None
) -> DataFrame:
    """List the NPZ files under ``<study>/<batch_id>/``. If ``study`` is given, treat ``folder`` as its batch 0."""
    if study is None:
        batches = list_folders(
            list_folders(top_folder(spark, folder), "study"), "batch_id"
        )
    else:
        batches = top_folder(spark, folder).withColumns(
            {"study": lit(study), "batch_id": lit("0")}
        )
    valid_batches = batches.withColumn(
        "batch_id", col("batch_id").try_cast("bigint")
    ).filter(isnotnull("batch_id"))
    return list_files(valid_batches, col("file_name").endswith(".npz"))


def filter_design_files(archives: DataFrame, file_name: str = DESIGN_FILE) -> DataFrame:
    return archives.filter(col("file_name") == file_name).withColumn(
        "role", lit(PARAMS)
    )


def filter_example_files(archives: DataFrame, prefix: str | None = None) -> DataFrame:
    """Return the pair files that have no suffix, optionally filtered by ``prefix``."""
    pairs = pair_files(archives).filter(col("suffix") == "")
    return pairs if prefix is None else pairs.filter(col("prefix") == prefix)


def validate_designs(
    designs: DataFrame, studies: DataFrame, labels: Labels
) -> DataFrame:
    """Return one validation result per design. Designs of unknown studies are unsolvable and marked 'other_axis'."""
    axes = studies.select("study", xxhash64("modes").alias("axis_key"))
    results = skew_safe_join(
        judge_designs(inspect_archives(designs, DESIGN_KEY, labels)),
        axes,
        ["study"],
        "left",
    )
    overrides = {"status": "other_axis", "reason": "the study has no axis"}
    no_axis = is_sound() & isnull("axis_key")
    return results.withColumns(
        {
            name: when(no_axis, text).otherwise(col(name))
            for name, text in overrides.items()
        }
    )


def validate_pairs(pairs: DataFrame, studies: DataFrame, labels: Labels) -> DataFrame:
    """Validate pairs against their study's axis, returning one row per pair with at least one existing file."""
    metadata = skew_safe_join(
        inspect_archives(pairs, PAIR_KEY, labels), studies, ["study"], "left"
    )
    return judge_pairs(metadata, col("modes")).drop("modes")


def read_pairs(
    pairs: DataFrame, validation_results: DataFrame, labels: Labels
) -> DataFrame:
    """Read valid pairs, assigning sequential ``row_id`` in ``PAIR_KEY`` order. Only validation results are sorted."""
    offsets = with_position(
        validation_results.filter(is_sound()), PAIR_KEY, name="first", length="n_rows"
    )
    rows = read_archives(pairs, offsets, PAIR_KEY, labels)
    return rows.select(
        (col("first") + col("row_pos")).alias("row_id"),
        *rows.drop("first", "prefix").columns
    )


def compute_valid_means(
    pairs: DataFrame, validation_results: DataFrame, labels: Labels
) -> DataFrame:
    """Return the count and per-mode mean (``mean_log``) of all-finite rows, for each valid pair that has any.

    Tasks emit one partial sum per row range, so individual spectra are never shuffled.
    """

    def sum_rows(blocks: Iterator[dict[str, np.ndarray]]) -> Iterator[NewColumns]:
        n_usable, sums = 0, 0.0
        for block in blocks:
            is_finite = np.isfinite(np.column_stack(list(block.values()))).all(axis=1)
            n_usable = n_usable + int(is_finite.sum())
            sums = sums + block["log_values"][is_finite].sum(axis=0)
        if n_usable:
            yield {"n_usable": [n_usable], "sums": [sums]}

    return (
        scan_archives(
            pairs,
            validation_results,
            PAIR_KEY,
            labels,
            sum_rows,
            "n_usable bigint, sums array<double>",
        )
        .select(*PAIR_KEY, "n_usable", explode_modes("sums", "total"))
        .groupBy(*PAIR_KEY, "mode_idx")
        .agg(
            F.sum("n_usable").alias("n_usable"),
            (F.sum("total") / F.sum("n_usable")).alias("mean"),
        )
        .groupBy(*PAIR_KEY, "n_usable")
        .agg(
            sort_array(collect_list(struct("mode_idx", "mean")))["mean"].alias(
                "mean_log"
            )
        )
    )
