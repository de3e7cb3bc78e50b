"""Row counts for the reports that jobs write alongside their output tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat_ws, count_if

from spectraloom.runtime import collect_bounded

MAX_LABELS = 1_000


def count_by_category(df: DataFrame, *columns: str) -> dict[str, int]:
    """Count rows grouped by categorical columns, keyed by the slash-separated column values."""
    counts = df.groupBy(concat_ws("/", *columns).alias("label")).count()
    table = collect_bounded(counts, MAX_LABELS, "a report's counts").sort_by("label")
    return dict(zip(table["label"].to_pylist(), table["count"].to_pylist()))


def write_and_count(
    write: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    conditions: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, int]]:
    """Write ``df`` and count the rows matching each condition in the same pass, avoiding a second scan.

    Counts are collected in the write's final stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    counts = [
        count_if(condition).alias(label) for label, condition in conditions.items()
    ]
    written = write(df.observe(observation, *counts))
    # Spark optimizes away the entire plan, including the observation, when it can determine that the result is empty.
    return written, (
        observation.get
        if observation._jo.getRow().size()
        else dict.fromkeys(conditions, 0)
    )
