"""Cluster runtime utilities: shared scratch storage, code distribution to executors,
and size limits on collects and broadcasts."""

import io
import itertools
import math
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spectraloom.sources import files

T = TypeVar("T")

MAX_BROADCAST_ROWS = 1_000_000

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1_400_000

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, as configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spectraloom-"))
    return sc.getCheckpointDir()


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    for name, data_type in rows.dtypes:
        if data_type == "array<double>":
            # Spectrum values rarely repeat, so dictionary encoding only adds overhead.
            writer = writer.option(
                f"parquet.enable.dictionary#{name}.list.element", "false"
            )
    writer.parquet(path)
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in rows.columns]
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*quoted_cols)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table in the shared directory.

    The result survives executor loss, and later reads benefit from column pruning.
    """
    spark = rows.sparkSession
    temp_dir = files.make_temporary_folder(spark, get_shared_root(spark))
    return write_parquet(rows, f"{temp_dir}/rows", partition_by)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Unlike writing a table, this preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    table_ids = itertools.count()
    with files.temporary_folder(spark, get_shared_root(spark)) as temp_dir:
        yield lambda rows: write_parquet(rows, f"{temp_dir}/{next(table_ids)}")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``max_rows`` rows; else return it unchanged."""
    return broadcast(df) if df.count() <= max_rows else df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame of bounded size to the driver as an Arrow table, failing fast if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description}: expected at most {max_rows} rows")
    return table


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Spark's default allows thousands of spectra per batch, and a worker holds several copies of each batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from driver-side rows. It has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def compute_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count for compute-heavy rows, rounded up to a multiple of the slot count to avoid idle slots."""
    n_slots = spark.sparkContext.defaultParallelism
    return max(1, min(n_rows, n_slots * math.ceil(n_rows / (n_slots * rows_per_task))))


def repartition_by_row_count(
    rows: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition small, compute-heavy rows on ``key``, sizing partitions by row count instead of bytes."""
    return rows.repartition(
        compute_task_count(rows.sparkSession, rows.count(), rows_per_task), key
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that tasks can import it, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was already distributed as an archive through --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{files.make_temporary_folder(spark, get_shared_root(spark))}/{package_dir.name}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
