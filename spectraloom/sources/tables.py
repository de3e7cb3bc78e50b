"""Folders of named Parquet tables.

Jobs read from a data folder and write to an output folder. Both store table ``name`` at ``name.parquet``,
a file or a folder of files, so the output of one job can be the input of the next. A folder's ``param_space``
defines the parameter columns of its tables, and its ``k_modes`` defines the length of its spectra.

Multi-study tables are partitioned by study. The virtual path ``studies/<key>`` exposes one study's partitions
as standalone tables, so any job can take a single study as its input.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, sha2, size, split, when
from pyspark.sql.streaming import DataStreamReader

from spectraloom.layout import (
    DEFAULT_RANGES,
    N_MODES,
    PARAMETERS,
    ParameterRange,
    build_parameter_space,
)
from spectraloom.runtime import (
    collect_bounded,
    create_local_df,
    get_shared_root,
    write_parquet,
)
from spectraloom.sources import files

log = logging.getLogger(__name__)

MAX_MODES = 100_000
MAX_PARAMETERS = 1_000

# A study's partition key is its name if that is path-safe, otherwise the SHA-256 of the name.
STUDY_KEY = "study_key"
_PLAIN_NAME = "[A-Za-z0-9][A-Za-z0-9_-]{0,62}"
_STUDY_FOLDER = re.compile("(.+)/studies/([^/]+)/?")

# Cap the micro-batch size so a backlog is checkpointed incrementally. Raise maxFileAge so files copied in
# with an old modification time are still processed; by default Spark skips those older than a week.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}

# Leading fields of the tables whose schemas end with one double column per parameter.
_LEADING_FIELDS = {
    "design_samples": "sample_id bigint",
    "prepared_params": "row_id bigint, kind string, split string",
}


def parameter_fields(parameters: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in parameters)


# DDL schemas of the known tables, using the default parameters.
SCHEMAS = {
    **{
        name: f"{fields}, {parameter_fields(PARAMETERS)}"
        for name, fields in _LEADING_FIELDS.items()
    },
    "param_space": "param string, dim_idx int, file_label string, lo double, hi double",
    "k_modes": "mode_idx bigint, k double",
    "shard_lines": "file_name string, line_no bigint, line_text string, written_at timestamp",
    "sweep_failures": "sample_id bigint, worker_rank int, logged_at timestamp, error_text string",
    "prepared_spectra": "row_id bigint, kind string, split string, log_values array<double>",
    "emulators": (
        "model_name string, kind string, input_names array<string>, input_mean array<double>, "
        "input_std array<double>, output_mean array<double>, output_std array<double>"
    ),
    "emulator_units": (
        "model_name string, layer_idx int, unit_idx int, weights array<double>, bias double, "
        "beta double, gamma double"
    ),
    "solver_configs": (
        "config_id bigint, title string, h double, omega_b double, omega_cdm double, n_s double, "
        "a_s double, tau double, m_nu double, n_ncdm int, n_ur double, redshifts array<double>, "
        "kh_min double, kh_max double, n_points int"
    ),
    "solver_points": (
        "config_id bigint, solver string, flavor string, z double, point_idx int, k double, "
        "pk double, computed_at timestamp"
    ),
    "studies": "study string, modes array<double>",
    "archive_files": "batch_id bigint, study string, file_name string, content binary",
}


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.file(name))

    def file(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table_path(self, name: str) -> str:
        direct_path = self.file(f"{name}.parquet")
        study_match = _STUDY_FOLDER.fullmatch(str(self.path))
        if study_match and not files.exists(self.spark, direct_path):
            return f"{study_match[1]}/{name}.parquet/{STUDY_KEY}={study_match[2]}"
        return direct_path

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.table_path(name))

    def schema(self, name: str) -> str:
        """Return the DDL schema of a known table, using this folder's parameters."""
        if name in _LEADING_FIELDS:
            return f"{_LEADING_FIELDS[name]}, {parameter_fields(self.parameters)}"
        return SCHEMAS[name]

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self.schema(name))
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.table_path(name))

    def loose_files(
        self, reader: DataFrameReader | DataStreamReader, pattern: str
    ) -> DataFrame:
        """Load this folder's top-level files that match a glob pattern, ignoring all other entries."""
        # Recursive lookup disables partition discovery, which would mistake sibling tables for partitions.
        df = reader.load(
            str(self.path), pathGlobFilter=pattern, recursiveFileLookup=True
        )
        depth = len(re.split("/+", files.qualify_path(self.spark, self.file("file"))))
        return df.filter(size(split("_metadata.file_path", "/+")) == depth)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        reader = self.spark.readStream.schema(self.schema(name)).options(
            **STREAM_OPTIONS
        )
        path = self.table_path(name)
        if files.is_file(self.spark, path):
            # The file stream source requires a directory.
            return self.loose_files(reader.format("parquet"), f"{name}.parquet")
        return reader.parquet(path)

    def claim(self, name: str) -> str:
        """Mark an entry as job output, so reruns may overwrite it, and return its path.

        An existing entry without a marker is treated as user data and raises ``FileExistsError``.
        """
        marker_path = self.file(f"_outputs/{name}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.file(name)):
                raise FileExistsError(
                    f"{self.file(name)} is not the output of a job; choose another output folder"
                )
            files.write_bytes(self.spark, marker_path, b"")
        return self.file(name)

    def claim_table(self, name: str) -> str:
        return self.claim(f"{name}.parquet")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table, overwriting any previous run's output, and return the written data."""
        return write_parquet(df, self.claim_table(name), partition_by)

    def write_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Write a table with dynamic partition overwrite, preserving partitions that have no rows in ``df``."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_by).parquet(self.claim_table(name))

    def write_by_study(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``write``, but partitioned by ``study``."""
        return self.write(
            name, df.withColumn(STUDY_KEY, _study_key()), [STUDY_KEY, *partition_by]
        ).drop(STUDY_KEY)

    def of_study(self, study: str) -> "Folder":
        """Return a view of the study-partitioned tables, restricted to one study."""
        key = (
            study
            if re.fullmatch(_PLAIN_NAME, study)
            else hashlib.sha256(study.encode()).hexdigest()
        )
        return self.child(f"studies/{key}")

    def _fetch(self, name: str, max_rows: int) -> pa.Table:
        return _collect_cached(
            self,
            name,
            max_rows,
            files.get_path_fingerprint(self.spark, self.table_path(name)),
        )

    @cached_property
    def _axis(self) -> np.ndarray:
        return self._fetch("k_modes", MAX_MODES).sort_by("mode_idx")["k"].to_numpy()

    def axis(self) -> np.ndarray:
        """Return the wavenumbers of ``k_modes`` in mode order. Cached after the first read."""
        return self._axis

    @property
    def n_modes(self) -> int:
        """The length of every spectrum in this folder: the axis length, or ``N_MODES`` if there is no axis."""
        return len(self.axis()) if self.has("k_modes") else N_MODES

    def write_axis(self, axis: np.ndarray) -> None:
        """Write the axis to ``k_modes``, unless an identical axis is already stored."""
        if self.has("k_modes") and np.array_equal(self.axis(), axis):
            return
        modes = pa.table({"mode_idx": np.arange(len(axis)), "k": axis})
        self.write("k_modes", self.spark.createDataFrame(modes).coalesce(1))
        vars(self).pop("_axis", None)

    def ranges(self) -> list[ParameterRange]:
        """Return the ranges in ``param_space`` in stored order, or the defaults if the table does not exist.

        Studies inherit the parameters of their parent folder.
        """
        if self.has("param_space"):
            table = (
                self._fetch("param_space", MAX_PARAMETERS)
                .sort_by("dim_idx")
                .select(ParameterRange._fields)
            )
            return build_parameter_space(
                tuple(row.values()) for row in table.to_pylist()
            )
        if study_match := _STUDY_FOLDER.fullmatch(str(self.path)):
            return Folder(self.spark, study_match[1]).ranges()
        log.debug("%s has no param_space; using the default ranges", self.path)
        return list(DEFAULT_RANGES)

    @property
    def parameters(self) -> tuple[str, ...]:
        """The parameter column names in stored order."""
        return tuple(r.param for r in self.ranges())

    def write_ranges(self, ranges: Sequence[ParameterRange]) -> None:
        """Write the ranges to ``param_space``, unless they match this folder's current ranges."""
        if list(ranges) != self.ranges():
            rows = [
                (r.param, dim_idx, r.file_label, r.lo, r.hi)
                for dim_idx, r in enumerate(ranges)
            ]
            self.write(
                "param_space", create_local_df(self.spark, rows, SCHEMAS["param_space"])
            )

    def labels(self) -> dict[str, str]:
        """Map each parameter to its label in archive files."""
        return {r.param: r.file_label for r in self.ranges()}

    def report(self, name: str, **metrics) -> None:
        """Log a job's metrics and write them as JSON alongside its tables."""
        log.info("%s: %.400s", name, metrics)
        files.write_bytes(
            self.spark,
            self.file(f"{name}.json"),
            json.dumps(metrics, indent=2).encode(),
        )

    def read_report(self, name: str) -> dict | None:
        """Return a report's metrics, or None if the file is missing or truncated."""
        path = self.file(f"{name}.json")
        if not files.exists(self.spark, path):
            return None
        try:
            return json.loads(files.read_bytes(self.spark, path))
        except json.JSONDecodeError:
            return None


def _study_key() -> Column:
    return when(col("study").rlike(rf"\A{_PLAIN_NAME}\z"), col("study")).otherwise(
        sha2("study", 256)
    )


@lru_cache(maxsize=32)
def _collect_cached(
    folder: Folder, name: str, max_rows: int, version: tuple[str, ...]
) -> pa.Table:
    """Collect and cache a small, frequently used table. A new ``version`` (path fingerprint) forces a reload."""
    return collect_bounded(folder.read(name), max_rows, f"the table {name}")


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new folder under the shared root."""
    if output_dir is None:
        output_dir = f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"
        log.info("writing to %s", output_dir)
    return Folder(spark, str(output_dir))
