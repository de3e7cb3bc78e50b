"""Import and export jobs for single-machine tools. Every export is verified by reading it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists
from pyspark.sql.types import StructType

from spectraloom.functions import curves
from spectraloom.operators.axis import log_axis
from spectraloom.operators.examples import ROW_KEY
from spectraloom.plans.inputs import read_prepared_examples, read_prepared_tables
from spectraloom.plans.preparation import write_prepared
from spectraloom.sources import archives
from spectraloom.sources.packed_text import (
    AXIS_FILE,
    format_lines,
    is_record,
    parse_lines,
    read_axis_file,
    write_axis_file,
)
from spectraloom.sources.tables import Folder, output_folder


def export_packed_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the examples as packed text under ``packed``, partitioned by kind and split, inverting the log transform.

    Returns the records read back from the export, with each line validated against the exported axis file.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    axis = data.axis()
    columns = ["kind", "split", *data.parameters]
    records = read_prepared_examples(data).select(
        *columns, curves.pow10("log_values").alias("spectrum")
    )
    formatted = format_lines(records, len(axis), data.parameters)
    formatted.write.mode("overwrite").partitionBy("kind", "split").text(
        out.claim("packed")
    )
    write_axis_file(spark, out.claim(AXIS_FILE), axis)

    exported = spark.read.text(out.file("packed")).withColumnRenamed(
        "value", "line_text"
    )
    # An empty export has no partition directories, so Spark cannot infer the partition columns.
    lines = exported.to(
        StructType.fromDDL("kind string, split string, line_text string")
    )
    n_modes = len(read_axis_file(spark, out.file(AXIS_FILE)))
    return (
        parse_lines(lines, n_modes, data.parameters, strict=True)
        .filter(is_record())
        .select(*columns, "spectrum")
    )


def design_archive_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_archive: int = archives.DESIGN_ROWS,
    prefix: str = "",
) -> DataFrame:
    """Export the design to NPZ archives under ``design_archives`` and return the re-imported rows.

    Archives do not store ids, so ``row_pos`` numbers the rows in ``sample_id`` order. Nulls are read back as NaN.
    File names start with ``prefix``.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    labels = data.labels()
    archive_dir = archives.write_design(
        data.read("design_samples"), out, labels, rows_per_archive, prefix
    )
    return archives.read_design(spark, archive_dir, labels)


def spectra_archive_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_archive: int = archives.EXAMPLE_ROWS,
    kind: str | None = None,
    split: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Export the train and test sets to NPZ pairs under ``spectra_archives`` and return the re-imported rows.

    Exports every joined row whose spectrum has the axis length and no nulls, including NaN and infinite values.
    ``kind`` and ``split`` filter the import only; ``row_pos`` numbers each set's rows in ``row_id`` order.
    File names start with ``prefix``.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    labels, axis = data.labels(), data.axis()
    params, spectra = read_prepared_tables(data)
    dense = spectra.filter(
        (curves.length("log_values") == len(axis))
        & ~exists("log_values", lambda x: x.isNull())
    )
    archive_dir = archives.write_examples(
        params.join(dense, ROW_KEY), out, labels, axis, rows_per_archive, prefix
    )
    return archives.read_examples(
        spark, archive_dir, labels, axis, kind, split, prefix=prefix
    )


def import_design_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "*.npz",
) -> DataFrame:
    """Import the matching NPZ parameter archives in ``data_dir`` as ``design_samples``, using row positions as ids."""
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    design = archives.read_design(spark, data_dir, data.labels(), pattern)
    out.write_ranges(data.ranges())
    return out.write("design_samples", design.withColumnRenamed("row_pos", "sample_id"))


def import_example_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    axis_file: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Import series of NPZ pairs in ``data_dir`` into the prepared training tables. Archives can be of any size.

    The spectra must use the axis in ``axis_file``, or the standard axis by default. If ``prefix`` is None, any file
    name prefix matches. An invalid pair fails the job, since skipping it would shift the positions of all later rows.
    """
    data = Folder(spark, data_dir)
    axis = read_axis_file(spark, axis_file) if axis_file else log_axis()
    imported = archives.read_examples(
        spark, data_dir, data.labels(), axis, prefix=prefix
    )
    # Interleave the four (kind, split) sets to generate unique row ids without counting rows.
    set_idx = 2 * (col("kind") == "boost").cast("int") + (col("split") == "test").cast(
        "int"
    )
    examples = imported.select(
        (4 * col("row_pos") + set_idx).alias("row_id"),
        *imported.drop("row_pos").columns
    )
    return write_prepared(
        output_folder(spark, output_dir), examples, axis, data.ranges()
    )
