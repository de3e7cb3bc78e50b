"""Structured Streaming jobs. Each is a function of ``(spark, data_dir, output_dir, interval)``.

Each call ingests the Parquet files added to the data folder's table since the last call with the same
output folder, and returns the job's current result table. With a trigger ``interval`` such as "1 minute", it
runs until stopped. ``follow_text_shards`` does the same for a folder of growing text files.

Workers can flush hours late and no line may be dropped, so no job uses a watermark. Aggregates whose size is
independent of the line count are kept in Spark's state store; state that grows with it is stored in a table.
"""

from spectraloom.streaming.solvers import stream_solver_differences
from spectraloom.streaming.sweep import (
    stream_emulator_monitor,
    stream_ingest_spectra,
    stream_mode_statistics,
    stream_pair_kinds,
    stream_shard_activity,
    stream_sweep_progress,
)

__all__ = [
    "stream_emulator_monitor",
    "stream_ingest_spectra",
    "stream_mode_statistics",
    "stream_pair_kinds",
    "stream_shard_activity",
    "stream_solver_differences",
    "stream_sweep_progress",
]
