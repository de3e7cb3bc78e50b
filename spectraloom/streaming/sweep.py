"""Streaming jobs that process ``shard_lines`` while a sweep is still appending to it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    log10,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from spectraloom.emulator.scoring import score
from spectraloom.emulator.store import load_by_kind
from spectraloom.functions import curves
from spectraloom.functions.numeric import population_std
from spectraloom.operators.keyed import tiled_join
from spectraloom.operators.records import (
    LINE_KEY,
    parse_clean_records,
    filter_shard_lines,
    parameter_columns,
)
from spectraloom.runtime import scratch_tables
from spectraloom.sources.batched_table import BatchedTable, History, KeyedTable
from spectraloom.sources.packed_text import is_clean, parse_lines, passes
from spectraloom.sources.tables import Folder, output_folder
from spectraloom.streaming.running import (
    aggregate_sink,
    append_to_table,
    run_stream,
    small_state_session,
)

PROGRESS_WINDOW = "10 minutes"
BURST_GAP_MINUTES = 30
PAIRING_MINUTES = 5
BUCKET_MINUTES = 120

# The durations above, in microseconds.
_BURST_GAP_MICROS = BURST_GAP_MINUTES * 60_000_000
_PAIRING_MICROS = PAIRING_MINUTES * 60_000_000
_BUCKET_MICROS = BUCKET_MINUTES * 60_000_000

_SPAN_COLUMNS = ("first_written", "last_written", "n_lines")


def _filter_timestamped(lines: DataFrame) -> DataFrame:
    return lines.filter(col("written_at").isNotNull())


def stream_ingest_spectra(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and log-transform incoming shard lines with exactly-once semantics.

    Each micro-batch atomically commits both partitions of ``ingested_lines``: 'accepted' holds the clean records,
    and 'quarantine' holds the text and rejection reason of all other non-blank lines. Returns the accepted records.
    """
    source = Folder(spark, data_dir)
    output = output_folder(spark, output_dir)
    parsed = parse_lines(
        filter_shard_lines(source.stream("shard_lines")),
        source.n_modes,
        source.parameters,
    )
    routed = parsed.filter(passes("blank")).select(
        *[*LINE_KEY, "written_at", "kind", *source.parameters],
        when(is_clean(), curves.log10("spectrum")).alias("log_values"),
        when(is_clean(), "accepted").otherwise("quarantine").alias("route"),
        when(~is_clean(), col("verdict")).alias("reason"),
        "rejected_text",
    )
    ingested = append_to_table(
        routed, output, "ingested_lines", ["route", "kind"], interval
    )
    return ingested.filter(col("route") == "accepted").drop(
        "route", "reason", "rejected_text"
    )


def stream_emulator_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    variant: str = "main",
) -> DataFrame:
    """Score each new clean record against the emulator for its kind, to detect drift or a broken solver build.

    Appends to ``emulator_scores``.
    """
    source = Folder(spark, data_dir)
    output = output_folder(spark, output_dir)
    metrics = ["rms_resid", "max_abs_resid", "n_outside"]
    records = parse_clean_records(
        source.stream("shard_lines").drop("written_at"),
        source.n_modes,
        source.parameters,
    )
    scores = score(records, load_by_kind(source, variant), metrics, chosen_by="kind")
    return append_to_table(
        scores.select(*LINE_KEY, "kind", *metrics),
        output,
        "emulator_scores",
        ["kind"],
        interval,
    )


def stream_sweep_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``sweep_progress``: total, clean and rejected line counts per kind and 10-minute event-time window.

    State is limited to the counters for each window and kind, and a micro-batch upserts only the affected windows.
    """
    source = Folder(small_state_session(spark), data_dir)
    output = output_folder(spark, output_dir)
    lines = filter_shard_lines(_filter_timestamped(source.stream("shard_lines"))).drop(
        *LINE_KEY
    )
    progress = (
        parse_lines(lines, source.n_modes, source.parameters, with_spectrum=False)
        .filter(passes("blank"))
        .groupBy(window("written_at", PROGRESS_WINDOW), "kind")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_clean()).alias("n_clean"),
            count_if(~is_clean()).alias("n_rejected"),
        )
        .select(
            col("window.start").alias("window_start"),
            "kind",
            "n_lines",
            "n_clean",
            "n_rejected",
        )
    )
    table = KeyedTable(
        output, "sweep_progress", progress.schema, ["window_start", "kind"]
    )
    writer = progress.writeStream.outputMode("update").foreachBatch(
        aggregate_sink(table, table.upsert)
    )
    run_stream(writer, output, "sweep_progress", interval)
    return table.read()


def stream_mode_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``mode_statistics``: the mean, standard deviation and range of each mode's log value.

    This makes the training scalers available as soon as the sweep ends. State is one row per kind and mode.
    """
    source = Folder(small_state_session(spark), data_dir)
    output = output_folder(spark, output_dir)
    statistics = (
        parse_clean_records(
            source.stream("shard_lines").select("file_name", "line_text"),
            source.n_modes,
            source.parameters,
        )
        .select("kind", curves.explode_modes("spectrum", "value"))
        .withColumn("log_value", log10("value"))
        .groupBy("kind", "mode_idx")
        .agg(
            count("*").alias("n_records"),
            avg("log_value").alias("mean_log"),
            population_std("log_value").alias("std_log"),
            F.min("log_value").alias("min_log"),
            F.max("log_value").alias("max_log"),
        )
    )
    table = BatchedTable(output, "mode_statistics", statistics.schema)
    writer = statistics.writeStream.outputMode("complete").foreachBatch(
        aggregate_sink(table, table.replace)
    )
    run_stream(writer, output, "mode_statistics", interval)
    return table.read()


def _span_aggregates() -> list[Column]:
    return [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.min, F.max, F.sum), _SPAN_COLUMNS)
    ]


def _merge_bursts(spans: DataFrame) -> DataFrame:
    """Merge time spans at most ``BURST_GAP_MINUTES`` apart, returning one row per file with a ``bursts`` array."""
    file_window = Window.partitionBy("file_name").orderBy("first_written")
    prev_end = F.max("last_written").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            unix_micros("first_written") - unix_micros(prev_end) > _BURST_GAP_MICROS,
        )
        .withColumn("burst", count_if("opens").over(file_window))
        .groupBy("file_name", "burst")
        .agg(*_span_aggregates())
        .groupBy("file_name")
        .agg(collect_list(struct(*_SPAN_COLUMNS)).alias("bursts"))
    )


def stream_shard_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each shard's writes into ``shard_bursts`` to detect stalled workers and resubmissions.

    A gap of more than 30 minutes ends a burst. No such gap fits inside a 30-minute slot, so each micro-batch is
    pre-aggregated to one span per file and slot. These spans are merged with the stored bursts of the same files, so a
    late-arriving line can still merge two bursts, and rows for other files are not rewritten.
    """
    output = output_folder(spark, output_dir)
    lines = filter_shard_lines(
        _filter_timestamped(Folder(spark, data_dir).stream("shard_lines"))
    )
    spans = lines.select("file_name", "written_at", "written_at", lit(1)).toDF(
        "file_name", *_SPAN_COLUMNS
    )
    table = KeyedTable(
        output, "shard_bursts", _merge_bursts(spans).schema, ["file_name"]
    )

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        slot = floor(unix_micros("first_written") / _BURST_GAP_MICROS).alias("slot")
        new = batch_df.groupBy("file_name", slot).agg(*_span_aggregates()).drop("slot")
        stored = (
            table.read(before=batch_id)
            .join(new, "file_name", "left_semi")
            .select("file_name", inline("bursts"))
        )
        table.upsert(_merge_bursts(new.union(stored)), batch_id)

    run_stream(
        spans.writeStream.foreachBatch(upsert_bursts), output, "shard_bursts", interval
    )
    return table.read().select("file_name", inline("bursts"))


def _join_new_pairs(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join linear and boost records with equal parameters within the pairing interval, where at least one is new.

    The time slot is part of the join key, so reruns of a sample at other times are never compared.
    """
    parameters = parameter_columns(new_df)

    def slot(offset: int) -> Column:
        return floor((unix_micros("written_at") + offset) / (2 * _PAIRING_MICROS))

    def build_side(kind: str, slots: Column, *round_dfs: DataFrame) -> DataFrame:
        first, second = (
            df.withColumn("round", lit(round_idx))
            for round_idx, df in enumerate(round_dfs)
        )
        return (
            first.union(second)
            .filter(col("kind") == kind)
            .select(
                *[*parameters, "round", slots.alias("slot")],
                col("file_name").alias(f"{kind}_file"),
                col("line_no").alias(f"{kind}_line"),
                unix_micros("written_at").alias(f"{kind}_time"),
                col("spectrum").alias(kind),
            )
        )

    linear = build_side("linear", slot(0), new_df.union(history_df), new_df)
    boost = build_side(
        "boost",
        explode(array(slot(-_PAIRING_MICROS), slot(_PAIRING_MICROS))),
        new_df,
        history_df,
    )
    return (
        tiled_join(linear, boost, [*parameters, "slot", "round"])
        .filter(F.abs(col("linear_time") - col("boost_time")) <= _PAIRING_MICROS)
        .select(
            *["linear_file", "linear_line", "boost_file", "boost_line", *parameters],
            curves.product("linear", "boost").alias("nonlinear"),
        )
    )


def stream_pair_kinds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a solver call's non-linear spectrum to ``paired_spectra`` once both of its lines have arrived.

    Lines from the same call have equal parameters and were written at most five minutes apart. The matching line can
    arrive arbitrarily late, so records are stored in the ``seen_records`` table rather than in executor memory. Each
    micro-batch reads only the time buckets that could contain a match.
    """
    source = Folder(spark, data_dir)
    output = output_folder(spark, output_dir)
    records = parse_clean_records(
        _filter_timestamped(source.stream("shard_lines")),
        source.n_modes,
        source.parameters,
    )
    history = History(
        output, "seen_records", floor(unix_micros("written_at") / _BUCKET_MICROS)
    )
    pairs = BatchedTable(
        output, "paired_spectra", _join_new_pairs(records, records).schema
    )
    bounds = [
        timestamp_micros(unix_micros("written_at") + offset)
        for offset in (-_PAIRING_MICROS, _PAIRING_MICROS)
    ]

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materialize:
            new_df = materialize(batch_df)
            history.add(new_df, batch_id)
            history_df = history.near(
                new_df.withColumn("written_at", explode(array(*bounds))), batch_id
            )
            pairs.append(_join_new_pairs(new_df, history_df), batch_id)

    run_stream(
        records.writeStream.foreachBatch(append_pairs),
        output,
        "paired_spectra",
        interval,
    )
    return pairs.read()
