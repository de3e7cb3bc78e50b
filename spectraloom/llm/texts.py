"""Vectorized text processing with NumPy inside Spark tasks, in blocks of 1-2 MB."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spectraloom.llm.arrays import (
    from_binary,
    list_sums,
    lengths_to_offsets,
    ranges,
    release_memory,
    splitmix64,
    to_binary,
)
from spectraloom.runtime import ship_library

BLOCK_BYTES = 1_500_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

Columns = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines from a batch of texts.

    Segment ``i`` is ``vocabulary[ids[i]]`` and starts at byte ``starts[i]``. ``offsets`` delimits each text's segments.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> "Texts":
        """Build from a column that contains no nulls. ``lower`` lowercases ASCII letters only."""
        return cls(*from_binary(pc.ascii_lower(column) if lower else column, np.uint8))

    def flag(self, byte_values: bytes) -> np.ndarray:
        table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def count(self, byte_values: bytes) -> np.ndarray:
        return list_sums(self.flag(byte_values), self.offsets)

    def wide_characters(
        self, min_lead_byte: int = 0xC2
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, byte length and code point of each character with a lead byte >= ``min_lead_byte``."""
        starts = np.flatnonzero(self.data >= min_lead_byte)
        lead, *rest = self.data.take(
            starts + np.arange(4)[:, None], mode="clip"
        ).astype(np.int64)
        n_bytes = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        bits = (
            (lead & 0x7F >> n_bytes) << 18
            | (rest[0] & 63) << 12
            | (rest[1] & 63) << 6
            | rest[2] & 63
        )
        return starts, n_bytes, bits >> 6 * (4 - n_bytes)

    def _runs(
        self, mask: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of true values in ``mask``, splitting runs at ``cuts``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[cuts] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts

    def split(
        self, separators: bytes = WHITESPACE, cuts: np.ndarray | None = None
    ) -> TextSegments:
        """Split into non-empty segments on ``separators`` and before the byte offsets in ``cuts``."""
        mask = ~self.flag(separators)
        starts, lengths = self._runs(
            mask, self.offsets if cuts is None else np.append(self.offsets, cuts)
        )
        encoded = to_binary(
            self.data[mask], lengths_to_offsets(lengths)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, self.offsets)
        return TextSegments(
            encoded.indices.to_numpy(), encoded.dictionary, starts, lengths, offsets
        )

    def hash_words(
        self, is_separator: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit word hashes and each text's offset into them. Words are split on whitespace by default."""
        hashes, starts = self.hash_runs(
            self.flag(WHITESPACE) if is_separator is None else is_separator,
            self.offsets,
        )
        return hashes, np.searchsorted(starts, self.offsets)

    def hash_runs(
        self, is_separator: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start offset of each byte run delimited by separators or ``cuts``."""
        starts, lengths = self._runs(~is_separator, cuts)
        windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )

        def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            """Hash up to eight bytes at each position, salted with the distance to the end of the word."""
            n_remaining = n_remaining.view(np.uint64)
            return splitmix64(
                (windows[positions] << 64 - 8 * np.minimum(n_remaining, 8))
                + n_remaining * 0x9E3779B97F4A7C15
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes, starts


def _byte_offsets(column: pa.Array) -> np.ndarray:
    """Return the byte offsets of the values in a column of strings, binary values or lists of either."""
    if pa.types.is_list(column.type):
        return _byte_offsets(column.values)[column.offsets.to_numpy()]
    return lengths_to_offsets(pc.binary_length(column).to_numpy())


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``BLOCK_BYTES`` in ``column``. An oversized value gets its own block."""
    for batch in batches:
        offsets, start = _byte_offsets(batch[column]), 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    length = len(next(iter(columns.values())))

    def convert(field: pa.Field) -> pa.Array:
        values = columns.get(field.name, pa.nulls(length))
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([convert(field) for field in schema], schema=schema)


def stream_blocks(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
    column: str = "text",
) -> DataFrame:
    """Apply ``transform`` to the blocks of each partition, producing any number of output rows.

    The JVM and the Python worker each hold several off-heap copies of a batch, so the Arrow batch size is limited to
    about one block unless the session already configures it.
    """
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, BLOCK_BYTES * 15 // 16)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, arrow_schema)
            for columns in transform(_split_batches(batches, column))
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    added_schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace ``column`` with the columns ``compute`` derives from it, declared in the DDL string ``added_schema``."""
    passthrough_schema = df.drop(column).schema

    def transform(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            yield {name: block[name] for name in passthrough_schema.names} | compute(
                block[column]
            )

    return stream_blocks(
        df,
        transform,
        StructType(passthrough_schema.fields + StructType.fromDDL(added_schema).fields),
        column,
    )
