"""Read and write token IDs as Huffman-coded binary shards.

A token folder contains shard files and ``manifest.parquet``, which lists each shard with its starting token offset.
The manifest is written last, so files left by failed attempts are never read. The shard layout is little-endian:

1. ``HEADER``, which ends with the CRC-32 of the body;
2. one byte per symbol: its canonical code length, identical across shards;
3. one ``DOCUMENT_DTYPE`` record per document, in ascending ID order;
4. one 32-bit checkpoint per token block: the block's bit offset from the first byte of its document;
5. the encoded documents, each padded to a byte boundary.

Each block can be decoded independently.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from spectraloom.llm.arrays import (
    chunk_lists,
    from_binary,
    lengths_to_offsets,
    release_memory,
    run_starts,
    to_binary,
)
from spectraloom.llm.frames import doc_id, sanitize_text
from spectraloom.llm.huffman import HuffmanCode, code_lengths
from spectraloom.llm.texts import Columns, map_texts, stream_blocks
from spectraloom.llm.tokenizing import shared_encoder
from spectraloom.operators.ordering import with_position
from spectraloom.runtime import (
    collect_bounded,
    scratch_tables,
    repartition_by_row_count,
)
from spectraloom.sources import files
from spectraloom.sources.tables import Folder

MAGIC = b"HUFTOK01"
# Magic bytes, symbol count, tokens per block, document count, checksum.
HEADER = struct.Struct("<8sIIII")
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)

IDS_PER_DECODE = 2**20
SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    """In-memory representation of a shard file."""

    code: HuffmanCode
    block_size: int
    documents: np.ndarray
    checkpoints: np.ndarray
    payload: np.ndarray

    def to_bytes(self) -> bytes:
        body = b"".join(
            part.tobytes()
            for part in (
                self.code.lengths,
                self.documents,
                self.checkpoints,
                self.payload,
            )
        )
        return (
            HEADER.pack(
                MAGIC,
                len(self.code.lengths),
                self.block_size,
                len(self.documents),
                zlib.crc32(body),
            )
            + body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        magic, n_symbols, block_size, n_documents, checksum = HEADER.unpack_from(
            content.ljust(HEADER.size)
        )
        body = np.frombuffer(content, np.uint8)[HEADER.size :]
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("not an intact token shard")
        lengths, documents, rest = np.split(
            body, [n_symbols, n_symbols + n_documents * DOCUMENT_DTYPE.itemsize]
        )
        documents = documents.view(DOCUMENT_DTYPE)
        _, n_blocks = chunk_lists(lengths_to_offsets(documents["n_tokens"]), block_size)
        checkpoints, payload = np.split(rest, [4 * n_blocks.sum()])
        return cls(
            HuffmanCode(lengths),
            block_size,
            documents,
            checkpoints.view("<u4"),
            payload,
        )

    def decode(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode the documents in ``[start, end)``, returning their token IDs and per-document offsets."""
        n_tokens = self.documents["n_tokens"].astype(np.int64)
        blocks = lengths_to_offsets(-(-n_tokens // self.block_size))[start : end + 1]
        byte_offsets = lengths_to_offsets(self.documents["n_bytes"])[start : end + 1]
        bit_offsets = self.checkpoints[blocks[0] : blocks[-1]] + np.repeat(
            8 * (byte_offsets[:-1] - byte_offsets[0]), np.diff(blocks)
        )
        offsets = lengths_to_offsets(n_tokens[start:end])
        return (
            self.code.decode(
                self.payload[byte_offsets[0] : byte_offsets[-1]],
                bit_offsets,
                offsets,
                self.block_size,
            ),
            offsets,
        )


def _get_vocabulary_size(spark: SparkSession, definition: Broadcast) -> int:
    """Compute the vocabulary size in a task so that the driver never has to load the tokenizer."""
    dummy_df = spark.range(1, numPartitions=1).select(lit("").alias("text"))
    return map_texts(
        dummy_df,
        lambda _: {"n_ids": [shared_encoder(definition.value).n_ids]},
        "n_ids long",
    ).first()[0]


def _tokenize(
    docs: DataFrame, definition: Broadcast, end_id: int, dtype: np.dtype
) -> DataFrame:
    def compute(texts: pa.Array) -> Columns:
        ids, offsets = shared_encoder(definition.value).encode(texts)
        terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
        return {"ids": to_binary(terminated_ids, offsets + np.arange(len(offsets)))}

    return map_texts(docs.select(doc_id(), sanitize_text()), compute, "ids binary")


def _count_token_ids(
    tokenized: DataFrame, n_symbols: int, dtype: np.dtype
) -> np.ndarray:
    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Tokenization is complete, so release the worker's word cache.
        shared_encoder.cache_clear()
        partial_counts = np.zeros(n_symbols, np.int64)
        for block in blocks:
            partial_counts += np.bincount(
                from_binary(block["ids"], dtype)[0], minlength=n_symbols
            )
        yield {
            "id": np.flatnonzero(partial_counts),
            "n": partial_counts[partial_counts > 0],
        }

    totals = (
        stream_blocks(
            tokenized.select("ids"), count_partition, "id long, n long", "ids"
        )
        .groupBy("id")
        .sum("n")
    )
    ids, sums = collect_bounded(totals, n_symbols, "the counts of token ids").columns
    counts = np.zeros(n_symbols, np.int64)
    counts[ids.to_numpy()] = sums.to_numpy()
    return counts


def _compress(
    tokenized: DataFrame, code: HuffmanCode, block_size: int, dtype: np.dtype
) -> DataFrame:
    def compute(column: pa.Array) -> Columns:
        ids, offsets = from_binary(column, dtype)
        payload, byte_offsets, bit_offsets = code.encode(ids, offsets)
        blocks, n_blocks = chunk_lists(offsets, block_size)
        checkpoints = pa.array(
            bit_offsets[blocks[:-1]] - np.repeat(8 * byte_offsets[:-1], n_blocks),
            pa.uint32(),
        ).to_numpy()
        return {
            "n_tokens": np.diff(offsets),
            "checkpoints": to_binary(checkpoints, lengths_to_offsets(n_blocks)),
            "payload": to_binary(payload, byte_offsets),
        }

    return map_texts(
        tokenized, compute, "n_tokens long, checkpoints binary, payload binary", "ids"
    )


def _iter_document_ranges(
    n_tokens: np.ndarray, size: int, offset: int = 0
) -> Iterator[tuple[int, int]]:
    """Iterate over index ranges of documents that start in the same ``size``-token interval."""
    return pairwise(
        [
            *np.flatnonzero(
                run_starts((offset + lengths_to_offsets(n_tokens)[:-1]) // size)
            ),
            len(n_tokens),
        ]
    )


def _group_into_shards(
    blocks: Iterator[pa.RecordBatch], ids_per_shard: int
) -> Iterator[pa.Table]:
    pending, token_offset = [], 0
    for block in blocks:
        n_tokens = block["n_tokens"].to_numpy()
        for start, end in _iter_document_ranges(n_tokens, ids_per_shard, token_offset):
            pending.append(block.slice(start, end - start))
            token_offset += n_tokens[start:end].sum()
            if token_offset >= ids_per_shard:
                yield pa.Table.from_batches(pending)
                pending = []
                token_offset = token_offset % ids_per_shard
    if pending:
        yield pa.Table.from_batches(pending)


def _write_shards(
    ordered: DataFrame,
    folder: str,
    code: HuffmanCode,
    block_size: int,
    ids_per_shard: int,
) -> DataFrame:
    def write_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_idx, rows in enumerate(_group_into_shards(blocks, ids_per_shard)):
            payload, byte_offsets = from_binary(rows["payload"], np.uint8)
            fields = [
                rows["doc_id"].fill_null(0),
                rows["doc_id"].is_valid(),
                rows["n_tokens"],
                np.diff(byte_offsets),
            ]
            documents = np.rec.fromarrays(fields, DOCUMENT_DTYPE)
            content = Shard(
                code,
                block_size,
                documents,
                from_binary(rows["checkpoints"], "<u4")[0],
                payload,
            ).to_bytes()
            name = f"{TaskContext.get().partitionId():07d}-{shard_idx:06d}-{uuid.uuid4().hex[:12]}.huf"
            with files.publish_binary(f"{folder}/{name}") as stream:
                stream.write(content)
            yield {
                "file": [name],
                "n_tokens": [int(documents["n_tokens"].sum())],
                "n_bytes": [len(content)],
            }

    return stream_blocks(
        ordered, write_partition, "file string, n_tokens long, n_bytes long", "payload"
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = 18,
    block_size: int = 128,
    ids_per_shard: int = 2**23,
) -> DataFrame:
    """Tokenize all documents, append ``end_id`` to each and write them in ascending document ID order.

    The Huffman code is built from corpus-wide token counts, and documents are compressed before sorting. Returns the
    manifest: ``file, n_tokens, n_bytes, start``. A null or empty text produces only ``end_id``, and a document is never
    split across shards. All rows are written, including duplicates, with ID ties broken by content and null IDs last.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        files.read_bytes(spark, tokenizer_file).decode()
    )
    n_symbols = max(_get_vocabulary_size(spark, definition), end_id + 1)
    dtype = np.min_scalar_type(n_symbols - 1)
    with scratch_tables(spark) as store:
        tokenized = store(_tokenize(docs, definition, end_id, dtype))
        code = HuffmanCode(
            code_lengths(_count_token_ids(tokenized, n_symbols, dtype), max_bits)
        )
        release_memory()
        order = [col("doc_id").asc_nulls_last(), xxhash64("payload", "n_tokens")]
        ordered = (
            _compress(tokenized, code, block_size, dtype)
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
        shards = store(
            _write_shards(
                ordered,
                files.qualify_path(spark, folder),
                code,
                block_size,
                ids_per_shard,
            )
        )
        return Folder(spark, folder).write(
            "manifest", with_position(shards, ["file"], name="start", length="n_tokens")
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into a DataFrame with columns ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's global token offset, and ``ids`` contains little-endian unsigned 32-bit integers.
    """
    location = files.qualify_path(spark, folder)

    def read_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for block in blocks for entry in block.to_pylist()):
            with files.open_binary(f"{location}/{entry['file']}") as stream:
                shard = Shard.from_bytes(stream.read())
            starts = entry["start"] + lengths_to_offsets(shard.documents["n_tokens"])
            for start, end in _iter_document_ranges(
                shard.documents["n_tokens"], IDS_PER_DECODE
            ):
                documents = shard.documents[start:end]
                ids, offsets = shard.decode(start, end)
                yield {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": starts[start:end],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(ids, offsets),
                }

    manifest = repartition_by_row_count(
        Folder(spark, folder).read("manifest"), "file", SHARDS_PER_TASK
    )
    return stream_blocks(
        manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
        "file",
    )
