"""Find documents that share a PartEnum signature.

There are about as many signatures as words, and nearly all are unique. They are therefore packed into binary payloads,
at six bytes each, and shuffled to logical partitions (the ``lane`` column) that detect duplicates; only the duplicates
are expanded into rows. A signature that repeats within a batch is already known to be shared, so only one sentinel
entry (``TOKEN``) is sent to its partition. This prevents frequent signatures from causing skew.

A *slot* is one document's list of signatures for one size band.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    isnotnull,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from spectraloom.llm.arrays import (
    factorize,
    from_binary,
    to_list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    to_binary,
)
from spectraloom.llm.frames import DOC_KEY
from spectraloom.llm.partenum import JaccardSimilarity
from spectraloom.llm.texts import Columns, to_record_batch, stream_blocks
from spectraloom.operators.keyed import skew_safe_join

SIGNATURES_PER_PARTITION = 1_000_000

# The partition id is stored once per payload, and each entry's slot is an offset from the payload's base slot.
ENTRY_DTYPE = np.dtype([("code", "<u4"), ("slot", "<u2")])
TOKEN = 2**16 - 1
MAX_TEXTS_PER_BLOCK = TOKEN // 2

SLOT_FIELDS = "slot long, shared array<long>, doc_id long, content_key long, n_shingles long, spare long"


def _partition_signatures(
    batch: pa.RecordBatch, jaccard: JaccardSimilarity, n_partitions: int
) -> Iterator[Columns]:
    """Yield a batch's slot metadata rows, followed by its packed signature payloads."""
    shingles, offsets = jaccard.shingle_sets(batch["text"])
    signature_lists = jaccard.sign(shingles, offsets)
    signatures = (signature_lists.values % (n_partitions << 32)).view(np.int64)
    ids, distinct_signatures = factorize(signatures)
    is_duplicate = np.bincount(ids) > 1
    is_shared = is_duplicate[ids]

    doc_key_bytes = b"".join(
        batch[name].fill_null(0).to_numpy().tobytes() for name in DOC_KEY
    )
    base_slot = xxh3_64_intdigest(doc_key_bytes) >> 2
    slots = base_slot + np.arange(len(signature_lists.sets))
    yield {name: batch[name].take(signature_lists.sets) for name in DOC_KEY} | {
        "lane": slots % n_partitions,
        "slot": slots,
        "shared": to_list_array(
            signatures[is_shared],
            lengths_to_offsets(list_sums(is_shared, signature_lists.offsets)),
        ),
        "n_shingles": np.diff(offsets)[signature_lists.sets],
        "spare": signature_lists.spare,
    }

    entries = np.empty(len(distinct_signatures), ENTRY_DTYPE)
    entries["code"] = distinct_signatures
    entries["slot"][ids] = np.where(
        is_shared, TOKEN, parent_indices(signature_lists.offsets)
    )
    order = np.argsort(distinct_signatures)
    partition_ids = distinct_signatures[order] >> 32
    starts = np.flatnonzero(run_starts(partition_ids))
    yield {
        "lane": partition_ids[starts],
        "slot": np.full(len(starts), base_slot),
        "entries": to_binary(entries[order], np.append(starts, len(partition_ids))),
    }


def _find_repeated_signatures(payloads: pa.Table, partition_id: int) -> Columns:
    entries, offsets = from_binary(payloads["entries"], ENTRY_DTYPE)
    sorted_keys = np.sort(
        entries["code"].astype(np.uint64) << 32
        | np.arange(len(entries), dtype=np.uint64)
    )
    is_first = np.append(run_starts(sorted_keys >> 32), True)
    dup_idx = np.sort(sorted_keys[~(is_first[:-1] & is_first[1:])].astype(np.uint32))
    dup_idx = dup_idx[entries["slot"][dup_idx] != TOKEN]
    slots = (
        payloads["slot"].to_numpy()[np.searchsorted(offsets, dup_idx, "right") - 1]
        + entries["slot"][dup_idx]
    )
    order = np.argsort(slots)
    starts = np.flatnonzero(run_starts(slots[order]))
    signatures = entries["code"][dup_idx[order]].astype(np.int64) | partition_id << 32
    return {
        "slot": slots[order[starts]],
        "shared": to_list_array(signatures, np.append(starts, len(dup_idx))),
    }


def _shared_signatures(
    texts: DataFrame, jaccard: JaccardSimilarity, n_partitions: int
) -> DataFrame:
    """Return each ``slot``'s ``shared`` signatures, split across rows. One row per slot has all ``SLOT_FIELDS``."""
    schema = to_arrow_schema(StructType.fromDDL(SLOT_FIELDS))

    def partition_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), MAX_TEXTS_PER_BLOCK):
                yield from _partition_signatures(
                    batch.slice(start, MAX_TEXTS_PER_BLOCK), jaccard, n_partitions
                )

    def extract_shared_signatures(
        key: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        is_payload = table["entries"].is_valid()
        duplicates = to_record_batch(
            _find_repeated_signatures(table.filter(is_payload), key[0].as_py()), schema
        )
        slot_metadata = (
            table.filter(pc.invert(is_payload)).select(schema.names).cast(schema)
        )
        return pa.Table.from_batches([*slot_metadata.to_batches(), duplicates], schema)

    # Slot ids are derived from each batch, so a retried task must produce the same batches.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY)
    payloads = stream_blocks(
        sorted_texts, partition_batches, f"lane long, entries binary, {SLOT_FIELDS}"
    )
    return payloads.groupBy("lane").applyInArrow(extract_shared_signatures, SLOT_FIELDS)


def build_signature_buckets(
    texts: DataFrame,
    jaccard: JaccardSimilarity,
    n_shingles: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group texts so that every similar pair shares a bucket. Return the ``DOC_KEY`` columns, ``bucket, centrality``.

    ``n_shingles`` is the total size of all shingle sets. Signatures that occur in exactly the same slots form one
    bucket. Prefix filtering drops each slot's ``spare`` most frequent signatures, which leaves most documents without
    a bucket. ``centrality`` increases with the number of other documents that share a document's signatures.
    """
    n_signatures = 5 * jaccard.max_distance(2 * n_shingles)
    n_partitions = max(
        n_signatures // SIGNATURES_PER_PARTITION,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shared_signatures = store(_shared_signatures(texts, jaccard, n_partitions))

    postings = shared_signatures.select("slot", explode("shared").alias("signature"))
    membership_hash = xxhash64(bit_xor(xxhash64("slot")), F.min("slot"))
    buckets = postings.groupBy("signature").agg(
        count("*").alias("size"), membership_hash.alias("bucket")
    )
    by_slot = Window.partitionBy("slot")
    return (
        skew_safe_join(postings, buckets, ["signature"])
        .groupBy("slot", "size", "bucket")
        .count()
        .join(shared_signatures.where(isnotnull("spare")).drop("shared"), "slot")
        .withColumn(
            "rank", F.sum("count").over(by_slot.orderBy(desc("size"), "bucket"))
        )
        .withColumn(
            "centrality",
            F.sum(col("count") * col("size")).over(by_slot) / col("n_shingles"),
        )
        .where(col("rank") > col("spare"))
        .select(*DOC_KEY, "bucket", "centrality")
    )
