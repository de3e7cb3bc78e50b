"""Exact document self-join on the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets into a single node.
2. Generate PartEnum signatures, which guarantee that any two similar nodes share a bucket.
3. Compare each node with the most central node in its buckets. This connects a near-duplicate cluster of any size
   with one comparison per member.
4. In buckets that still span multiple components, compare nodes from different components in bounded tiles. Sketches
   filter the pairs without false negatives before exact verification. ``prune_skewed_buckets`` avoids most of this
   work for templated documents.

When computing components, every edge is either verified or implied by verified edges. Listing all edges skips step 3.
Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spectraloom.llm.arrays import from_binary, lengths_to_offsets, to_binary
from spectraloom.llm.components import connected_components, with_root
from spectraloom.llm.crowds import prune_skewed_buckets
from spectraloom.llm.frames import (
    DOC_KEY,
    content_key,
    doc_id,
    join_documents,
    null_safe_join,
    semi_join_documents,
    sanitize_text,
    anti_join_documents,
)
from spectraloom.llm.partenum import JaccardSimilarity, sketch_matrix
from spectraloom.llm.signature_buckets import build_signature_buckets
from spectraloom.llm.texts import Columns, map_texts
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import Store
from spectraloom.runtime import materialize, scratch_tables

TILE_NODES = 512
SKETCH_WORDS_PER_BATCH = 2**16


def _hash_shingle_sets(texts: DataFrame, jaccard: JaccardSimilarity) -> DataFrame:
    def compute(column: pa.Array) -> Columns:
        shingles, offsets = jaccard.shingle_sets(column)
        digests = b"".join(
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        return {"n_shingles": np.diff(offsets), "high": high, "low": low}

    return map_texts(texts, compute, "n_shingles long, high long, low long")


def _group_identical_sets(
    texts: DataFrame, jaccard: JaccardSimilarity, store: Store
) -> DataFrame:
    """Assign row IDs and set ``node`` to the ID of the first row with the same shingle set."""
    rows = store(
        _hash_shingle_sets(texts, jaccard).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    first = F.min(struct(isnull("doc_id").alias("is_last"), *DOC_KEY, "row")).alias(
        "first"
    )
    first_rows = rows.filter(col("n_shingles") > 0).groupBy("high", "low").agg(first)
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("content_key") == col("first.content_key")
    )
    joined = skew_safe_join(rows, first_rows, ["high", "low"], "left")
    node = coalesce("first.row", "row").alias("node")
    is_copy = (isnotnull("first") & ~is_first).alias("is_copy")
    return store(joined.select(*DOC_KEY, "n_shingles", "row", node, is_copy))


def _build_shingle_sets(texts: DataFrame, jaccard: JaccardSimilarity) -> DataFrame:
    def compute(column: pa.Array) -> Columns:
        shingles, offsets = jaccard.shingle_sets(column)
        sketches = [
            jaccard.sketch(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        return {
            "n_shingles": np.diff(offsets),
            "shingles": to_binary(shingles, offsets),
            "sketch": sketches,
        }

    return map_texts(texts, compute, "n_shingles long, shingles binary, sketch binary")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, jaccard: JaccardSimilarity
) -> DataFrame:
    """Return the ``(node, other)`` pairs that meet the Jaccard threshold, adding ``n_common`` and ``n_union``."""

    def compute_overlap(concatenated_sets: pa.Array) -> Columns:
        shingles, offsets = from_binary(concatenated_sets, np.uint64)
        merged = (np.sort(shingles[start:end]) for start, end in pairwise(offsets))
        n_common = np.array(
            [np.count_nonzero(values[1:] == values[:-1]) for values in merged]
        )
        return {"n_common": n_common, "n_union": np.diff(offsets) - n_common}

    shingles = sets.select("node", "shingles")
    joined = pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_shingles"), "other"
    )
    rows = joined.select(
        *pairs.columns, concat("shingles", "other_shingles").alias("both")
    )
    overlaps = map_texts(rows, compute_overlap, "n_common long, n_union long", "both")
    return overlaps.filter(100 * col("n_common") >= jaccard.percent * col("n_union"))


def _representative_pairs(members: DataFrame) -> DataFrame:
    rank = struct((-col("centrality")).alias("distance"), "node")
    leaders = members.groupBy("bucket").agg(F.min(rank).alias("leader"))
    pairs = (
        skew_safe_join(members, leaders, ["bucket"])
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("other"))
    )
    return pairs.filter(col("node") != col("other"))


def _build_tiles(
    members: DataFrame,
    sets: DataFrame,
    jaccard: JaccardSimilarity,
    tile_nodes: int,
    store: Store,
) -> DataFrame:
    """Hash-partition each unresolved bucket into blocks and replicate each block to its tiles (block pairs).

    Inner members do not need to be compared with each other. They are the bucket's largest component or its
    ``is_remote`` members, whichever group is larger. The remaining (outer) members occupy the first blocks, and only
    those blocks are paired with every block.
    """
    members = prune_skewed_buckets(members, sets, jaccard, tile_nodes**2, store)
    sizes = members.groupBy("bucket", "root").agg(
        count("*").alias("size"), count_if("is_remote").alias("n_remote")
    )
    largest_root = when(
        F.max("size") >= F.sum("n_remote"), F.max(struct("size", "root"))["root"]
    )
    inner_size = greatest(F.max("size"), F.sum("n_remote"))
    buckets = sizes.groupBy("bucket").agg(
        largest_root.alias("largest"),
        ceil((F.sum("size") - inner_size) / tile_nodes).alias("n_outer"),
        ceil(inner_size / tile_nodes).alias("n_inner"),
    )
    node_hash = xxhash64("node")
    is_inner = coalesce(col("root") == col("largest"), "is_remote")
    block = when(is_inner, col("n_outer") + pmod(node_hash, "n_inner")).otherwise(
        pmod(node_hash, "n_outer")
    )
    n_partners = col("n_outer") + when(is_inner, 0).otherwise(col("n_inner"))
    return (
        skew_safe_join(members, buckets.filter(col("n_outer") > 0), ["bucket"])
        .join(sets.drop("shingles"), "node")
        .select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), n_partners - 1)).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            "bucket", "low", "high", "block", "node", "root", "n_shingles", "sketch"
        )
    )


def _find_tile_candidates(
    sketches: np.ndarray,
    sizes: np.ndarray,
    roots: np.ndarray,
    n_left: int,
    jaccard: JaccardSimilarity,
) -> Iterator[np.ndarray]:
    """Yield candidate index pairs within a tile.

    The first ``n_left`` nodes are compared with the remaining nodes, or with each other if none remain.
    """
    batch_size = max(1, SKETCH_WORDS_PER_BATCH // sketches.size)
    for start in range(0, n_left, batch_size):
        left = slice(start, min(start + batch_size, n_left))
        right = slice(n_left if n_left < len(sizes) else start, None)
        distance = np.bitwise_count(sketches[left, None] ^ sketches[right]).sum(
            axis=2, dtype=np.uint16
        )
        is_near = distance <= jaccard.max_distance(sizes[left, None] + sizes[right])
        if (is_candidate := is_near & (roots[left, None] != roots[right])).any():
            pairs = np.argwhere(is_candidate) + [left.start, right.start]
            yield pairs[pairs[:, 0] < pairs[:, 1]]


def _find_candidate_pairs(tiles: DataFrame, jaccard: JaccardSimilarity) -> DataFrame:
    """Return node pairs that share a tile, belong to different components and pass the sketch filter."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_right, node, root, size, sketch = (
                np.asarray(field) for field in batch["nodes"].flatten().flatten()
            )
            for start, end in pairwise(
                lengths_to_offsets(batch["nodes"].value_lengths().to_numpy()).tolist()
            ):
                tile = (
                    sketch_matrix(sketch[start:end]),
                    size[start:end],
                    root[start:end],
                )
                for pairs in _find_tile_candidates(
                    *tile, np.count_nonzero(~is_right[start:end]), jaccard
                ):
                    a, b = start + pairs.T
                    a, b = np.where(node[a] > node[b], [a, b], [b, a])
                    yield pa.record_batch(
                        {
                            "node": node[a],
                            "other": node[b],
                            "root": root[a],
                            "other_root": root[b],
                        }
                    )

    tile_key = ["bucket", "low", "high"]
    member = struct(
        (col("block") > col("low")).alias("is_right"),
        "node",
        "root",
        "n_shingles",
        "sketch",
    )
    grouped = (
        tiles.repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(sort_array(collect_list(member)).alias("nodes"))
    )
    return (
        grouped.select("nodes")
        .mapInArrow(compare_tiles, "node long, other long, root long, other_root long")
        .distinct()
    )


def _candidates(
    docs: DataFrame, jaccard: JaccardSimilarity, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-node mapping, the bucket members and those members' shingle sets."""
    texts = docs.select(doc_id(), content_key(), sanitize_text())
    rows = _group_identical_sets(texts, jaccard, store)
    nodes = rows.filter(col("node") == col("row"))
    originals = join_documents(
        texts, rows.filter("is_copy").select(*DOC_KEY), "left_anti"
    )
    buckets = build_signature_buckets(
        originals, jaccard, nodes.agg(F.sum("n_shingles")).first()[0] or 0, store
    )
    members = store(null_safe_join(buckets, nodes.select(*DOC_KEY, "node"), DOC_KEY))

    member_texts = join_documents(
        texts, members.select(*DOC_KEY, "node").distinct()
    ).distinct()
    return (
        rows,
        members,
        store(_build_shingle_sets(member_texts.select("node", "text"), jaccard)),
    )


def _assign_components(
    docs: DataFrame, jaccard: JaccardSimilarity, tile_nodes: int, store: Store
) -> DataFrame:
    """Return the ``DOC_KEY`` columns, ``n_shingles`` and the component ``root`` for every row."""
    rows, members, sets = _candidates(docs, jaccard, store)
    initial_roots = connected_components(
        _verify_candidate_pairs(_representative_pairs(members), sets, jaccard).select(
            "node", "other"
        ),
        store,
    )

    tiles = _build_tiles(
        store(with_root(members.select("bucket", "node"), initial_roots)),
        sets,
        jaccard,
        tile_nodes,
        store,
    )
    cross_edges = _verify_candidate_pairs(
        _find_candidate_pairs(tiles, jaccard), sets, jaccard
    )
    root_edges = cross_edges.select(
        greatest("root", "other_root"), least("root", "other_root")
    ).distinct()
    merged_roots = connected_components(root_edges, store)
    return store(
        with_root(with_root(rows, initial_roots), merged_roots, "root").select(
            *DOC_KEY, "n_shingles", "root"
        )
    )


def similarity_edges(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    tile_nodes: int = TILE_NODES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and the document-to-node mapping.

    Edges have columns ``node, other, n_common, n_union``, with one row per pair. The mapping has
    ``doc_id, n_shingles, node`` for every input row; a text with no words gets its own node. The edge count can be
    quadratic in the size of a near-duplicate cluster, which ``similarity_components`` avoids. See that function for
    the handling of null, blank and duplicate rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        rows, members, sets = _candidates(docs, jaccard, store)
        tiles = _build_tiles(
            members.select("bucket", "node", col("node").alias("root")),
            sets,
            jaccard,
            tile_nodes,
            store,
        )
        edges = _verify_candidate_pairs(
            _find_candidate_pairs(tiles, jaccard).select("node", "other"), sets, jaccard
        )
        return materialize(edges), materialize(
            rows.select("doc_id", "n_shingles", "node")
        )


def similarity_components(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    ``component_id`` is the smallest document ID in the connected component. Null, empty or blank texts have no
    shingles and match nothing, not even a duplicate row; other duplicate rows match each other. Documents with null
    IDs are matched normally, and a component with only null IDs has a null ``component_id``. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        rows = _assign_components(docs, jaccard, tile_nodes, store)
        components = rows.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), count("*").alias("component_size")
        )
        return materialize(
            skew_safe_join(rows, components, ["root"]).drop("content_key", "root")
        )


def drop_near_duplicates(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest ID (nulls last) and preserving all columns."""
    with scratch_tables(docs.sparkSession) as store:
        rows = _assign_components(docs, jaccard, tile_nodes, store)
        sort_key = struct(isnull("doc_id").alias("is_last"), *DOC_KEY)
        groups = (
            rows.groupBy("root")
            .agg(F.min(sort_key).alias("first"), count("*").alias("size"))
            .filter("size > 1")
        )
        is_retained = (sort_key == col("first")).alias("stays")
        counts = (
            skew_safe_join(rows, groups, ["root"])
            .groupBy(*DOC_KEY, is_retained)
            .count()
        )
        affected = materialize(counts.filter(~col("stays") | (col("count") > 1)))
    unaffected_docs = anti_join_documents(docs, affected)
    duplicate_keys = affected.filter("stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        semi_join_documents(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )
