"""Lossless pruning of skewed buckets, where many sets collide without matching (e.g. pages built from one template).

The same group of sets appears in dozens of buckets, so those buckets are merged to compare each pair only once. In
addition, a set differs from every other set by at least its unique shingles. If these exceed its half of the allowed
distance, the set is *remote*, and two remote sets cannot match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from spectraloom.llm.arrays import factorize, from_binary
from spectraloom.llm.partenum import JaccardSimilarity
from spectraloom.llm.texts import Columns, stream_blocks
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import Store


def _count_unresolved_pairs(members: DataFrame) -> DataFrame:
    """Count each bucket's pairs of members that belong to different components, as ``n_pairs``."""
    size = col("count").cast("double")
    n_pairs = (F.sum(size) ** 2 - F.sum(size**2)) / 2
    return (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(n_pairs.alias("n_pairs"))
    )


def _merge_overlapping_buckets(
    members: DataFrame, skewed_buckets: DataFrame, store: Store
) -> DataFrame:
    """Merge overlapping buckets where doing so reduces the number of candidate pairs."""
    min_buckets = members.groupBy("node").agg(F.min("bucket").alias("crowd"))
    bucket_mapping = store(
        members.join(min_buckets, "node")
        .groupBy("bucket")
        .agg(F.min("crowd").alias("crowd"))
    )

    def remap_buckets(mapping: DataFrame) -> DataFrame:
        joined = skew_safe_join(members, mapping, ["bucket"], "left")
        return joined.select(
            coalesce("crowd", "bucket").alias("bucket"), "node", "root"
        ).distinct()

    unmerged_counts = (
        bucket_mapping.join(skewed_buckets, "bucket")
        .groupBy("crowd")
        .agg(F.sum("n_pairs").alias("n_apart"))
    )
    merged_counts = _count_unresolved_pairs(
        remap_buckets(bucket_mapping)
    ).withColumnRenamed("bucket", "crowd")
    groups_to_merge = (
        merged_counts.join(unmerged_counts, "crowd")
        .filter(col("n_pairs") < col("n_apart"))
        .select("crowd")
    )
    return remap_buckets(skew_safe_join(bucket_mapping, groups_to_merge, ["crowd"]))


def _find_remote_nodes(sets: DataFrame, jaccard: JaccardSimilarity) -> DataFrame:
    """Return the nodes whose unique shingles within ``sets`` exceed their half of the allowed distance."""

    def find_shingle_owners(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each block's distinct shingles with the owning node, or null if several nodes share the shingle."""
        for block in blocks:
            shingles, offsets = from_binary(block["shingles"], np.int64)
            ids, distinct_shingles = factorize(shingles)
            nodes = np.empty(len(distinct_shingles), np.int64)
            nodes[ids] = np.repeat(block["node"].to_numpy(), np.diff(offsets))
            yield {
                "shingle": distinct_shingles,
                "node": pa.array(nodes, mask=np.bincount(ids) > 1),
            }

    shingle_owners = stream_blocks(
        sets.select("node", "shingles"),
        find_shingle_owners,
        "shingle long, node long",
        "shingles",
    )
    shingle_stats = shingle_owners.groupBy("shingle").agg(
        count("*").alias("n_blocks"), F.max("node").alias("node")
    )
    unique_counts = (
        shingle_stats.filter("n_blocks = 1 AND node IS NOT NULL")
        .groupBy("node")
        .count()
    )
    is_remote = col("count") * (100 + jaccard.percent) > col("n_shingles") * (
        100 - jaccard.percent
    )
    return (
        unique_counts.join(sets.select("node", "n_shingles"), "node")
        .filter(is_remote)
        .select("node")
    )


def prune_skewed_buckets(
    members: DataFrame,
    sets: DataFrame,
    jaccard: JaccardSimilarity,
    min_pairs: int,
    store: Store,
) -> DataFrame:
    """Merge skewed buckets and add ``is_remote`` to materialized ``bucket, node, root`` rows.

    Any two nodes that shared a bucket still share one. Buckets with fewer than ``min_pairs`` unresolved pairs are left
    unchanged, since comparing those pairs directly is cheaper.
    """
    skewed_buckets = store(
        _count_unresolved_pairs(members).filter(col("n_pairs") >= min_pairs)
    )
    if skewed_buckets.isEmpty():
        return members.withColumn("is_remote", lit(False))
    skewed_members = store(
        skew_safe_join(members, skewed_buckets, ["bucket"], "left_semi")
    )
    remote_nodes = _find_remote_nodes(
        sets.join(skewed_members, "node", "left_semi"), jaccard
    ).withColumn("is_remote", lit(True))
    merged_members = _merge_overlapping_buckets(
        skewed_members, skewed_buckets, store
    ).join(remote_nodes, "node", "left")
    unskewed_members = skew_safe_join(members, skewed_buckets, ["bucket"], "left_anti")
    return store(
        merged_members.unionByName(unskewed_members, allowMissingColumns=True).fillna(
            {"is_remote": False}
        )
    )
