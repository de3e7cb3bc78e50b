"""Queries that run the corpus operators on a directory of tables with their production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from spectraloom.llm.byte_pairs import decode_ids, encode_documents
from spectraloom.llm.chat import format_conversations
from spectraloom.llm.decontamination import find_contamination
from spectraloom.llm.importance import importance_ranks
from spectraloom.llm.infilling import fill_in_middle, restore_original_text
from spectraloom.llm.language_models import score_documents
from spectraloom.llm.licenses import scan_licenses
from spectraloom.llm.line_chunks import remove_repeated_chunks
from spectraloom.llm.mixing import Mixture, mix_decisions
from spectraloom.llm.partenum import JaccardSimilarity
from spectraloom.llm.quality import assess_quality
from spectraloom.llm.rank_files import read_rank_file
from spectraloom.llm.secret_scan import scan_secrets
from spectraloom.llm.similarity import similarity_components
from spectraloom.llm.token_files import read_token_files, write_token_files
from spectraloom.sources.tables import Folder, output_folder

__all__ = [
    "benchmark_leaks",
    "byte_pair_round_trip",
    "formatted_chats",
    "huffman_tokens",
    "importance_resampling",
    "infilling_round_trip",
    "jaccard_components",
    "license_signatures",
    "line_chunk_dedup",
    "nested_secrets",
    "ppm_scores",
    "quality_outliers",
    "source_mix",
]

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2
TRAINING_MIX = Mixture(weights=(3, 1, 2), budgets=(1.5,), max_copies=2)
BASE_SECRET_KINDS = ("assign", "access", "hex")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Folder(spark, data_dir).read("documents")


def _resolve_tokenizer_path(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the ``conversations`` table as training text with a loss mask."""
    return format_conversations(Folder(spark, data_dir).read("conversations"))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write documents to token files, then read them back and return ``doc_id, start, n_tokens, ids_crc32``.

    By default, the tokenizer is loaded from the local directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokens_dir = output_folder(spark, output_dir).claim("tokens")
    write_token_files(
        docs,
        tokens_dir,
        tokenizer_file or _resolve_tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def huffman_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, and return a per-document summary of the output files."""
    return export_tokens(_read_documents(spark, data_dir), output_dir, tokenizer_file)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that fail the base rules or are outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def license_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses. Base columns cover name mentions; ``score`` is the top detection confidence."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "detections.label")).alias("labels"),
        zeroifnull(array_max("detections.confidence")).alias("score"),
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks, removing from each document those that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return similarity_components(
        _read_documents(spark, data_dir), JaccardSimilarity(shingle_words=3, percent=90)
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a byte-level PPM model trained on a 6/7 split of them."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    scores = score_documents(docs, training=docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nested_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of each document's secrets. Base columns cover unencoded findings of the ``BASE_SECRET_KINDS``.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_unencoded(*kinds: str) -> Column:
        return F.filter(
            "findings", lambda f: f["kind"].isin(*kinds) & (size(f["encodings"]) == 0)
        )

    return scan_secrets(
        _read_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *[
            size(filter_unencoded(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ],
        sha2(format_spans(filter_unencoded(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for contamination by ``benchmark`` items, and report the best match's overlap ratio."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), Folder(spark, data_dir).read("benchmark")
    )
    item_ids = array_distinct("matches.item_id")
    return contamination.select(
        "doc_id",
        "contaminated",
        size(item_ids).cast("long").alias("n_items"),
        array_join(item_ids.cast("array<string>"), ",").alias("items"),
        zeroifnull(array_max("matches.lcs_share")).alias("lcs_share"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mix_decisions(_read_documents(spark, data_dir), TRAINING_MIX).drop("budget")


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a random fill-in-the-middle transform to most documents, and hash the transformed and restored text."""
    return fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_original_text(col("text"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the ``benchmark`` table, and rank the sampled 5%."""
    return importance_ranks(
        _read_documents(spark, data_dir), Folder(spark, data_dir).read("benchmark")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, and hash both the token ids and the decoded bytes."""
    vocabulary = read_rank_file(spark, rank_file or _resolve_tokenizer_path(RANK_FILE))
    return encode_documents(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
