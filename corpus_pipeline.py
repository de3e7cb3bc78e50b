"""Convert raw documents into training token files: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the session, the previous stage's output documents, and the input table directory. All but the last
return document rows unmodified; source mixing may duplicate a row.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spectraloom.llm.decontamination import drop_contaminated
from spectraloom.llm.mixing import mix_documents
from spectraloom.llm.partenum import JaccardSimilarity
from spectraloom.llm.quality import drop_low_quality
from spectraloom.llm.queries import TRAINING_MIX, export_tokens
from spectraloom.llm.similarity import drop_near_duplicates
from spectraloom.runtime import scratch_tables
from spectraloom.sources.tables import Folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers within their language and source.

    Null and empty texts are dropped, and long texts are not truncated. A null id, language or source is treated as a
    regular value. Duplicate rows are kept or dropped together, extra columns pass through, and empty input gives
    empty output.
    """
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each cluster's smallest id (nulls last).

    Null and empty texts never match and are kept; other duplicate rows are reduced to one. Long texts are not
    truncated, extra columns pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, unless the item is a short, common phrase.

    Null and empty texts are kept, and long texts are not truncated. Ids may be null. Duplicate rows are kept or
    dropped together, extra columns pass through, and empty input gives empty output.
    """
    return drop_contaminated(docs, Folder(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target weight of each source.

    Null and empty texts count as zero words, long texts are not truncated, and a null source sorts last. Duplicate
    rows are counted separately, extra columns pass through, and empty input gives empty output.
    """
    return mix_documents(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files ordered by id (nulls last) and return a per-document summary of their contents.

    A null or empty text is encoded as just the end token, and long texts are not truncated. Duplicate rows are all
    written, extra columns are ignored, and empty input gives empty output.
    """
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result in shared storage."""
    docs = Folder(spark, sf_dir).read("documents")
    *selection_stages, (_, write_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in selection_stages:
            docs = store(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder in which to write the folder tokens"
    )
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.output_dir,
    ).show()
