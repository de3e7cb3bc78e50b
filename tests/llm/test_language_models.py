import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftright

from spectraloom.llm.language_models import score_documents, train_ppm
from spectraloom.llm.queries import ppm_scores
from tests.checking import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    make_doc_rows,
    generate_prose,
    split,
)


def count_ngrams(text: str | None, order: int) -> Counter:
    data = b"\xff" * order + lower(text).encode() + b"\xff"
    return Counter(data[i : i + order + 1] for i in range(len(data) - order))


def reference_ppm_scores(
    rows: list[tuple], train_rows: list[tuple], order: int
) -> list[dict]:
    """Score rows with standard PPM, backing off to shorter contexts with an explicit set of excluded symbols."""
    trie = defaultdict(Counter)
    token_counts = Counter()
    for row in train_rows:
        token_counts.update([*split(lower(row[1])), None])
        for ngram, count in count_ngrams(row[1], order).items():
            for start in range(order + 1):
                trie[ngram[start:-1]][ngram[-1]] += count

    @cache
    def log_prob(ngram: bytes) -> float:
        probability, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (trie[ngram[start:-1]] for start in range(order + 1))
        ):
            denominator = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return math.log10(probability * symbol_counts[ngram[-1]] / denominator)
            probability *= len(symbol_counts) / denominator
            excluded.update(symbol_counts)
        return math.log10(probability / (256 - len(excluded)))

    def score_document(doc_id: int | None, text: str | None) -> dict:
        doc_tokens = [*split(lower(text)), None]
        denominator = token_counts.total() + len(token_counts) + 1
        return {
            "doc_id": doc_id,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in token_counts for token in doc_tokens),
            "train_tokens": token_counts.total(),
            "base_score": math.fsum(
                math.log10((token_counts[token] + 1) / denominator)
                for token in doc_tokens
            ),
            "score": math.fsum(
                count * log_prob(ngram)
                for ngram, count in count_ngrams(text, order).items()
            ),
        }

    return [score_document(*row[:2]) for row in rows]


@pytest.mark.parametrize("order, broadcast_events", [(4, 3000), (0, 10**6), (6, 0)])
def test_scores_match_reference_ppm(spark, order, broadcast_events):
    edge_rows = [
        row for row in EDGE_CASE_ROWS if order == 4 or len(row[1] or "") < 10**6
    ]
    train_rows = [
        *edge_rows[::2],
        *make_doc_rows(generate_prose(seed, 100) for seed in range(20)),
    ]
    rows = [
        *edge_rows,
        *train_rows[-5:],
        *make_doc_rows(["ZQX \x01 never seen", generate_prose(50, 100)], 100),
    ]
    result = score_documents(
        documents(spark, rows), documents(spark, train_rows), order, broadcast_events
    )
    assert_same_rows(
        result.drop("bits_per_byte"),
        reference_ppm_scores(rows, train_rows, order),
        absolute=1e-9,
    )


def test_probabilities_sum_to_one_per_context(spark):
    model = train_ppm(
        documents(spark, make_doc_rows(["abracadabra", "the bracket"])), order=2
    )
    contexts = [
        int.from_bytes(b"\1" + context)
        for context in (b"ra", b"xa", b"zz", b"\xff\xff")
    ]
    keys = spark.range(256).select(
        explode(array(*[col("id") + 256 * key for key in contexts])).alias("key")
    )
    sums = (
        model.estimate(keys)
        .groupBy(shiftright("key", 8))
        .agg(F.sum(F.pow(10, "log_p")))
    )
    assert [row[1] for row in sums.collect()] == pytest.approx([1.0] * 4)


def test_empty_tables(spark):
    docs = documents(spark, make_doc_rows(["abc", None]))
    empty_docs = documents(spark, [])
    assert [
        row.bits_per_byte for row in score_documents(docs, empty_docs).collect()
    ] == pytest.approx([8, 8])
    assert score_documents(empty_docs, empty_docs).collect() == []


def test_held_out_documents_are_scored_but_excluded_from_training(spark, out):
    rows = (
        make_doc_rows(generate_prose(seed, 60) for seed in range(60))
        + EDGE_CASE_ROWS[-3:]
    )
    documents(spark, rows).write.parquet(f"{out}/documents.parquet")
    held_out_ids = {
        row[0]
        for row in rows
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2
    }
    result = ppm_scores(spark, out)
    assert {row.doc_id for row in result.filter("held_out").collect()} == held_out_ids
    expected = reference_ppm_scores(
        rows, [row for row in rows if row[0] not in held_out_ids], order=4
    )
    assert_same_rows(result.drop("held_out", "bits_per_byte"), expected, absolute=1e-9)
