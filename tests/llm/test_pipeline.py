from collections import Counter
from itertools import accumulate

import corpus_pipeline
from spectraloom.llm.token_files import read_token_files
from spectraloom.runtime import create_local_df, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_retained_rows,
    collect_multiset,
    documents,
    make_doc_rows,
    generate_prose,
    split,
    words,
)

BENCHMARK_ITEM = generate_prose(800, 35)
CLEAN_ROWS = [
    row
    for source_index, source in enumerate(["books", "web", "wiki"])
    for row in make_doc_rows(
        (generate_prose(100 * source_index + n, 80 + n) for n in range(60)),
        100 * source_index,
        source=source,
    )
]
# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_ROWS = make_doc_rows(
    [" | ".join(words(900, 90)), "too short", "again and " * 50], 1000
)
DUPLICATE_ROWS = make_doc_rows(
    [CLEAN_ROWS[0][1], CLEAN_ROWS[70][1] + " One more line."], 2000
)
CONTAMINATED_ROWS = make_doc_rows(
    [f"{generate_prose(901, 70)} {BENCHMARK_ITEM} {generate_prose(902, 40)}"], 3000
)


def write_tables(spark, data_dir: str, rows: list[tuple]) -> None:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_receives_previous_stage_output(spark, out, monkeypatch):
    write_tables(
        spark,
        out,
        [
            *EDGE_CASE_ROWS,
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            *CONTAMINATED_ROWS,
        ],
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, *args: stage_inputs.append(
            materialize(docs)
        ) or stage(spark, docs, *args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    token_rows = (
        corpus_pipeline.run(spark, out, f"{out}/result").orderBy("start").collect()
    )

    long_edge_rows = [row for row in EDGE_CASE_ROWS if len(split(row[1])) >= 50]
    assert_retained_rows(
        stage_inputs[1],
        [*long_edge_rows, *CLEAN_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS],
    )
    assert_retained_rows(
        stage_inputs[2],
        [*dict.fromkeys(long_edge_rows), *CLEAN_ROWS, *CONTAMINATED_ROWS],
    )
    assert_retained_rows(stage_inputs[3], [*dict.fromkeys(long_edge_rows), *CLEAN_ROWS])
    mixed = collect_multiset(stage_inputs[4], "doc_id", "text", "lang", "source")
    assert set(mixed) <= {*long_edge_rows, *CLEAN_ROWS} and set(mixed.values()) == {
        1,
        2,
    }
    assert Counter((row.doc_id,) for row in token_rows) == collect_multiset(
        stage_inputs[4], "doc_id"
    )
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows), initial=0)
    )[:-1]
    assert read_token_files(spark, f"{out}/result/tokens").count() == len(token_rows)


def test_pipeline_handles_empty_corpus(spark, out):
    write_tables(spark, out, [])
    assert corpus_pipeline.run(spark, out).collect() == []
