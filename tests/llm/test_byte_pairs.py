import os
import random
import string
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_join, col

from spectraloom.llm import queries
from spectraloom.llm.byte_pairs import decode_ids, encode_documents, split_words
from spectraloom.llm.infilling import InfillingConfig, fill_in_middle
from spectraloom.llm.rank_files import Vocabulary, read_rank_file
from spectraloom.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    make_doc_rows,
    generate_prose,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([value]): value for value in range(256)}
PIECES = [
    *"aaeinst  \n\t'.-=019éß語\U0001f600\u00a0\u2003\x00\x1c\x85\u0301",
    "'s",
    "'ll",
    "'LL",
    "<|endoftext|>",
]


def load_installed_vocabulary(spark, name: str = queries.RANK_FILE) -> Vocabulary:
    return read_rank_file(spark, f"{os.environ['TOKENIZER_DIR']}/{name}")


def make_reference_encoder(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    mixed = ["".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(400)]
    repeated = [
        piece * count
        for piece in ("a", "ab", "-", " ", "0", "語")
        for count in (*range(1, 9), 127, 1001)
    ]
    return [
        *mixed,
        *repeated,
        "a" * 100_000,
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
    ]


@pytest.mark.parametrize(
    "name, odd_rows, frequent_bytes",
    [
        (queries.RANK_FILE, EDGE_CASE_ROWS, 40_000),
        ("byte_bpe_multi_50k.tiktoken", [], 0),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, odd_rows, frequent_bytes):
    vocabulary = load_installed_vocabulary(spark, name)
    rows = odd_rows + make_doc_rows(make_edge_case_texts())
    encoded = encode_documents(
        documents(spark, rows), vocabulary, frequent_bytes=frequent_bytes
    )
    actual = (
        encoded.withColumn("data", decode_ids(col("ids"), vocabulary))
        .toArrow()
        .to_pylist()
    )
    encode = make_reference_encoder(vocabulary)
    expected = Counter(
        (row[0], tuple(encode(row[1] or "")), (row[1] or "").encode()) for row in rows
    )
    assert (
        Counter((row["doc_id"], tuple(row["ids"]), row["data"]) for row in actual)
        == expected
    )


def test_round_trip_job_hashes_every_document(spark, sample_dir):
    encode = make_reference_encoder(load_installed_vocabulary(spark))
    expected = Counter()
    for doc_id, text in collect_multiset(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = encode(text or "")
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text or "")
        ]
        expected[doc_id, len(ids), *digests] += 1
    assert (
        collect_multiset(queries.byte_pair_round_trip(spark, sample_dir), "*")
        == expected
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(spark, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched = array_join(split_words(col("text"), pattern), "")
    expected = bytes(
        make_reference_encoder(Vocabulary(SINGLE_BYTES), pattern)(all_chars)
    ).decode()
    assert not set(
        create_local_df(spark, [(all_chars,)], "text string").select(matched).first()[0]
    ) ^ set(expected)


def test_token_without_merge_rule_matches_only_whole_words(spark):
    vocabulary = Vocabulary(SINGLE_BYTES | {b"aa": 256, b"aab": 257, b"xyz": 300})
    encoded = encode_documents(
        documents(spark, make_doc_rows(["aaab", "aaaab", "xyz", "xyzz"])), vocabulary
    )
    assert [row.ids for row in encoded.orderBy("doc_id").collect()] == [
        [256, 97, 98],
        [256, 257],
        [300],
        [*b"xyzz"],
    ]


def test_sentinels_are_special_tokens_only_in_fill_in_middle_documents(spark):
    # Synthetic texts, some containing a full or partial sentinel.
    texts = [
        None,
        "",
        "a <P> b",
        "<M>",
        *["  <<P  x \n", "語"] * 10,
        *(generate_prose(seed, 30) for seed in range(40)),
    ]
    vocabulary = load_installed_vocabulary(spark).with_special(
        *InfillingConfig().sentinels
    )
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens=vocabulary.special,
    )
    fim_df = fill_in_middle(documents(spark, make_doc_rows(texts)))
    encoded = encode_documents(fim_df, vocabulary, has_special=col("form") != "plain")
    actual = (
        encoded.withColumn("data", decode_ids(col("ids"), vocabulary))
        .toArrow()
        .to_pylist()
    )
    expected = {
        doc_id: (
            encoding.encode(
                text,
                allowed_special=set() if form == "plain" else "all",
                disallowed_special=(),
            ),
            text,
        )
        for doc_id, form, text in collect_multiset(fim_df, "doc_id", "form", "text")
    }
    assert {
        row["doc_id"]: (row["ids"], row["data"].decode()) for row in actual
    } == expected
    assert {sum(token >= 50_256 for token in row["ids"]) for row in actual} == {0, 3}


def test_special_tokens_use_longest_match_and_apply_only_when_enabled(spark):
    vocabulary = (
        Vocabulary(SINGLE_BYTES).with_special("|.", "|.|").with_special("end", "|.")
    )
    docs = documents(spark, make_doc_rows(["|.|.end|.", "end"], 1))
    encoded = encode_documents(docs, vocabulary, has_special=col("doc_id") == 1)
    assert [row.ids for row in encoded.orderBy("doc_id").collect()] == [
        [257, ord("."), 258, 256],
        [*b"end"],
    ]


def test_plan_size_does_not_grow_with_frequent_word_count(spark):
    def get_plan_size(n_words: int) -> int:
        text = " ".join(map(str, range(n_words)))
        encoded = encode_documents(
            documents(spark, make_doc_rows([text] * 2)),
            Vocabulary(SINGLE_BYTES | {b"12": 256}),
        )
        return len(encoded._jdf.queryExecution().executedPlan().toString())

    assert get_plan_size(20_000) < 1.1 * get_plan_size(10)


def test_decoding_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    decoded = decode_ids(col("ids"), Vocabulary(SINGLE_BYTES))
    ids_df = create_local_df(
        spark, [([0xC3],), ([0xC3, 0xA9, 0xFF],), ([],), (None,)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(decoded).collect()] == [
        b"\xc3",
        b"\xc3\xa9\xff",
        b"",
        None,
    ]
    with pytest.raises(PySparkException, match="no id 256"):
        create_local_df(spark, [([1, 256],)], "ids array<int>").select(
            decoded
        ).collect()


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="must differ"):
        Vocabulary(SINGLE_BYTES, {"<P>": 255})
    with pytest.raises(ValueError, match="before one of its parts"):
        assert Vocabulary(SINGLE_BYTES | {b"abc": 256, b"bc": 257}).merges


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(documents(spark, []), Vocabulary(SINGLE_BYTES)).collect() == []
    )
