import os
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spectraloom.llm.arrays import chunk_lists, lengths_to_offsets
from spectraloom.llm.huffman import HuffmanCode, code_lengths
from spectraloom.llm.queries import huffman_tokens
from spectraloom.llm.token_files import Shard, read_token_files, write_token_files
from spectraloom.llm.tokenizing import Encoder
from tests.checking import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_doc_rows, generate_prose

WORD_BPE_PATH = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
BYTE_BPE_PATH = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def reference_token_ids(tokenizer_file: str, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and np.sum(0.5 ** lengths[1:]) <= 1
    )
    assert np.dot(lengths[1:], counts) == min(
        sum(map(int.__mul__, code, counts)) for code in codes
    )


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)


def test_code_words_are_canonical():
    payload, _, bit_offsets = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), np.array([0, 4])
    )
    assert (
        "".join(map(str, np.unpackbits(payload)))
        == "10" + "0" + "110" + "111" + "0000000"
    )
    assert bit_offsets.tolist() == [0, 2, 3, 6]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1),
    st.integers(6, 20),
    st.integers(1, 9),
)
def test_blocks_decode_independently(sequences, max_bits, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits))
    symbols = np.concatenate(sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    payload, _, bit_offsets = code.encode(symbols, offsets)
    block_offsets, _ = chunk_lists(offsets, block_size)
    assert (
        code.decode(
            payload, bit_offsets[block_offsets[:-1]], offsets, block_size
        ).tolist()
        == symbols.tolist()
    )
    last_block = code.decode(
        payload,
        bit_offsets[block_offsets[-2:-1]],
        block_offsets[-2:] - block_offsets[-2],
        block_size,
    )
    assert last_block.tolist() == symbols[block_offsets[-2] :].tolist()


@pytest.mark.parametrize(
    "tokenizer_file, by_word", [(WORD_BPE_PATH, True), (BYTE_BPE_PATH, False)]
)
def test_encoder_matches_full_text_tokenization(tokenizer_file, by_word):
    encoder = Encoder(Path(tokenizer_file).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    fragments = st.sampled_from(
        [" ", "\n", "\v", "\u00a0", "\u0301", "ΑΣ", "'s", "İ", "<|endoftext|>", "12"]
    )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert encoder.by_word == by_word
    assert_matches_tokenizer()


def test_token_files_roundtrip_all_rows_in_order(spark, out):
    rows = [
        *EDGE_CASE_ROWS,
        *make_doc_rows(generate_prose(seed, 150) for seed in range(60)),
    ]
    manifest = collect_rows(
        write_token_files(
            documents(spark, rows),
            out,
            WORD_BPE_PATH,
            2,
            block_size=16,
            ids_per_shard=1000,
        )
    )
    Path(out, "0000000-000000-stale.huf").write_bytes(b"left by a failed attempt")
    actual = collect_rows(read_token_files(spark, out).orderBy("start"))
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(WORD_BPE_PATH, [row[1] for row in rows]),
    )
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(expected)
    assert [row["doc_id"] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row["start"] for row in actual] == list(
        accumulate((len(row["ids"]) // 4 for row in actual), initial=0)
    )[:-1]

    assert len(manifest) > 15
    largest_shard = max(manifest, key=lambda shard: shard["n_tokens"])
    assert 8 * largest_shard["n_bytes"] < 10 * largest_shard["n_tokens"]
    with pytest.raises(ValueError, match="not an intact"):
        Shard.from_bytes(Path(out, largest_shard["file"]).read_bytes()[:-1])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_documents(spark, out, texts):
    write_token_files(documents(spark, make_doc_rows(texts)), out, WORD_BPE_PATH, 2)
    assert [row["ids"] for row in collect_rows(read_token_files(spark, out))] == [
        b"\2\0\0\0"
    ] * len(texts)


def test_sample_corpus_roundtrip_matches_tokenizer(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    ids = reference_token_ids(WORD_BPE_PATH, [doc.text for doc in docs])
    starts = accumulate((len(id_bytes) // 4 for id_bytes in ids), initial=0)
    expected = [
        (doc.doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for doc, start, id_bytes in zip(docs, starts, ids)
    ]
    assert sorted(map(tuple, huffman_tokens(spark, sample_dir).collect())) == expected
