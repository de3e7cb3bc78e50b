"""Byte-level BPE using Spark's higher-order functions, with the vocabulary embedded in the query plan as literals.

To encode a word, its byte substrings are looked up in the rank map, and the matching merges are applied in rank
order. During merging, each token is represented by one code point. A merge is then a single ``replace``, which
matches pairs left to right as BPE requires, and the cost is linear in the word's length.

Because words repeat, the corpus's word frequencies are counted first. The most frequent words are encoded once into a
size-bounded cache in which tasks look up their ids. All other words are encoded inline. Documents are never shuffled.
"""

import base64
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    decode,
    explode_outer,
    flatten,
    floor,
    from_json,
    get,
    least,
    lit,
    log2,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from spectraloom.llm.arrays import from_binary, to_list_array, to_binary
from spectraloom.llm.frames import doc_id, let, sanitize_text
from spectraloom.llm.rank_files import Vocabulary
from spectraloom.llm.texts import Columns, Texts, map_texts
from spectraloom.runtime import collect_bounded, materialize, scratch_tables
from spectraloom.sources import files

# The pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added in Unicode 14 to 16, which Java 17 treats as unassigned.
RECENT_CODE_POINTS = {
    r"\p{L}": """
        870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD A7D0-A7D1
        A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9
        105BB-105BC 105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81
        11071-11072 11075 1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF
        11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE
        16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A
        1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE
        2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
    """,
    r"\p{N}": """
        10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3
        1E4F0-1E4F9 1E5F1-1E5FA
    """,
}

# Every worker caches the frequent words, so cap their total and per-word size. Each byte yields at most one id.
FREQUENT_BYTES = 2**24
FREQUENT_WORD_BYTES = 64
BINS_PER_DOUBLING = 8

SLOTS_PER_TOKEN = 4

# A single byte maps to the code point of its value, and a multi-byte token to this offset plus its rank.
FIRST_MERGED = 0x10000

# In word arrays, special tokens are prefixed with a byte that is invalid in UTF-8, so text cannot collide with them.
SPECIAL_FLAG = b"\xff"


def _json_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def split_words(text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """Return all matches of the split pattern, using Unicode 16 character classes."""
    extended = pattern
    for char_class, ranges in RECENT_CODE_POINTS.items():
        escaped_ranges = "".join(re.sub(r"\w+", r"\\x{\g<0>}", ranges).split())
        extended = extended.replace(
            char_class, rf"[{char_class}[\p{{Cn}}&&[{escaped_ranges}]]]"
        )
    # The extended classes are much slower, and differ only at code points that are unassigned or beyond 16 bits.
    slow, fast = (
        regexp_extract_all(text, lit(f"(?U){regex}"), 0)
        for regex in (extended, pattern)
    )
    return when(
        text.rlike(r"[^\x00-\u036F](?<=\p{Cn})|[\x{10000}-\x{10FFFF}]"), slow
    ).otherwise(fast)


def _split_with_special(
    text: Column, pattern: str, special_tokens: Iterable[str]
) -> Column:
    """Extract special tokens, longest match first, and split each segment between them into words independently."""
    regex = "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))

    def split_segment(segment: Column, special_token: Column) -> Column:
        flagged = concat(lit(SPECIAL_FLAG), special_token.cast("binary")).cast("string")
        return array_compact(array_append(split_words(segment, pattern), flagged))

    return flatten(
        zip_with(
            split(text, regex), regexp_extract_all(text, lit(regex), 0), split_segment
        )
    )


def _rank_map(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Build a literal hash table lookup from a byte sequence to the token ranks in its CRC32 bucket, or null.

    Hash collisions are harmless, because applying the merge of a token that is not in the word is a no-op.
    """
    mask = (1 << (SLOTS_PER_TOKEN * len(vocabulary.merges)).bit_length()) - 1
    ranks = defaultdict(list)
    for token in vocabulary.merges:
        ranks[zlib.crc32(token) & mask].append(vocabulary.ranks[token])
    buckets = _json_literal([*map(ranks.get, range(mask + 1))], "array<array<int>>")
    return lambda key: buckets[crc32(key).bitwiseAND(mask)]


def _apply_merges(data: Column, vocabulary: Vocabulary) -> Column:
    def pack(tokens: Sequence[bytes]) -> str:
        return "".join(
            chr(token[0] if len(token) == 1 else FIRST_MERGED + vocabulary.ranks[token])
            for token in tokens
        )

    ordinary_tokens = [
        token if token in vocabulary.ranks else None for token in vocabulary.pieces
    ]
    pairs = _json_literal(
        [pack(vocabulary.merges.get(token, [])) for token in ordinary_tokens],
        "array<string>",
    )
    merged = _json_literal(
        [pack([token] if token else []) for token in ordinary_tokens], "array<string>"
    )
    byte_ids = _json_literal(
        [vocabulary.ranks[bytes([value])] for value in range(256)], "array<int>"
    )
    look_up_ranks = _rank_map(vocabulary)
    max_lengths = [2] * 256
    for token in vocabulary.merges:
        max_lengths[token[0]] = max(max_lengths[token[0]], len(token))

    def find_candidate_ranks(symbol: Column, offset: Column) -> Column:
        max_length = least(
            _json_literal(max_lengths, "array<int>")[F.ascii(symbol)],
            F.length(data) - offset,
        )
        lengths = F.slice(
            _json_literal([*range(2, max(max_lengths) + 1)], "array<int>"),
            1,
            max_length - 1,
        )
        return transform(
            lengths, lambda length: look_up_ranks(substring(data, offset + 1, length))
        )

    def unpack(symbol: Column) -> Column:
        return coalesce(get(byte_ids, F.ascii(symbol)), F.ascii(symbol) - FIRST_MERGED)

    byte_symbols = decode(data, "ISO-8859-1")
    candidates = array_compact(
        flatten(transform(split(byte_symbols, ""), find_candidate_ranks))
    )
    ranks = sort_array(array_distinct(flatten(candidates)))
    symbols = aggregate(
        ranks, byte_symbols, lambda acc, rank: replace(acc, pairs[rank], merged[rank])
    )
    return transform(split(symbols, ""), unpack)


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty word as token ids. Tokens that no merge produces only match as whole words."""
    unmerged = sorted(
        token
        for token in vocabulary.ranks.keys() - vocabulary.merges.keys()
        if len(token) > 1
    )
    whole_words = {token.hex().upper(): [vocabulary.ranks[token]] for token in unmerged}
    whole_words |= {
        (SPECIAL_FLAG + token.encode()).hex().upper(): [rank]
        for token, rank in vocabulary.special.items()
    }
    ids = let(word.cast("binary"), lambda data: _apply_merges(data, vocabulary))
    return (
        coalesce(
            _json_literal(whole_words, "map<string, array<int>>")[F.hex(word)], ids
        )
        if whole_words
        else ids
    )


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which may end mid-character. Null input returns null, and unknown ids raise."""
    encoded = [
        None if piece is None else base64.b64encode(piece).decode()
        for piece in vocabulary.pieces
    ]
    # Only strings can be joined in one pass. The casts do not change the bytes.
    pieces = _json_literal(encoded, "array<binary>").cast("array<string>")

    def decode_token(token_id: Column) -> Column:
        return coalesce(
            get(pieces, token_id),
            raise_error(concat_ws(" ", lit("there is no id"), token_id)),
        )

    return array_join(transform(ids, decode_token), "").cast("binary")


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return texts.hash_words(np.zeros(len(texts.data), bool))[0]


class _EncodedWordCache(NamedTuple):
    """Cache of words and their binary-encoded token ``ids``, sorted by word hash."""

    hashes: np.ndarray
    words: pa.Array
    ids: pa.Array

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        encoded = words.dictionary_encode()
        # Probing in sorted order reads the table sequentially, which is several times faster.
        order = np.argsort(hashes := _hash_words(encoded.dictionary))
        indices = self.hashes.searchsorted(hashes[order])
        indices = pa.array(indices, mask=indices == len(self.hashes))
        indices = pc.if_else(
            pc.equal(self.words.take(indices), encoded.dictionary.take(order)),
            indices,
            None,
        )
        return self.ids.take(indices).take(
            np.argsort(order)[encoded.indices.to_numpy()]
        )

    def stretches(self, texts: pa.ListArray) -> pa.Array:
        """Split word lists into segments: the ``ids`` of a run of cache hits, or the ``word`` of a single miss."""
        words = texts.flatten()
        text_offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        ids = self._look_up(words)
        is_miss = ids.is_null().to_numpy(zero_copy_only=False)
        miss_indices = np.flatnonzero(is_miss)
        bounds = np.flatnonzero(
            np.bincount(np.concatenate([text_offsets, miss_indices, miss_indices + 1]))
        )
        values, offsets = from_binary(ids.fill_null(b""), np.int32)
        uncached_words = words.take(pa.array(bounds[:-1], mask=~is_miss[bounds[:-1]]))
        segments = pa.StructArray.from_arrays(
            [to_list_array(values, offsets[bounds]), uncached_words], ["ids", "word"]
        )
        return to_list_array(segments, bounds.searchsorted(text_offsets))


@lru_cache(maxsize=1)
def _load_word_cache(paths: Sequence[str]) -> _EncodedWordCache:
    """Load the frequent-word cache from storage, once per worker. A broadcast would have to go through the driver."""

    def read_file(path: str) -> _EncodedWordCache:
        with files.open_binary(path) as stream:
            words, ids = (
                column.combine_chunks()
                for column in pq.ParquetFile(stream).read(use_threads=False)
            )
        return _EncodedWordCache(
            _hash_words(words),
            words,
            to_binary(ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)),
        )

    hashes, words, ids = zip(*map(read_file, paths))
    order = np.argsort(hashes := np.concatenate(hashes))
    return _EncodedWordCache(
        hashes[order],
        pa.concat_arrays(words).take(order),
        pa.concat_arrays(ids).take(order),
    )


def _encode_frequent_words(
    words: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> DataFrame:
    """Encode the most frequent repeated words, taking whole frequency bins while they fit in ``max_bytes``."""
    spark = words.sparkSession
    n_bytes = octet_length("word")
    counts = (
        words.filter(n_bytes <= FREQUENT_WORD_BYTES)
        .groupBy("word")
        .count()
        .filter(col("count") > 1)
    )
    with scratch_tables(spark) as store:
        binned_words = store(
            counts.select(
                "word", floor(-BINS_PER_DOUBLING * log2("count")).alias("rarity")
            )
        )
        bin_sizes = binned_words.groupBy("rarity").agg(F.sum(n_bytes).alias("n_bytes"))
        bins = collect_bounded(
            bin_sizes, 64 * BINS_PER_DOUBLING, "the classes of frequency"
        ).sort_by("rarity")
        selected_bins = bins["rarity"].to_numpy()[
            bins["n_bytes"].to_numpy().cumsum() <= max_bytes
        ]
        frequent_words = binned_words.filter(col("rarity").isin(selected_bins.tolist()))
        repartitioned = frequent_words.repartition(
            spark.sparkContext.defaultParallelism, "word"
        )
        return materialize(
            repartitioned.select(
                "word", encode_word(col("word"), vocabulary).alias("ids")
            )
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    frequent_bytes: int = FREQUENT_BYTES,
    has_special: Column | None = None,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids``. ``decode_ids`` restores the original bytes.

    Each match of ``pattern`` must be non-empty and is encoded independently. Special token strings are treated as
    ordinary text, except in rows where ``has_special`` is true, such as those marked by ``fill_in_middle``.
    ``frequent_bytes`` only affects performance. Null or empty text produces no ids, and texts and words are never
    truncated. Ties between merges go to the leftmost. Null document ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    words_col = split_words(sanitize_text(), pattern)
    if has_special is not None and vocabulary.special:
        words_col = when(
            has_special,
            _split_with_special(sanitize_text(), pattern, vocabulary.special),
        ).otherwise(words_col)
    doc_words = docs.select(doc_id(), words_col.alias("words"))
    # explode_outer stops the optimizer from inferring a non-empty filter, which would split every text twice.
    words = doc_words.select(explode_outer("words").alias("word"))
    cache_paths = tuple(
        _encode_frequent_words(words, vocabulary, frequent_bytes).inputFiles()
    )

    def look_up(texts: pa.Array) -> Columns:
        return {"stretches": _load_word_cache(cache_paths).stretches(texts)}

    def encode_segment(segment: Column) -> Column:
        return when(segment["word"].isNull(), segment["ids"]).otherwise(
            encode_word(segment["word"], vocabulary)
        )

    segmented = map_texts(
        doc_words,
        look_up,
        "stretches array<struct<ids: array<int>, word: string>>",
        "words",
    )
    return segmented.select(
        "doc_id", flatten(transform("stretches", encode_segment)).alias("ids")
    )
