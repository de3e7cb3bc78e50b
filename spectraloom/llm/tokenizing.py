"""Encode full texts as token IDs using a ``tokenizers`` definition."""

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from spectraloom.llm.arrays import from_binary, lengths_to_offsets, ranges, to_binary
from spectraloom.llm.texts import Texts

MAX_CACHE_BYTES = 2**24
WORDS_PER_CALL = 500

_PROBE_TEXT = " It's  two Words,\tthen. e.g.: so?! a;b 12 3.5\n\nlines -- (é ß 語) !\r\nend \v\f x "


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    A tokenizer that discards whitespace and splits letters from punctuation encodes each word independently. If a
    probe confirms this behavior, each distinct word is tokenized once, producing the same IDs several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = _load_tokenizer(definition)
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._words = self._spellings = pa.array([], pa.large_binary())
        expected, _ = self._encode_whole(pa.array([_PROBE_TEXT]))
        # Words never contain a newline, so a newline token can serve as the word delimiter.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.by_word = np.array_equal(
            expected, self._encode_by_word(pa.array([_PROBE_TEXT]))[0]
        )
        if not self.by_word:
            self._tokenizer = _load_tokenizer(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset into them."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        id_arrays = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(id_arrays), lengths_to_offsets(
            [len(ids) for ids in id_arrays]
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as a binary value."""
        lines = b"\n".join([*words.to_numpy(zero_copy_only=False), b""]).decode()
        ids = np.array(
            self._tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        delimiter_idx = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return to_binary(
            np.delete(ids, delimiter_idx),
            np.append(0, delimiter_idx - np.arange(len(delimiter_idx))),
        )

    def _look_up(self, vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return word encodings and each distinct word's index into them, caching new words if space allows."""
        matches = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        indices = np.full(len(vocabulary), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = vocabulary.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        new_encodings = [
            self._spell(misses.slice(start, WORDS_PER_CALL))
            for start in range(0, len(misses), WORDS_PER_CALL)
        ]
        encodings = pa.concat_arrays([self._spellings, *new_encodings])
        if encodings.nbytes <= MAX_CACHE_BYTES:
            self._words, self._spellings = (
                pa.concat_arrays([self._words, misses]),
                encodings,
            )
        return encodings, indices

    def _encode_by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        punct_after_letter = (
            texts.flag(string.ascii_letters.encode())[:-1] & texts.flag(b".,;:!?")[1:]
        )
        words = texts.split(cuts=np.flatnonzero(punct_after_letter) + 1)
        encodings, indices = self._look_up(words.vocabulary)
        ids, offsets = from_binary(encodings.take(indices), np.uint32)
        lengths = np.diff(offsets)[words.ids]
        return (
            ids[ranges(offsets[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process so that tasks reuse its word cache."""
    return Encoder(definition)
