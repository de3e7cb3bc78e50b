import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spectraloom.llm.texts import BATCH_BYTES_CONF, BLOCK_BYTES, Texts, map_texts
from spectraloom.runtime import create_local_df
from tests.llm.corpus import lower, split

ATOMS = st.sampled_from(["a", "A", "é", "\0", "abcdefgh", "bbbbbbbb", " ", "\n"])


@given(st.lists(st.lists(ATOMS).map("".join), min_size=2))
def test_split_matches_reference_and_word_hashes_do_not_collide(texts):
    column = Texts.of(pa.array(texts).slice(1), lower=True)
    expected = [split(lower(text)) for text in texts[1:]]
    tokens, (hashes, offsets) = column.split(), column.hash_words()
    words = tokens.vocabulary.cast(pa.large_string()).take(tokens.ids).to_pylist()
    assert words == sum(expected, [])
    assert (
        np.diff(offsets).tolist()
        == np.diff(tokens.offsets).tolist()
        == list(map(len, expected))
    )
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_block_size_is_limited_despite_large_session_batch_size(
    spark, session_settings
):
    sizes = [
        10,
        BLOCK_BYTES // 2,
        3 * BLOCK_BYTES,
        0,
        BLOCK_BYTES // 2,
        BLOCK_BYTES // 2,
        1,
    ]
    df = create_local_df(spark, [("x" * size,) for size in sizes], "text string")
    with session_settings({BATCH_BYTES_CONF: "64m"}):
        rows = map_texts(
            df, lambda texts: {"n_texts": [len(texts)] * len(texts)}, "n_texts int"
        ).collect()
        assert spark.conf.get(BATCH_BYTES_CONF) == "64m"
    assert [row.n_texts for row in rows] == [2, 2, 1, 3, 3, 3, 1]
