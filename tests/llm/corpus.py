"""Generated text and edge-case rows. All data here is synthetic test data."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spectraloom.runtime import create_local_df

_SYLLABLES = [
    "an",
    "er",
    "th",
    "ou",
    "mi",
    "sel",
    "ka",
    "ion",
    "ré",
    "bu",
    "sto",
    "li",
    "ñe",
    "ve",
    "do",
    "pra",
]
VOCABULARY = ["the", "of", "and", "to", "in", "is"]
VOCABULARY += [
    "".join(parts) for length in (2, 3) for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 4) for rank in range(len(VOCABULARY))))
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "content_key",
        "right_doc_id",
        "size",
        "count",
        "bucket",
        "node",
        "root",
        "kept",
        "distance",
        "groups",
    ),
    *(
        "n_words",
        "ids",
        "start",
        "score",
        "lines",
        "removed",
        "draw",
        "copies",
        "target",
        "matches",
        "findings",
        "a.b",
    ),
)


def words(seed: int, n_words: int) -> list[str]:
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(-seed - 1)
    parts = []
    separator = ". "
    for word in words(seed, n_words):
        parts.append(word.capitalize() if separator[0] == "." else word)
        parts.append(
            separator := rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 6, 4])[0]
        )
    return "".join(parts[:-1]) + "."


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc_rows(
    texts: Iterable[str | None],
    start_id: int = 0,
    lang: str = "en",
    source: str = "web",
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, start_id)]


EDGE_CASE_ROWS = [
    (-1, None, "en", "web"),
    (-2, "", None, "web"),
    (-3, " \n\t\r\v\f ", "en", None),
    (-4, "Ünï\u00a0cödé İ ß 語\u2028語 \U0001f600 e\u0301 \x00\x1c\x85 x", "en", "web"),
    (-5, generate_prose(9005, 400_000), "en", "web"),
    (-6, generate_prose(9006, 80), None, None),
    (-6, generate_prose(9006, 80), None, None),
    (-7, generate_prose(9007, 70), "en", "web"),
    (-7, generate_prose(9008, 70), "en", "web"),
    (None, generate_prose(9009, 60), "en", "web"),
    (None, None, None, None),
    (2**63 - 1, "one", "en", "web"),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    df = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return df.select(
        *[lit(name).alias(name) for name in CONFLICTING_COLUMNS], "*"
    ).repartition(n_partitions)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def assert_retained_rows(filtered_df: DataFrame, rows: Iterable[tuple]) -> None:
    """Assert that a filter returned exactly ``rows`` and left the conflicting columns unchanged."""
    assert filtered_df.columns == [
        *CONFLICTING_COLUMNS,
        "doc_id",
        "text",
        "lang",
        "source",
    ]
    actual = collect_multiset(filtered_df, "*")
    expected = Counter((*CONFLICTING_COLUMNS, *row) for row in rows)
    assert actual == expected, [
        [row[-4] for row in diff] for diff in (actual - expected, expected - actual)
    ]


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
