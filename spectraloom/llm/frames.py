"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    xxhash64,
)

# IDs may be null or duplicated, so documents are identified by a composite key of ID and content hash.
DOC_KEY = ("doc_id", "content_key")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def content_key(columns: Sequence[str] = ("text",)) -> Column:
    parts = [
        part for name in columns for part in (isnull(name), col(name).cast("string"))
    ]
    return xxhash64(lit(len(columns)), *parts).alias("content_key")


def seeded_draws(seed: int, n_draws: int) -> Column:
    """Return the first ``n_draws`` (at most eight) unsigned 32-bit integers of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id()), 256)
    return array(
        *[
            conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(n_draws)
        ]
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but null keys match each other."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(struct("*").alias("row"), *columns)


def join_documents(
    docs: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow metadata table on ``DOC_KEY``.

    The metadata grows with the corpus, so it is never broadcast and the query plan is the same at any scale. The texts
    are shuffled once, and building a hash table from the metadata avoids sorting them.
    """
    return null_safe_join(docs, metadata.hint("shuffle_hash"), DOC_KEY, how)


def _filter_documents(
    docs: DataFrame, doc_keys: DataFrame, content_columns: Sequence[str], how: str
) -> DataFrame:
    keyed_docs = with_row_struct(docs, doc_id(), content_key(content_columns))
    return join_documents(keyed_docs, doc_keys.select(*DOC_KEY), how).select("row.*")


def semi_join_documents(
    docs: DataFrame, doc_keys: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is in ``doc_keys``."""
    return _filter_documents(docs, doc_keys, content_columns, "left_semi")


def anti_join_documents(
    docs: DataFrame, doc_keys: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``doc_keys``."""
    return _filter_documents(docs, doc_keys, content_columns, "left_anti")
