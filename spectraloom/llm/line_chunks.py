"""Line deduplication using overlapping chunks.

Chunks are sliding windows over lines, so a duplicate passage is fully covered by duplicate chunks regardless of its
offset, even if it is short. Chunks are first counted using only their hashes and positions. Content is extracted only
for chunks whose hash repeats, and a chunk is removed only if an earlier one is byte-identical. Nothing is broadcast,
so the query plan is the same at any input size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spectraloom.llm.frames import (
    DOC_KEY,
    content_key,
    doc_id,
    join_documents,
    let,
    sanitize_text,
)
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.runtime import materialize, scratch_tables


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _pack_span(span: Column) -> Column:
    """Pack a span into a long, preserving sort order. Spark takes quadratic time on sets of structs."""
    return shiftleft(span["start"].cast("long"), 32) + span["end"]


def _unpack_span(code: Column) -> Column:
    return _span(shiftright(code, 32).cast("int"), (code % 2**32).cast("int"))


def _has_text(line: Column) -> Column:
    return line.rlike(r"[\p{L}\p{N}]")


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["start"] + 1, span["end"] - span["start"])


def _span_text(lines: Column, span: Column) -> Column:
    return array_join(_slice_lines(lines, span), "\n")


@dataclass(frozen=True)
class ChunkingConfig:
    """Controls how text is chunked and which chunks are eligible for removal.

    Each window of ``min_lines`` content lines (lines with a letter or digit) forms a chunk, including any non-content
    lines between them, such as blank lines and closing braces. Two variants are also compared: one with the preceding
    non-content lines and one with the following ones. A line of at least ``paragraph_bytes`` is treated as an unwrapped
    paragraph and forms its own chunk. Lowering ``hash_bits`` adds byte comparisons but does not change the result.
    """

    min_lines: int = 2
    paragraph_bytes: int | None = 200
    hash_bits: int = 64

    def _is_paragraph(self, line: Column) -> Column:
        return (
            lit(False)
            if self.paragraph_bytes is None
            else octet_length(line) >= self.paragraph_bytes
        )

    def spans(self, lines: Column) -> Column:
        """Return the overlapping chunks of ``min_lines`` content lines as zero-based ``[start, end)`` line ranges."""

        def build_spans(content_indices: Column) -> Column:
            def build_variants(last_line: Column, window_index: Column) -> Column:
                start = content_indices[window_index]
                end = last_line + 1
                padded_start = coalesce(
                    get(content_indices, window_index - 1) + 1, lit(0)
                )
                padded_end = coalesce(
                    get(content_indices, window_index + self.min_lines), size(lines)
                )
                return array_distinct(
                    array(
                        _span(start, end),
                        _span(padded_start, end),
                        _span(start, padded_end),
                    )
                )

            return flatten(
                transform(
                    F.slice(content_indices, self.min_lines, size(content_indices)),
                    build_variants,
                )
            )

        return let(
            F.filter(sequence(lit(0), size(lines) - 1), lambda i: _has_text(lines[i])),
            build_spans,
        )

    def removable(self, lines: Column) -> Column:
        """Return the ``span`` and ``fingerprint`` of every chunk eligible for removal.

        Windows containing only paragraph lines are skipped, since each paragraph is already its own chunk.
        """

        def to_paragraph_span(line: Column, index: Column) -> Column:
            return when(self._is_paragraph(line), _span(index, index + 1))

        def has_short_line(span: Column) -> Column:
            return ~forall(_slice_lines(lines, span), self._is_paragraph)

        def with_fingerprint(span: Column) -> Column:
            fingerprint = shiftrightunsigned(
                xxhash64(_span_text(lines, span)), 64 - self.hash_bits
            )
            return struct(span.alias("span"), fingerprint.alias("fingerprint"))

        paragraph_spans = array_compact(transform(lines, to_paragraph_span))
        return transform(
            concat(F.filter(self.spans(lines), has_short_line), paragraph_spans),
            with_fingerprint,
        )


def _split_lines() -> Column:
    return split(sanitize_text(), "\n", -1)


def _with_duplicate_candidates(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Materialize each text with ``suspects``: packed spans of chunks whose fingerprint repeats, or null if none do."""
    texts = docs.select(doc_id(), content_key(), "text")
    with scratch_tables(docs.sparkSession) as store:
        chunks = store(
            texts.select(*DOC_KEY, inline(let(_split_lines(), config.removable)))
        )
        repeated = (
            chunks.groupBy("fingerprint")
            .count()
            .filter(col("count") > 1)
            .drop("count")
            .hint("shuffle_hash")
        )
        candidates = skew_safe_join(chunks, repeated, ["fingerprint"], "left_semi")
        spans_by_doc = candidates.groupBy(*DOC_KEY).agg(
            collect_set(_pack_span(col("span"))).alias("suspects")
        )
        return materialize(join_documents(texts, spans_by_doc, "left"))


def _with_removed_spans(candidate_docs: DataFrame) -> DataFrame:
    """Add ``removed``: all candidate spans except the first occurrence of each byte-identical chunk.

    Map-side aggregation combines identical chunks before their single shuffle, however many duplicates there are.
    """

    def extract_chunks(lines: Column) -> Column:
        return transform(
            "suspects",
            lambda code: struct(
                code.alias("span"), _span_text(lines, _unpack_span(code))
            ),
        )

    chunks = candidate_docs.select(
        *DOC_KEY, inline(let(_split_lines(), extract_chunks)).alias("span", "content")
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), *DOC_KEY, "span")
    first_occurrences = (
        chunks.groupBy("content").agg(F.min(sort_key).alias("first")).select("first.*")
    )
    retained_spans = materialize(
        first_occurrences.groupBy(*DOC_KEY).agg(collect_list("span").alias("staying"))
    )
    removed_spans = transform(
        coalesce(array_except("suspects", "staying"), "suspects"), _unpack_span
    )
    return join_documents(candidate_docs, retained_spans, "left").withColumn(
        "removed", removed_spans
    )


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence by ``doc_id`` (nulls last), then by position in the text.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks`` per document.
    Lines are split on line feeds, and overlapping chunks are counted separately. Null text stays null and, like empty
    text, counts as one blank line. Texts are compared in full, regardless of length. Rows with the same id and text are
    treated as one document and get the same result; other rows sharing an id are ordered by a hash of the text. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = _with_duplicate_candidates(docs, config)
    is_unique = isnull("suspects")
    marked = _with_removed_spans(texts.filter(~is_unique)).unionByName(
        texts.filter(is_unique), allowMissingColumns=True
    )
    removed_spans = coalesce("removed", array())
    removed_indices = flatten(
        transform(removed_spans, lambda span: sequence(span["start"], span["end"] - 1))
    )

    def rebuild_text(lines: Column) -> Column:
        retained = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
        return struct(
            when(
                isnotnull("text"),
                array_join(transform(retained, lambda i: lines[i]), "\n"),
            ).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(retained)).cast("long").alias("n_removed_lines"),
            size(removed_spans).cast("long").alias("n_removed_chunks"),
        )

    return marked.select("doc_id", inline(array(let(_split_lines(), rebuild_text))))
