"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) for training models on text infilling.

Each text is split at two random positions, the segments are marked with sentinels, and the middle is moved to the end.
Splits fall on the boundaries of units such as code points or lines. A single full match of ``(unit)*`` finds every
boundary: the ``regex`` library captures each repetition of a group, so the capture end offsets give the unit count and
both split offsets without looping over the text.
"""

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, substring_index, when

from spectraloom.functions.numeric import any_of
from spectraloom.llm.frames import doc_id, seeded_draws, sanitize_text
from spectraloom.llm.texts import Columns, stream_blocks

CODE_POINTS = r"."
GRAPHEMES = r"\X"
WORDS = r"\S+\s*|\s+"
LINES = r"[^\n]*\n|[^\n]+"

# A match uses over 100 bytes of memory per repetition, so longer texts are matched in chunks of this many units.
UNITS_PER_MATCH = 2**20

FIELDS = "doc_id long, form string, n_units long, prefix_chars long, middle_chars long, text string"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting texts and marking the segments with sentinels.

    ``unit`` is a regex whose consecutive matches must fully cover any text. ``percent`` of the texts are transformed,
    and ``suffix_first_percent`` of those use suffix-prefix-middle (SPM) order. ``sentinels`` mark the start of the
    prefix, suffix and middle. They must not overlap, or a spurious sentinel could appear at a segment boundary.
    """

    unit: str = CODE_POINTS
    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        has_nested = any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        ):
            raise ValueError(f"the sentinels {self.sentinels} overlap")

    @cached_property
    def _repeated(self) -> regex.Pattern:
        return regex.compile(f"({self.unit})*", regex.DOTALL)

    def _ends_within(self, text: str, start: int, stop: int) -> list[int]:
        if match := self._repeated.fullmatch(text, start, stop):
            return match.ends(1)
        raise ValueError(f"the matches of {self.unit!r} do not cover the text")

    def unit_ends(self, text: str) -> Sequence[int]:
        """Return the exclusive end offset of each unit, in code points."""
        if len(text) <= UNITS_PER_MATCH:
            return self._ends_within(text, 0, len(text))
        ends = array("q")
        chunk_pattern = f"(?:{self.unit}){{1,{UNITS_PER_MATCH}}}|."
        for match in regex.finditer(chunk_pattern, text, regex.DOTALL):
            ends.fromlist(self._ends_within(text, *match.span()))
        return ends

    def rearrange(
        self, text: str, form: str, draws: Sequence[int]
    ) -> tuple[int, int | None, int | None, str]:
        """Return the unit count, the prefix and middle lengths in code points, and the transformed text."""
        ends = self.unit_ends(text)
        if form == "plain":
            return len(ends), None, None, text
        start, stop = (
            ends[split - 1] if split else 0
            for split in sorted(draw % (len(ends) + 1) for draw in draws)
        )
        prefix, suffix, middle = map(
            str.__add__, self.sentinels, (text[:start], text[stop:], text[start:stop])
        )
        return (
            len(ends),
            start,
            stop - start,
            (prefix + suffix if form == "psm" else suffix + prefix) + middle,
        )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to each document.

    Returns ``doc_id``, ``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and the transformed ``text``.
    ``form`` is the segment order ('psm' or 'spm'), or 'plain' for an unchanged text, in which case both lengths are
    null. Null and empty texts become plain empty strings, and texts that contain a sentinel stay plain. Texts are never
    truncated, and equal split points produce an empty middle.

    The form and split points are sampled from the seed and id alone (a null id is treated as having no digits), so
    results are deterministic across duplicate rows and task retries. No shuffle is required, other columns are ignored,
    and empty input returns no rows.
    """
    text, draws = col("text"), col("draws")
    is_ineligible = (text == "") | any_of(
        text.contains(sentinel) for sentinel in config.sentinels
    )
    form = (
        when(is_ineligible | (draws[2] % 100 >= config.percent), "plain")
        .when(draws[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    prepared = docs.select(
        doc_id(), sanitize_text(), seeded_draws(config.seed, 4).alias("draws")
    ).withColumn("form", form)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = [
                config.rearrange(row["text"], row["form"], row["draws"][:2])
                for row in batch.to_pylist()
            ]
            columns = zip(
                ("n_units", "prefix_chars", "middle_chars", "text"), zip(*results)
            )
            yield {"doc_id": batch["doc_id"], "form": batch["form"], **dict(columns)}

    return stream_blocks(prepared, transform, FIELDS)


def restore_original_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by ``fill_in_middle``."""
    prefix, suffix, middle = config.sentinels

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(text, end_sentinel, 1), start_sentinel, -1
        )

    middle_text = substring_index(text, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )
