"""Rule-based license detection.

Text is normalized to lowercase words, so case, punctuation, comment markers and line breaks are ignored. A single
Aho-Corasick pass prefilters the rules by keyword, and only rules whose keyword occurs are evaluated. Overlaps are then
resolved in two steps: drop any match contained in a longer match of equal or higher priority, then drop the
lower-priority match in each remaining overlap. As a result, "Lesser General Public License" is not detected as GPL,
and "not under the MIT License" is not detected as MIT.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from spectraloom.llm.frames import doc_id, sanitize_text
from spectraloom.llm.license_rules import PHRASES, RULES, LicenseRule
from spectraloom.llm.texts import NON_ALPHANUMERIC, Columns, map_texts

_TO_SPACES = bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC))
_WORD = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")


class Match(NamedTuple):
    """A rule match over the word range ``[start, end)``. ``rank`` is the rule's index in the rule list."""

    start: int
    end: int
    priority: int
    rank: int


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Return the unsuppressed matches in text order. Ties on span and priority go to the earlier rule."""
    candidates, active = [], []
    for match in sorted(matches, key=lambda m: (m.start, -m.end, -m.priority, m.rank)):
        active = [other for other in active if other.end > match.start]
        if not any(
            other.end >= match.end and other.priority >= match.priority
            for other in active
        ):
            candidates.append(match)
            active.append(match)
    resolved, priority_by_word = [], {}
    for match in sorted(candidates, key=lambda m: -m.priority):
        word_indices = range(match.start, match.end)
        if all(
            priority_by_word.get(index, match.priority) == match.priority
            for index in word_indices
        ):
            priority_by_word.update(dict.fromkeys(word_indices, match.priority))
            resolved.append(match)
    return sorted(resolved)


def _word_spans(pattern: re.Pattern, normalized_text: str) -> Iterable[tuple[int, int]]:
    char_offset = word_offset = 0
    for match in pattern.finditer(normalized_text):
        word_offset += normalized_text.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield word_offset, word_offset + match[0].count(" ")


class LicenseScanner:
    """Scans text for license rule matches and literal ``phrases``. Phrase matches are never suppressed."""

    def __init__(
        self, rules: Sequence[LicenseRule], phrases: Sequence[tuple[str, str]]
    ) -> None:
        self._rules, self._phrases = rules, phrases
        patterns = [
            *(rule.pattern for rule in rules),
            *(re.escape(phrase) for phrase, _ in phrases),
        ]
        self._patterns = [re.compile(f" (?:{pattern})(?= )") for pattern in patterns]
        ranks_by_keyword = defaultdict(list)
        for rank, keyword in enumerate(
            [*(rule.keyword for rule in rules), *(phrase for phrase, _ in phrases)]
        ):
            ranks_by_keyword[keyword].append(rank)
        self._keywords = ahocorasick.Automaton()
        for keyword, ranks in ranks_by_keyword.items():
            self._keywords.add_word(keyword, ranks)
        self._keywords.make_automaton()

    def scan(self, text: str) -> dict:
        words = text.encode().lower().translate(_TO_SPACES).split()
        normalized_text = f" {b' '.join(words).decode()} "
        matches, mentions = [], []
        for rank in {
            rank for _, ranks in self._keywords.iter(normalized_text) for rank in ranks
        }:
            for start, end in _word_spans(self._patterns[rank], normalized_text):
                if rank < len(self._rules):
                    matches.append(Match(start, end, self._rules[rank].priority, rank))
                else:
                    mentions.append((start, self._phrases[rank - len(self._rules)][1]))
        resolved = [
            (match, self._rules[match.rank]) for match in resolve_overlaps(matches)
        ]
        char_spans = [word.span() for word in _WORD.finditer(text)] if resolved else []
        detections = [
            (
                rule.label,
                char_spans[match.start][0],
                char_spans[match.end - 1][1],
                rule.confidence,
            )
            for match, rule in resolved
            if rule.label
        ]
        return {
            "n_words": len(words),
            "mentions": sorted(mentions),
            "detections": detections,
        }


@cache
def _get_scanner(
    rules: tuple[LicenseRule, ...], phrases: tuple[tuple[str, str], ...]
) -> LicenseScanner:
    return LicenseScanner(rules, phrases)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """Scan each document for licenses and return ``doc_id``, ``n_words``, ``mentions`` and ``detections``.

    Both arrays are in text order. A mention holds a phrase's zero-based starting ``word`` index and its ``label``. A
    detection is an unsuppressed rule match: ``label``, ``start`` and ``end`` in code points, and ``confidence``.
    Words are runs of ASCII letters, digits and non-ASCII characters; null or empty text has no words. Every row is
    scanned in full, regardless of length and without a shuffle, so null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        results = list(
            map(_get_scanner(tuple(rules), tuple(phrases)).scan, texts.to_pylist())
        )
        return {name: [result[name] for result in results] for name in results[0]}

    schema = (
        "n_words long, mentions array<struct<word: long, label: string>>, "
        "detections array<struct<label: string, start: long, end: long, confidence: double>>"
    )
    return map_texts(docs.select(doc_id(), sanitize_text()), scan_batch, schema)
