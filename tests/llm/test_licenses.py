"""All license notices in this module are synthetic test data."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spectraloom.llm.license_rules import PHRASES, RULES
from spectraloom.llm.licenses import (
    Match,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from spectraloom.llm.queries import license_signatures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower,
    make_doc_rows,
    generate_prose,
)

SCANNER = LicenseScanner(RULES, PHRASES)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# Licensed under the Apache\n# License, Version 2.0": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License for more.": ["lgpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3 or any later version": [
        "agpl-3.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Dual: GPLv3 or the 3-clause BSD license": ["bsd-3-clause", "gpl-3.0"],
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software": [
        "mit"
    ],
    "© 2031 Nobody. Tous droits réservés.": ["all-rights-reserved"],
    "This file is not licensed under the Apache License, Version 2.0.": [],
    "The ISC license is compatible with the GPLv2.": ["isc"],
    "The film takes artistic license. Submit licenses mit dem Formular.": [],
}


@pytest.mark.parametrize("notice", NOTICES)
def test_assigns_most_specific_license_label(notice):
    assert (
        sorted(
            {
                label
                for label, *_ in SCANNER.scan(f"{generate_prose(1, 30)} {notice}")[
                    "detections"
                ]
            }
        )
        == NOTICES[notice]
    )


def test_detection_offsets_refer_to_original_text():
    text = "Été 😀: Mozilla Public\nLicense, v. 2.0; fin"
    ((_, start, end, _),) = SCANNER.scan(text)["detections"]
    assert text[start:end] == "Mozilla Public\nLicense, v. 2.0"


@settings(deadline=None, max_examples=25, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    assert len(RULES) > 250
    for rule in RULES:
        assert (
            rule.keyword
            in f" {data.draw(st.from_regex(rule.pattern, fullmatch=True))} "
        ), rule


def test_resolves_overlaps_by_containment_and_priority():
    outer = Match(0, 6, 2, 1)
    inner = Match(1, 3, 2, 0)
    same_span = Match(0, 6, 2, 2)
    high_priority = Match(5, 8, 3, 3)
    same_priority = Match(4, 9, 2, 4)
    disjoint = Match(9, 10, 1, 5)
    assert resolve_overlaps([inner, same_span, outer, same_priority, disjoint]) == [
        outer,
        same_priority,
        disjoint,
    ]
    assert resolve_overlaps([outer, high_priority, same_priority, disjoint]) == [
        high_priority,
        disjoint,
    ]


def test_counts_phrases_in_every_row_independently_of_rules(spark, out):
    texts = [
        *NOTICES,
        "MIT_license mit-LICENSE éMIT license MIT licensé",
        f"{generate_prose(3, 90_000)} apache\n\nlicense",
    ]
    rows = [*EDGE_CASE_ROWS, *make_doc_rows(texts)]
    documents(spark, rows).write.parquet(f"{out}/documents.parquet")

    def reference_phrase_stats(text):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        tokenized_phrases = [(phrase.split(), label) for phrase, label in PHRASES]
        starts = range(len(tokens))
        labels_by_position = {
            i: label
            for phrase_tokens, label in tokenized_phrases
            for i in starts
            if tokens[i : i + len(phrase_tokens)] == phrase_tokens
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        return (
            len(tokens),
            len(labels_by_position),
            *position_bounds,
            ",".join(sorted(set(labels_by_position.values()))),
        )

    result = license_signatures(spark, out)
    assert collect_multiset(result, *result.columns[:6]) == Counter(
        (row[0], *reference_phrase_stats(row[1])) for row in rows
    )
    selected_rows = collect_multiset(
        result.filter("doc_id IN (-1, 2, 4)"), "doc_id", "labels", "score"
    )
    assert set(selected_rows) == {
        (-1, "", 0.0),
        (2, "apache,apache-2.0", 0.9),
        (4, "gpl,lgpl", 0.7),
    }
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detections_match_brute_force_scan_without_keyword_prefilter():
    rng = random.Random(0)
    patterns = [re.compile(f"(?<= )(?:{rule.pattern})(?= )") for rule in RULES]
    for _ in range(150):
        text = " ".join(
            rng.choice([*NOTICES, generate_prose(0, 5), "not", "or"]) for _ in range(5)
        )
        tokens = list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))
        normalized = f" {' '.join(token[0] for token in tokens)} "
        matches = [
            Match(
                normalized[1 : hit.start()].count(" "),
                normalized[: hit.end()].count(" "),
                rule.priority,
                rank,
            )
            for rank, (rule, pattern) in enumerate(zip(RULES, patterns))
            for hit in pattern.finditer(normalized)
        ]

        def contains(a: Match, b: Match) -> bool:
            return (
                a.start <= b.start
                and b.end <= a.end
                and a.priority >= b.priority
                and (a[:3] != b[:3] or a < b)
            )

        def overlaps_with_higher_priority(a: Match, b: Match) -> bool:
            return a.start < b.end and b.start < a.end and a.priority > b.priority

        for suppresses in (contains, overlaps_with_higher_priority):
            matches = [
                match
                for match in matches
                if not any(suppresses(other, match) for other in matches)
            ]
        expected = [
            (RULES[m.rank].label, tokens[m.start].start(), tokens[m.end - 1].end())
            for m in sorted(matches)
        ]
        assert [detection[:3] for detection in SCANNER.scan(text)["detections"]] == [
            row for row in expected if row[0]
        ]
