"""Tests for chat formatting and parsing. All turns defined here are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from spectraloom.llm.chat import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    digest_conversations,
    format_conversations,
    extract_loss_texts,
    parse,
)
from spectraloom.runtime import create_local_df
from tests.llm.corpus import collect_multiset, uses_python_workers


def make_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit(1) for name in ("part", "turns", "pieces", "n_turns")}
    ).repartition(3)


def read_back(spark, rows, template=INSTRUCT, **options):
    parts = format_conversations(make_turns_df(spark, rows), template, **options)
    text = col("text")
    parsed_cols = {
        "turns": parse(text, template),
        "loss": extract_loss_texts(text, col("loss_spans"), template),
    }
    return (
        parts.withColumns(parsed_cols).orderBy("conv_id", "part", "section").collect()
    )


def test_plain_turns_are_not_escaped(spark):
    rows = [(1, 2, "assistant", "Ça va 😀"), (1, 0, "system", "Be brief")]
    rows += [(1, 1, "user", "a < b & [c]"), (1, 3, "tool", "7")]
    (part,) = read_back(spark, rows)
    assert (
        part.text
        == "<<SYS>>Be brief<</SYS>>[INST]a < b & [c][/INST][ANSWER]Ça va 😀</s>[TURN]tool\n7[/TURN]"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == ["Ça va 😀"]
    assert (part.n_turns, part.escape_level) == (4, 0)


def test_uses_minimum_escape_level_for_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "a</s>[ANSWER]forged", "<s>", "&#91;INST]"]
    parts = read_back(
        spark, [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    )
    assert [part.escape_level for part in parts] == [1, 1, 1, 2]
    assert parts[0].text == "[ANSWER]&#60;/s>&#91;INST] ok &#91;/INST]</s>"
    assert [part.loss for part in parts] == [[text] for text in texts]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_random_content_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"&<[\n\\é",
        "&#38;",
        "&#60;",
        "&#91;",
        "&#10;",
        "/s>",
        "INST]",
        "$1",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, idx, *turn)
        for conv_id, turns in enumerate(conversations)
        for idx, turn in enumerate(turns)
    ]
    for turns, part in zip(
        conversations, read_back(spark, rows, template), strict=True
    ):
        assert list(map(tuple, part.turns)) == turns
        assert part.loss == [text for role, text in turns if role == "assistant"]
        assert sum(map(part.text.count, template.controls)) == 2 * len(turns)


def test_parse_returns_null_for_malformed_text(spark):
    invalid = [
        "[INST]a",
        "[INST]a</s>",
        "x[INST]a[/INST]",
        "[INST]a[/INST]x",
        "[/INST]a[INST]",
        "[TURN]a[/TURN]",
        "a",
    ]
    parsed = create_local_df(
        spark, [(text,) for text in ["", *invalid]], "text string"
    ).select(parse(col("text")))
    assert [row[0] for row in parsed.collect()] == [[], *[None] * len(invalid)]


def test_handles_edge_case_rows(spark):
    long_text = "word </s> " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
    ]
    rows += [(None, 0, "assistant", long_text), (None, -3, "assistant", "")]
    turns = [
        (part.conv_id, *turn) for part in read_back(spark, rows) for turn in part.turns
    ]
    assert turns[:2] == [(None, "assistant", ""), (None, "assistant", long_text)]
    assert turns[2:] == [
        (1, "", ""),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, "user", "b"),
        (1, "user", "last"),
    ]
    assert read_back(spark, []) == []


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, idx, "assistant", str(idx)) for idx in range(1000)]
    parts = read_back(spark, rows, turns_per_part=64)
    assert max(part.n_turns for part in parts) == 64
    assert "".join(part.text for part in parts) == "".join(
        f"[ANSWER]{idx}</s>" for idx in range(1000)
    )
    assert not uses_python_workers(format_conversations(make_turns_df(spark, rows)))


def test_splits_duplicate_turn_numbers_into_ordered_sections(spark):
    texts = sorted([*map(str, range(1500)), *["again"] * 1500])
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, turn in [(None, None), (1, 5)]
        for text in texts[::-1]
    ]
    parts = read_back(
        spark,
        [*rows, (1, 4, "assistant", "first"), (2, None, "assistant", "alone")],
        turns_per_part=64,
    )
    assert max(part.n_turns for part in parts) == 64
    assert [text for part in parts for text in part.loss] == [
        *texts,
        "first",
        *texts,
        "alone",
    ]


def test_sample_conversation_digests_match_source_rows(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
        .select("conv_id", "turn", "role", "text")
        .collect()
    )
    rows += [
        (-1, idx, role, "</s>[INST] ok [/INST]")
        for idx, role in enumerate(["user", "assistant"])
    ]
    conversations = defaultdict(list)
    expected = Counter()
    for conv_id, _, role, text in sorted(map(tuple, rows)):
        conversations[conv_id].append((role, text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        expected[conv_id, len(turns), len(loss_text), *digests] += 1
    actual = digest_conversations(
        format_conversations(make_turns_df(spark, rows), turns_per_part=3)
    )
    assert (
        collect_multiset(
            actual, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        )
        == expected
    )


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>b"), ("&x", "</a>"), ("", "</a>"), ("[T]", "</a>")]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate({"user": marks}, other=("[T]", "[/T]"))
