"""Chat formatting with round-trip validation, implemented entirely in Spark SQL expressions.

The grammar is ``text := turn*`` and ``turn := opening content closing``, where content contains no control string.
Turns are rendered, parsed back and compared with the input. On a mismatch, rendering is retried at the next escape
level. Each level replaces more of the content with character references like ``&#91;``:

0. nothing, so that ordinary conversations stay verbatim;
1. the first character of each control string;
2. every ampersand and every character that could begin a control string, which always succeeds.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spectraloom.llm.frames import null_safe_join, let, sanitize_text
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import range_partition

ESCAPE_LEVELS = range(3)
PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing delimiters for each role's turns.

    Unlisted roles use the ``other`` delimiters, with the role name on a line before the text. ``reserved`` lists
    additional strings that a tokenizer would interpret as control tokens.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len({opening for opening, _ in self.pairs}) < len(self.pairs):
            raise ValueError("every role needs an opening mark of its own")
        if any(not re.match(r"[^&#;0-9\n]", control) for control in self.controls):
            raise ValueError(
                "a control string must not be empty or begin with a line feed or part of an escape"
            )
        if any(
            control.startswith(prefix)
            for prefix, control in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may be the beginning of another")

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return [*self.roles.values(), self.other]

    @property
    def controls(self) -> list[str]:
        return sorted(
            {*self.reserved, *(delimiter for pair in self.pairs for delimiter in pair)}
        )

    @property
    def initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    @property
    def lexer(self) -> str:
        return "|".join(map(re.escape, self.controls))


INSTRUCT = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
    reserved=("<s>",),
)
CHATML = ChatTemplate(
    {}, other=("<|im_start|>", "<|im_end|>"), reserved=("<|endoftext|>",)
)


def _char_reference(character: str) -> Column:
    return lit(f"&#{ord(character)};")


def _look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    return coalesce(
        *[when(key == k, v) for k, v in mapping.items()], lit(None).cast("string")
    )


def escape(content: Column, template: ChatTemplate, level: int) -> Column:
    if level == 1:
        for initial in template.initials:
            content = regexp_replace(
                content,
                f"(?={template.lexer}){re.escape(initial)}",
                _char_reference(initial),
            )
    elif level == 2:
        for character in ["&", *template.initials]:
            content = replace(content, lit(character), _char_reference(character))
    return content


def unescape(content: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Reverse ``escape`` for any escape level."""
    for character in ["\n", *template.initials, "&"]:
        content = replace(content, _char_reference(character), lit(character))
    return content


def parse(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse rendered text into an ``array<struct<role, text>>`` of turns, or null if it violates the grammar."""
    role_by_opening = {opening: role for role, (opening, _) in template.roles.items()}

    def parse_tokens(tokens: Column) -> Column:
        delimiters = tokens["marks"]
        segments = tokens["gaps"]

        def parse_turn(opening: Column, index: Column) -> Column:
            content = get(segments, 2 * index + 1)
            role = _look_up(opening, role_by_opening)
            lines = split(content, "\n", 2)
            body = when(role.isNull(), get(lines, 1)).otherwise(content)
            is_closed = get(delimiters, 2 * index + 1) == _look_up(
                opening, dict(template.pairs)
            )
            turn = struct(
                coalesce(role, unescape(lines[0], template)).alias("role"),
                unescape(body, template).alias("text"),
            )
            return when(
                is_closed & (get(segments, 2 * index + 2) == "") & body.isNotNull(),
                turn,
            )

        turns = transform(
            F.filter(delimiters, lambda _, index: index % 2 == 0), parse_turn
        )
        return let(
            turns,
            lambda parsed: when(
                (segments[0] == "") & forall(parsed, isnotnull), parsed
            ),
        )

    delimiters = regexp_extract_all(text, lit(template.lexer), 0)
    return let(
        struct(
            delimiters.alias("marks"), split(text, template.lexer, -1).alias("gaps")
        ),
        parse_tokens,
    )


def _render_turn(turn: Column, template: ChatTemplate, level: int) -> Column:
    role = turn["role"]
    escaped_role = replace(
        escape(role, template, level), lit("\n"), _char_reference("\n")
    )
    opening, closing = (
        _look_up(role, {key: pair[side] for key, pair in template.roles.items()})
        for side in (0, 1)
    )
    return struct(
        role.alias("role"),
        coalesce(
            opening, concat(lit(template.other[0]), escaped_role, lit("\n"))
        ).alias("head"),
        escape(turn["text"], template, level).alias("body"),
        coalesce(closing, lit(template.other[1])).alias("tail"),
    )


def _try_render(turns: Column, template: ChatTemplate, level: int) -> Column:
    """Render the turns at the given escape level. Return null unless the text parses back to the same turns."""

    def validate_round_trip(rendered_turns: Column) -> Column:
        joined = array_join(
            transform(
                rendered_turns, lambda t: concat(t["head"], t["body"], t["tail"])
            ),
            "",
        )
        return let(
            joined,
            lambda text: when(
                parse(text, template) == turns,
                struct(
                    text.alias("text"),
                    rendered_turns.alias("pieces"),
                    lit(level).alias("escape_level"),
                ),
            ),
        )

    return let(
        transform(turns, lambda turn: _render_turn(turn, template, level)),
        validate_round_trip,
    )


def _loss_spans(rendered_turns: Column, loss_roles: Sequence[str]) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(turn["head"])
        end = start + length(turn["body"])
        extended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"].isin(*loss_roles), extended).otherwise(acc["spans"])
        return struct((end + length(turn["tail"])).alias("at"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(rendered_turns, initial, accumulate_spans)["spans"]


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    span_texts = transform(
        spans, lambda span: text.substr(span["start"] + 1, span["end"] - span["start"])
    )
    return transform(span_texts, lambda content: unescape(content, template))


def _split_oversized_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split parts that are oversized due to duplicate turn numbers into sections, using a distributed sort."""
    oversized = df.groupBy(*PART_KEY).count().filter(col("count") > turns_per_part)
    if oversized.isEmpty():
        return df.withColumn("section", lit(0).cast("long"))
    to_split = skew_safe_join(df, oversized, PART_KEY, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    partitioned = range_partition(to_split, [*PART_KEY, "entry", "copy"])
    sizes = partitioned.groupBy(*PART_KEY, "_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = (
        F.sum("size").over(Window.partitionBy(*PART_KEY).orderBy("_slice"))
        - col("last")
        - 1
    )
    with_offsets = null_safe_join(
        partitioned, sizes.withColumn("shift", offset), [*PART_KEY, "_slice"]
    )
    sections = with_offsets.select(
        *df.columns, expr(f"(_serial + shift) div {turns_per_part:d}").alias("section")
    )
    return sections.union(
        skew_safe_join(df, oversized, PART_KEY, "left_anti").withColumn(
            "section", lit(0)
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as training text with a loss mask.

    Returns ``conv_id, part, section, n_turns, text, loss_spans, escape_level``. A part covers ``turns_per_part`` turn
    numbers and is split into sections if duplicate numbers give it more turns than that. This distributes very long
    conversations across tasks; concatenate their rows by part and section to get the full text. Spans are end-exclusive
    code point offsets into their row's text, and cover the content of turns whose role is in ``loss_roles``.

    Turns are ordered by number (nulls last), then by role and text. A null role or text is treated as an empty string,
    and text is never truncated. Duplicate rows become duplicate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    entry = struct(
        turn_number.alias("number"),
        struct(sanitize_text("role"), sanitize_text()).alias("turn"),
    )
    part = call_function("div", turn_number, lit(turns_per_part)).alias("part")
    entries = _split_oversized_parts(
        turns.select("conv_id", part, entry.alias("entry")), turns_per_part
    )
    parts = entries.groupBy(*PART_KEY, "section").agg(
        sort_array(collect_list("entry"))["turn"].alias("turns")
    )
    rendered = coalesce(
        *[_try_render(col("turns"), template, level) for level in ESCAPE_LEVELS]
    )
    return parts.select(*PART_KEY, "section", inline(array(rendered))).select(
        *PART_KEY,
        "section",
        size("pieces").alias("n_turns"),
        "text",
        _loss_spans(col("pieces"), loss_roles).alias("loss_spans"),
        "escape_level",
    )


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse rendered conversations and return one row of counts and checksums each, to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the unescaped
    text under the loss mask. Partial SHA-256 digests cannot be merged, so only this step reassembles a conversation.
    """
    parsed = parts.withColumn("turns", explode(array(parse(col("text"), template))))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join(
        extract_loss_texts(col("text"), col("loss_spans"), template), ""
    )
    parsed_part = struct(
        "part", "section", array_join(lines, "").alias("lines"), loss_text.alias("loss")
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
        F.max("escape_level").alias("escape_level"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        length(array_join("parts.loss", "")).cast("long").alias("loss_chars"),
        sha2(array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "escape_level",
    )
