"""Tests for chat formatting, using synthetic conversations."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.plans import get_shuffles
from tillcast.llm.chat import ChatTemplate, audit_chats, format_chats

TURN_COLUMNS = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[INST]",
    "[/INST]",
    "$more",
    "</s>",
    reserved=(),
    trained_roles=("assistant", "tool"),
)


def parse_chats(chats_df, template: ChatTemplate) -> dict:
    """Parse formatted chats into a mapping of conversation id to (turns, trained texts)."""
    formatted = F.col("formatted")
    parsed_cols = template.parse(formatted, F.col("open_role")), template.trained_texts(
        formatted, F.col("loss_spans")
    )
    parsed_df = chats_df.select("segment", "conv_id", *parsed_cols)
    conversations = {}
    for _, conv_id, turns, trained in sorted(
        parsed_df.collect(), key=lambda row: row.segment
    ):
        previous_turns, previous_trained = conversations.get(conv_id, ([], []))
        conversations[conv_id] = (
            previous_turns + list(map(tuple, turns)),
            previous_trained + trained,
        )
    return conversations


def test_consecutive_turns_with_same_role_share_header(spark):
    rows = [
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "user", "Hello"),
        (1, 1, "user", r"a<b [x] \n"),
    ]
    rows += [(1, 3, "assistant", "")]
    chats_df = format_chats(spark.createDataFrame(rows, TURN_COLUMNS))
    assert len(get_shuffles(chats_df)) == 1
    user = r"<|start|>user<|message|>Hello<|next|>a<b [x] \n<|end|>"
    assistant = "<|start|>assistant<|message|>"
    start = len(user + assistant)
    assert_rows_equal(
        chats_df,
        [
            (
                1,
                0,
                1,
                rf"{user}{assistant}😀 <\/s><|next|><|end|>",
                [(start, 7), (start + 15, 0)],
                None,
            )
        ],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = ["\\", "\\", "\n", "😀", "$1"]
    fragments += [
        fragment
        for control in template.controls
        for fragment in (control[0], control[1:])
    ]

    def generate_adversarial_text() -> str:
        return "".join(
            rng.choices([*fragments, *template.controls], k=rng.randrange(7))
        )

    roles = "user", "assistant", "tool"
    chats = {
        n: [
            (
                rng.choice([*roles, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(9)
        ]
        for n in range(200)
    }
    rows = [
        (n, turn, *message)
        for n, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURN_COLUMNS)
    trained = {
        n: [text for role, text in turns if role in template.trained_roles]
        for n, turns in chats.items()
    }
    assert parse_chats(format_chats(turns_df, template), template) == {
        n: (chats[n], trained[n]) for n in chats
    }
    escaped = turns_df.select(template.escape(F.col("text"))).collect()
    assert not any(
        control in text for (text,) in escaped for control in template.controls
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, -1, None, None),
        (None, 0, "assistant", LONG_TEXT),
        (None, 1, "assistant", None),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_COLUMNS), "said", "segment", "formatted"
    )
    assert parse_chats(format_chats(turns_df), ChatTemplate()) == {
        1: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
        None: ([("assistant", LONG_TEXT), ("assistant", "")], [LONG_TEXT, ""]),
    }
    assert format_chats(turns_df.limit(0)).collect() == []


def test_splits_long_conversation_into_bounded_segments(spark):
    long_chat_rows = [
        (0, n if n < 50 else None, "assistant", f"{n:03}") for n in range(100)
    ]
    turns_df = spark.createDataFrame(
        long_chat_rows + [(n, 0, "user", "hi") for n in range(1, 201)], TURN_COLUMNS
    )
    chats_df = format_chats(turns_df, max_turns=16)
    sizes_df = chats_df.filter("conv_id = 0").select(
        "segment", "segments", F.size("loss_spans")
    )
    assert_rows_equal(
        sizes_df, [(segment, 7, 16 if segment < 6 else 4) for segment in range(7)]
    )
    conversations = parse_chats(chats_df, ChatTemplate())
    assert len(conversations) == 201 and conversations[0][1] == [
        row[3] for row in long_chat_rows
    ]


def test_concatenated_segments_and_digests_are_independent_of_max_turns(spark):
    rng = random.Random(3)
    roles = {
        0: ["assistant"] * 48,
        None: rng.choices(["user", "<|end|>", "assistant"], [1, 1, 3], k=300),
        2: ["user"],
    }
    rows = [
        (conv_id, turn, role, f"</s> {turn}")
        for conv_id in roles
        for turn, role in enumerate(roles[conv_id])
    ]
    turns_df = spark.createDataFrame(rows, TURN_COLUMNS)
    split_df = format_chats(turns_df, max_turns=16)
    unsplit_df = format_chats(turns_df, max_turns=1_000_000)
    segments = sorted(split_df.collect(), key=lambda row: row.segment)
    expected = []
    for conv_id, formatted in unsplit_df.select("conv_id", "formatted").collect():
        assert (
            "".join(row.formatted for row in segments if row.conv_id == conv_id)
            == formatted
        )
        transcript = "".join(
            f"{role}\n{text}\n"
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        )
        trained = "".join(
            text
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id and role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, trained)]
        expected.append(
            (
                conv_id,
                len(roles[conv_id]),
                digests[0],
                len(trained),
                digests[1],
                len(formatted),
            )
        )
    assert_rows_equal(audit_chats(split_df), expected)
