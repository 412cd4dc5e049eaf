"""Tests for chat windows, verified by parsing their text. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.llm.chat import (
    escape,
    format_chats,
    aggregate_by_conversation,
    extract_targets,
    parse_turns,
    unescape,
)
from tests.llm.texts import generate_words, words_of
from tests.support import create_df, collect_sorted_rows

SCHEMA = "conv_id long, turn int, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "\\",
    "#",
    "##",
    " ",
    "<",
    "/turn>",
    "</turn>\n",
    "### Assistant: ",
    "\n",
    "😀",
    ": ",
]


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    rows = [
        ("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9))),)
        for _ in range(5000)
    ]
    escaped = escape(col("text"))
    round_trips = create_df(spark, "text string", rows).select(
        "text", escaped, unescape(escaped)
    )
    for text, escaped_text, unescaped_text in round_trips.collect():
        assert (
            unescaped_text == text
            and "### " not in escaped_text
            and "</turn>" not in escaped_text
        )


def test_window_repeats_system_turn_and_history_with_loss_masked(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    windows = format_chats(
        create_df(spark, SCHEMA, rows), max_tokens=16, history_tokens=4
    )
    system, question = "### System: t0</turn>\n", "### User: t3</turn>\n"
    first_window = f"{system}### User: t1</turn>\n### Assistant: t2</turn>\n{question}"
    assert collect_sorted_rows(windows) == [
        (1, 0, 0, 16, first_window, [{"start": 57, "length": 2}], 0),
        (
            1,
            4,
            2,
            12,
            f"{system}{question}### Assistant: t4</turn>\n",
            [{"start": 57, "length": 2}],
            0,
        ),
    ]


def test_short_and_long_conversations_are_each_aggregated_once(spark):
    lengths = {1: 1, 2: 256, 3: 700}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, n in lengths.items()
        for turn in range(n)
    ]
    windows = format_chats(
        create_df(spark, SCHEMA, rows), max_tokens=40, history_tokens=0
    )
    totals = aggregate_by_conversation(windows, F.sum("n_tokens").alias("n_tokens"))
    assert collect_sorted_rows(totals) == [(1, 0, 4), (2, 0, 1024), (3, None, 2800)]


@pytest.mark.parametrize(
    ("max_tokens", "history_tokens"), [(100, 30), (60, 0), (1, 5), (10**6, 50)]
)
def test_windows_cover_each_turn_and_target_once_within_token_budget(
    spark, max_tokens, history_tokens
):
    rng, rows = random.Random(max_tokens), [(-1, 0, "system", "alone")]
    for conv_id, n_turns in enumerate([900, *range(1, 30)]):
        rows += [
            (conv_id, -5, "system", " ".join(generate_words(rng, 4 * conv_id)))
        ] * (conv_id % 3)
        for turn in range(n_turns):
            text = " ".join(
                generate_words(rng, rng.choice([0, 3, 9, 20, 45, 150]))
                + rng.choices(EDGE_CASE_FRAGMENTS, k=3)
            )
            role = rng.choice(
                ["user", "assistant"] * 5 + ["system", "User", "a: b", None]
            )
            turn_no = rng.choice([turn * (1 + conv_id % 2 * 999)] * 9 + [1, None])
            rows += [
                (conv_id, turn_no, role, rng.choice([text] * 9 + [None]))
            ] * rng.choice([1] * 9 + [2])
    windows = format_chats(
        create_df(spark, SCHEMA, [*rows, (None, 0, "user", "lost")]),
        max_tokens,
        history_tokens,
    )
    parsed = windows.withColumns(
        {
            "turns": parse_turns(col("text")),
            "targets": extract_targets(col("text"), col("loss_spans")),
        }
    )

    sorted_rows = sorted(
        (c, turn is None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
    )
    expected = {
        c: [row[3:] for row in turns]
        for c, turns in groupby(sorted_rows, lambda row: row[0])
    }
    actual = {conv_id: [] for conv_id in expected}
    for window in parsed.orderBy("conv_id", "first_turn").collect():
        turns, seen_turns = list(map(tuple, window.turns)), actual[window.conv_id]
        system = [turn for turn in expected[window.conv_id][:1] if turn[0] == "system"]
        history, new_turns = (
            turns[len(system) : window.n_repeated],
            turns[window.n_repeated :],
        )
        assert (
            new_turns
            and turns[: len(system)] == system
            and window.first_turn == len(seen_turns)
        )
        assert (
            history == seen_turns[len(seen_turns) - len(history) :]
            and tokens(history) <= history_tokens
        )
        assert window.n_tokens == tokens(turns)
        assert window.n_tokens <= max_tokens or len(turns) <= len(system) + 1
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]
        seen_turns += new_turns
    assert actual == expected


def tokens(turns: list[tuple]) -> int:
    return sum(len(words_of(text)) + 3 for _, text in turns)
