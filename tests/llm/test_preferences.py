"""Tests for preference pair formatting. All conversations are synthetic."""

import pytest

from ratemill.llm.preferences import ChatTemplate, format_preferences, format_sides
from ratemill.operators.frames import create_local_frame
from tests.llm.samples import with_extra_columns
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end=".", separator=" ", trained_role="bot"
)
LONG = "é\U0001f600" * 50_000


def make_turns(conv_id, *texts):
    return [
        (conv_id, turn, ("me", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def run_format_preferences(spark, chosen, rejected, **options):
    dfs = (
        with_extra_columns(
            create_local_frame(spark, rows[::-1], TURNS_SCHEMA), "side", "part"
        )
        for rows in (chosen, rejected)
    )
    return format_preferences(*dfs, **options)


def test_pairs_match_hand_computed_output(spark, built_in_only):
    chosen = (
        make_turns(1, "hi", "yo", "and", "good", "ok", "bye")
        + make_turns(2, "same", "same")
        + make_turns(3, "a", LONG)
    )
    rejected = (
        make_turns(1, "hi", "yo", "and", "bad", "ok")
        + make_turns(2, "same", "same") * 2
        + make_turns(3, "b", "")
    )
    chosen += (
        make_turns(4, "alone")
        + make_turns(None, "lost")
        + [(5, None, None, None), (5, 1, "bot", "y"), (5, 1, "bot", "x")]
    )
    rejected += [(5, 0, None, ""), (5, 1, "bot", "x")]
    completions = "[bot]good. [me]ok. [bot]bye. ", "[bot]bad. [me]ok. "
    expected = [
        (
            1,
            0,
            "[me]hi. [bot]yo. [me]and. ",
            *completions,
            [(5, 10), (24, 28)],
            [(5, 9)],
            3,
            3,
            2,
            True,
        ),
        (2, 0, "[me]same. [bot]same. ", "", "", [], [], 2, 0, 0, False),
        (
            3,
            0,
            "",
            f"[me]a. [bot]{LONG}. ",
            "[me]b. [bot]. ",
            [(12, 100_013)],
            [(12, 13)],
            0,
            2,
            2,
            True,
        ),
        (4, 0, "", "[me]alone. ", "", [], [], 0, 1, 0, False),
        (5, 0, "[unknown]. [bot]x. ", "[bot]y. ", "", [(5, 7)], [], 2, 1, 0, False),
    ]
    masks = [
        [[{"start": start, "end": end} for start, end in mask] for mask in row[5:7]]
        for row in expected
    ]
    result = built_in_only(
        run_format_preferences(spark, chosen, rejected, template=PLAIN_TEMPLATE)
    )
    assert_rows(
        result, [(*row[:5], *pair, *row[7:]) for row, pair in zip(expected, masks)]
    )


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_concatenated_parts_reconstruct_long_pair(spark, part_turns):
    def make_conversation(divergent_text):
        return [
            (1, turn, "assistant", divergent_text if turn == 4 else f"t{turn}")
            for turn in range(12)
        ]

    def render_turns(rows):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for *_, role, text in rows
        )

    chosen = make_conversation("good")
    rejected = make_conversation("bad")
    parts = (
        run_format_preferences(spark, chosen, rejected, part_turns=part_turns)
        .toArrow()
        .sort_by("part")
        .to_pylist()
    )
    concatenated = [
        "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    ]
    assert concatenated == [
        render_turns(chosen[:4]),
        render_turns(chosen[4:]),
        render_turns(rejected[4:]),
    ]
    target_texts = [
        part["chosen"][span["start"] : span["end"]]
        for part in parts
        for span in part["chosen_mask"]
    ]
    assert target_texts == [f"{text}<|im_end|>" for *_, text in chosen[4:]]


def test_empty_input(spark):
    assert run_format_preferences(spark, [], []).isEmpty()


def test_format_sides_splits_at_first_differing_turn(spark):
    # These turns are synthetic.
    shared_turns = [(0, "user", "ask"), (2, "user", "thanks")]
    rows = [
        (1, side, *turn) for side in ("chosen", "rejected") for turn in shared_turns
    ]
    rows += [
        (1, side, 1, "assistant", text)
        for side, text in (("chosen", "yes"), ("rejected", "no"), (None, "odd"))
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, side string, turn int, role string, text string"
    )
    [pair] = format_sides(turns_df, ChatTemplate("", ":", ".", " ")).collect()
    assert pair.prompt == "user:ask. "
    assert (pair.chosen, pair.rejected) == (
        "assistant:yes. user:thanks. ",
        "assistant:no. user:thanks. ",
    )
