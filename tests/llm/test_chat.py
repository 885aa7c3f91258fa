"""Tests for conversation prefix deduplication and rendering. All chat turns are synthetic."""

import random

import pytest

from dewline.llm.chat import ChatTemplate, deduplicate_conversations
from dewline.llm.corpus import SCHEMAS
from tests.build import table
from tests.compare import values
from tests.llm.samples import add_conflicting_columns

PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def turns(rows):
    return add_conflicting_columns(table(SCHEMAS["conversations"], rows))


def test_deduplicates_snapshots_into_one_rendered_conversation():
    messages = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")]
    rows = [
        (length, i, *turn)
        for length in (1, 2, 3)
        for i, turn in enumerate(messages[:length])
    ]
    rendered = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n"
    )
    assert values(deduplicate_conversations(turns(rows))) == [(3, 0, 3, 1, rendered)]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_random_branching_logs_match_brute_force(turns_per_part):
    rng = random.Random(2)
    turn_choices = [("a", "x"), ("a", "y"), ("ax", "")]
    logs = [rng.choices(turn_choices, k=rng.randint(1, 5)) for _ in range(150)]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, log in enumerate(logs)
        for turn_index, turn in zip(
            sorted(rng.sample(range(12), len(log))), log, strict=True
        )
    ]
    rng.shuffle(rows)
    expected = {
        logs.index(log): (
            "".join(f"{role}:{text};" for role, text in log),
            logs.count(log),
        )
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }

    actual = {}
    for conv_id, _, n_turns, copies, text in values(
        deduplicate_conversations(turns(rows), PLAIN_TEMPLATE, turns_per_part)
    ):
        assert n_turns == text.count(";") <= turns_per_part
        actual[conv_id] = (actual.get(conv_id, [""])[0] + text, copies)
    assert actual == expected


def test_handles_null_duplicate_tied_and_long_turns():
    long_text = "😀" * 200_000
    rows = [
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, None, None, "first"),
        (2, 5, "a", long_text),
    ]
    rows += [(None, 0, "a", long_text), (3, 0, "tie", "x"), (3, 0, "tie", "y")]
    rows += [(4, 7, "tie", "y"), (4, 7, "tie", "x")]
    first, second, tied = values(deduplicate_conversations(turns(rows), PLAIN_TEMPLATE))
    assert first == (1, 0, 2, 1, "unknown:first;user:;")
    assert second == (2, 0, 1, 2, f"a:{long_text};")
    assert tied in [(3, 0, 2, 2, "tie:x;tie:y;"), (3, 0, 2, 2, "tie:y;tie:x;")]


def test_handles_null_conversation_id_and_empty_input():
    result_df = deduplicate_conversations(
        turns([(None, 0, "a", "x"), (None, 1, "b", "y")]), PLAIN_TEMPLATE
    )
    assert values(result_df) == [(None, 0, 2, 1, "a:x;b:y;")]
    assert deduplicate_conversations(turns([])).isEmpty()
