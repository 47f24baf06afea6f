"""Test chat log aggregation against a sequential event replay. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import has_python_operator, table, with_extra_columns
from tillhouse.llm import chat

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CUSTOM_TEMPLATE = chat.Template("<|chat|>", "<|from|>", "<|says|>", "<|end.|>")


def replay_events(events):
    messages = defaultdict(list)
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        turn_messages = messages[conv_id, turn]
        if kind == "message":
            turn_messages.append({"role": role, "text": text, "shown": True})
        elif turn_messages and kind == "delta":
            turn_messages[-1]["text"] += text
        elif turn_messages:
            turn_messages[-1] |= {"text": text, "shown": kind != "delete"}
    chats = defaultdict(list)
    for (conv_id, _), turn_messages in sorted(messages.items()):
        chats[conv_id] += [
            (msg["role"], msg["text"]) for msg in turn_messages if msg["shown"]
        ]
    return {conv_id: turns for conv_id, turns in chats.items() if turns}


def test_formats_event_log_with_expected_text_and_loss_spans(spark):
    events = [
        (1, 0, 0, "delta", None, "before any message"),
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "What?"),
        (1, 0, 4, "edit", None, "Héllo </s> & [INST]"),
        (1, 1, 5, "regenerate", None, ""),
        (1, 1, 6, "delta", None, "Hi "),
        (1, 1, 6, "delta", None, "Hi "),
        (1, 1, None, "delta", None, "thère"),
        (1, 1, 7, "typing", None, "..."),
        (1, 1, 8, None, None, "..."),
        (1, 2, 9, "message", "user", "oops"),
        (1, 2, 10, "delete", None, None),
    ]
    chats_df = chat.format_chats(with_extra_columns(table(spark, events, EVENT_SCHEMA)))
    (row,) = chats_df.collect()
    assert row.formatted == (
        "<s>[INST]user[/INST]Héllo &#60;/s> &amp; &#91;INST]</s>[INST]assistant[/INST]Hi thère</s>"
    )
    ((start, length),) = row.loss_spans
    assert row.formatted.encode()[start : start + length].decode() == "Hi thère"
    assert not has_python_operator(chats_df)


@pytest.mark.parametrize(
    "template, part", [(chat.Template(), 1024), (CUSTOM_TEMPLATE, 4)]
)
def test_random_logs_with_adversarial_text_round_trip(
    spark, as_if_large, template, part
):
    rng = random.Random(0)
    controls = [template.opening, template.role_start, template.role_end, template.end]
    fragments = [*controls, *(c[:2] for c in controls), *(c[2:] for c in controls)]
    fragments += [
        "&",
        "amp;",
        "&#60;",
        "#91;",
        "/s>",
        "\n",
        "\U0001f600",
        "\\",
        "$1",
        "x",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    kinds = rng.choices(chat.EVENT_KINDS, [3, 1, 1, 6, 1], k=3000)
    roles = ["user", "assistant", template.end]
    events = [
        (
            max(0, rng.randint(-30, 60)),
            rng.randint(0, 5),
            seq,
            kind,
            rng.choice(roles),
            make_text(),
        )
        for seq, kind in enumerate(kinds)
    ]
    events += [event for event in events[::5] if event[3] == "delta"]
    rng.shuffle(events)

    chats_df = chat.format_chats(table(spark, events, EVENT_SCHEMA), template, part)
    parsed = chat.parse_rendered_chats(chats_df, template).collect()
    assert {row.conv_id: [*map(tuple, row.turns)] for row in parsed} == replay_events(
        events
    )
    for row in parsed:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert [row.formatted.count(c) for c in controls] == [1, *[len(row.turns)] * 3]


def test_turns_to_events_emits_one_message_per_row(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "again"),
        (1, 1, "assistant", "again"),
        (1, 2, None, None),
        (None, 0, "user", "x" * 1_000_000),
    ]
    events_df = chat.turns_to_events(
        with_extra_columns(table(spark, turns, TURN_SCHEMA))
    )
    parsed = {
        row.conv_id: row
        for row in chat.parse_rendered_chats(chat.format_chats(events_df)).collect()
    }
    assert [turn.text for turn in parsed[1].turns] == [
        "a",
        "b",
        "again",
        "again",
        "",
        "last",
    ]
    assert parsed[1].turns[4].role == "" and parsed[1].loss_text == "againagainlast"
    assert (
        parsed[None].turns == [("user", "x" * 1_000_000)]
        and parsed[None].loss_text == ""
    )


def test_long_conversation_is_rendered_in_parts_with_one_shuffle(spark):
    turns_df = table(
        spark, [(1, turn, "user", str(turn)) for turn in range(2500)], TURN_SCHEMA
    )
    parts_df = chat.format_parts(chat.turns_to_events(turns_df), turns_per_part=1000)
    plan = parts_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") - plan.count("Exchange RoundRobinPartitioning") == 1
    parsed = chat.parse_rendered_chats(parts_df).collect()
    turn_numbers = sorted([int(turn.text) for turn in row.turns] for row in parsed)
    assert turn_numbers == [[*range(1000)], [*range(1000, 2000)], [*range(2000, 2500)]]


@pytest.mark.parametrize("end", ["", "END", "<s>", "<a<b>", "[a&b]"])
def test_rejects_template_vulnerable_to_injection(end):
    with pytest.raises(ValueError, match="Control strings"):
        chat.Template(end=end)


def test_handles_empty_input(spark):
    assert chat.parse_rendered_chats(
        chat.format_chats(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()
