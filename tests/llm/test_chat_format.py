"""Tests for chat event replay and chat template round trips. All chats are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from starspan.llm.chat_format import (
    CONTROL_STRINGS,
    KINDS,
    MARKERS,
    audit_chats,
    replay_events,
    format_chats,
    parse_chats,
    partition_logs,
    render_chats,
)
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, get_final_plan

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def log(spark, events):
    shuffled = random.Random(11).sample(events, len(events))
    return with_conflicting_columns(
        create_literal_df(spark, shuffled, SCHEMA).repartition(3)
    )


def test_deltas_edits_regenerations_and_deletions_are_replayed_in_order(spark):
    histories = {
        ("user", "Hello"): [(1, "send", "user", "Hi"), (2, "edit", None, "Hello")],
        ("assistant", "No way"): [
            (1, "send", "assistant", "Y"),
            (2, "delta", None, "es"),
            (3, "regenerate", None, None),
            (4, "delta", None, "No"),
            (4, "delta", None, "No"),
            (10, "delta", None, " way"),
        ],
        None: [
            (1, "send", "user", "oops"),
            (2, "delete", None, None),
            (3, "delta", None, "!"),
        ],
        ("user", "back"): [(1, "delete", "user", None), (2, "send", None, "back")],
        ("", "zab"): [
            (1, "delta", None, "b"),
            (1, "delta", None, "a"),
            (None, "delta", None, "z"),
        ],
        ("tool", ""): [
            (1, "send", "tool", None),
            (2, "typing", "user", "x"),
            (3, None, None, "y"),
        ],
    }
    events = [
        (1, turn, None, *event)
        for turn, history in enumerate(histories.values())
        for event in history
    ]
    expected = [
        (turn, *final_state)
        for turn, final_state in enumerate(histories)
        if final_state
    ]
    assert_rows(
        replay_events(log(spark, events)).select("turn", "role", "text"), expected
    )


def test_random_logs_match_sequential_replay(spark):
    rng = random.Random(13)
    column_choices = [
        (1, 2, None),
        (0, 300, None),
        range(9),
        range(6),
        (*KINDS, "delta", "typing"),
    ]
    column_choices += [("user", "assistant", None), ("a", "b", "", None)]
    events = [tuple(map(rng.choice, column_choices)) for _ in range(600)]
    histories, expected = defaultdict(set), []
    for *message_key, seq, kind, role, text in events:
        if kind in KINDS:
            histories[*message_key].add((seq, kind, role or "", text or ""))
    for message_key, history in histories.items():
        current_role, content, is_deleted = "", "", False
        for _, kind, role, text in sorted(history):
            current_role = role or current_role
            content = content + text if kind == "delta" else text
            is_deleted = is_deleted if kind == "delta" else kind == "delete"
        if not is_deleted:
            expected.append((*message_key, current_role, content))
    assert_rows(replay_events(log(spark, events)).drop("part"), expected)


def test_template_delimits_turns_and_masks_non_assistant_text(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "[INST]\\"),
        ("assistant", "😀</s>"),
        ("tool", "4"),
    ]
    events = [(1, turn, 0, 0, "send", *message) for turn, message in enumerate(turns)]
    (chat,) = render_chats(replay_events(log(spark, events))).collect()
    assert chat.text == (
        r"[SYS]Be brief[/SYS][INST][\INST]\\[/INST]<s>😀<\/s></s>[ROLE]tool[TEXT]4[/ROLE]"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [r"😀<\/s>"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(12)
    fragments = [*CONTROL_STRINGS, *"\\[]<>/s\n$😀", "\\\\", "INST", "$1"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    def generate_turns(count):
        return [
            (rng.choice([*MARKERS, generate_text()]), generate_text())
            for _ in range(count)
        ]

    chats = {
        conv_id: generate_turns(rng.randint(1, 9)) for conv_id in [None, *range(60)]
    }
    chats[60] = [*generate_turns(500), ("assistant", "long \\ " * 50_000)]
    events = [
        (conv_id, turn if turn < len(messages) - 1 else None, 0, 0, "send", role, text)
        for conv_id, messages in chats.items()
        for turn, (role, text) in enumerate(messages)
    ]
    rendered = render_chats(replay_events(log(spark, events), turns_per_part=4))
    parts = parse_chats(rendered).orderBy("part").collect()
    assert max(len(part.turns) for part in parts) == 4

    expected = []
    for conv_id, messages in chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == messages
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        rendered_length = sum(len(part.text) for part in conv_parts)
        expected.append(
            (
                conv_id,
                len(messages),
                digests[0],
                len(loss_text),
                digests[1],
                rendered_length,
            )
        )
    assert_rows(audit_chats(rendered), expected)


def test_unskewed_conversations_use_single_shuffle(spark):
    events = [(turn % 9, turn, 0, 0, "send", "user", "Hi") for turn in range(27)]
    (unskewed_df,) = partition_logs(create_literal_df(spark, events, SCHEMA))
    assert (
        get_final_plan(audit_chats(render_chats(replay_events(unskewed_df)))).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_conversation_is_split_across_tasks_with_same_result(
    spark, eager_splitting
):
    turn_counts = {7: 400, None: 2, 8: 3, 9: 1}
    events = [
        (conv_id, turn, 0, 0, "send", "assistant", f"turn {turn}")
        for conv_id, turn_count in turn_counts.items()
        for turn in range(turn_count)
    ]
    events = log(spark, events)
    _, skewed_df = partition_logs(events, turns_per_part=4)
    assert skewed_df.count() == turn_counts[7]
    chats = format_chats(events, turns_per_part=4)
    shuffles = [
        line for line in get_final_plan(chats).splitlines() if "Exchange" in line
    ]
    assert ["turn" in shuffle for shuffle in shuffles] == [False, True]
    baseline_df = render_chats(replay_events(events, turns_per_part=4))
    assert_rows(audit_chats(chats), audit_chats(baseline_df))


def test_empty_log_returns_no_rows(spark):
    assert_rows(audit_chats(render_chats(replay_events(log(spark, [])))), [])
    assert_rows(format_chats(log(spark, [])), [])
