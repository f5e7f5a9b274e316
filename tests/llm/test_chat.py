"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adtally.llm.chat import rotate_perspectives
from tests.llm.corpus import generate_text, table

TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 2, "bob", "Hi 😀"),
    (1, 1, "ann lee", "Hello"),
    (1, 3, "cy", "Bye<|im_end|>"),
    *[(2, 0, "user", "twice")] * 2,
    (2, 0, "assistant", "a tie"),
    (2, None, None, None),
    (2, -5, "user", ""),
    (3, 0, "system", "nobody came"),
    (None, 0, "user", generate_text(1, 40_000)),
    (None, None, None, None),
    *(
        (4, 1000 * turn, ["ann", "bob"][turn % 2], generate_text(turn, 5))
        for turn in range(30)
    ),
    (4, 7, "guest", "once"),
]


def brute_force_conversations() -> dict[tuple, tuple[str, list[str]]]:
    """Return the rendered text and training targets for each conversation and perspective."""
    conversations, views = defaultdict(set), {}
    for conv_id, turn, speaker, text in TURNS:
        conversations[conv_id].add(
            (turn is None, turn or 0, speaker or "unknown", text or "")
        )
    for conv_id, messages in conversations.items():
        for perspective in {message[2] for message in messages} - {"system"} or {None}:
            rendered, targets = "", []
            for *_, speaker, text in sorted(messages):
                name = speaker.replace(" ", "_")
                default_header = (
                    "system" if speaker == "system" else f"user name={name}"
                )
                body = text.replace("<|im_end|>", "< |im_end|>") + "<|im_end|>"
                rendered += f"<|im_start|>{'assistant' if speaker == perspective else default_header}\n{body}\n"
                targets += [body] * (speaker == perspective)
            views[conv_id, perspective] = (rendered, targets)
    return views


def test_renders_perspective_as_chatml_with_loss_spans(spark):
    views_df = rotate_perspectives(table(spark, "conversations", TURNS[:4]))
    (view,) = views_df.where("perspective = 'bob'").collect()
    assert view.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann_lee\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nBye< |im_end|><|im_end|>\n"
    )
    assert view.loss_spans == [(107, 121)]
    assert view.messages[1:3] == [
        (1, "user", "ann lee", "Hello", False),
        (2, "assistant", None, "Hi 😀", True),
    ]


@pytest.mark.parametrize("part_messages", [512, 4])
def test_parts_reconstruct_full_conversation_for_each_perspective(spark, part_messages):
    turns_df = table(spark, "conversations", TURNS)
    views = defaultdict(lambda: ("", []))
    for row in (
        rotate_perspectives(turns_df, part_messages=part_messages)
        .orderBy("part")
        .collect()
    ):
        assert len(row.messages) < 2 * part_messages
        text, targets = views[row.conv_id, row.perspective]
        part_targets = [row.text[start:end] for start, end in row.loss_spans]
        views[row.conv_id, row.perspective] = (text + row.text, targets + part_targets)
    assert views == brute_force_conversations()


def test_splits_oversized_turn_without_dropping_messages(spark):
    rows = [(1, None, "user", str(i)) for i in range(600)]
    parts = rotate_perspectives(
        table(spark, "conversations", rows), part_messages=50
    ).collect()
    assert max(len(part.messages) for part in parts) < 100
    assert sorted(
        int(message.content) for part in parts for message in part.messages
    ) == [*range(600)]
