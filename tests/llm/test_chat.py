"""Tests for perspective rotation against hand-written and reference results. All conversations are synthetic."""

from itertools import groupby
from random import Random
from tabscore.llm.chat import ChatTemplate, rotate_perspectives
from tabscore.operators.reshaping import create_small_table
from tests.llm.samples import with_conflicting_columns

BRACKET_TEMPLATE = ChatTemplate("[", "]")


def make_turns(spark, rows):
    return with_conflicting_columns(
        create_small_table(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def get_trainable_spans(example):
    return [
        example.text[entry.start : entry.end] for entry in example.mask if entry.train
    ]


def test_each_participant_is_the_assistant_once(spark):
    rows = [
        (1, 3, "cy", "\U0001f600]"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hi"),
        (1, 4, "ann", "Bye"),
    ]
    ann, cy = (
        rotate_perspectives(make_turns(spark, rows), template=BRACKET_TEMPLATE)
        .orderBy("perspective")
        .collect()
    )
    assert (
        ann.text
        == "[system\nBe kind]\n[assistant\nHi]\n[user name=cy\n\U0001f600]]\n[assistant\nBye]\n"
    )
    assert (
        cy.text
        == "[system\nBe kind]\n[user name=ann\nHi]\n[assistant\n\U0001f600]]\n[user name=ann\nBye]\n"
    )
    assert (get_trainable_spans(ann), get_trainable_spans(cy), ann.trained_chars) == (
        ["Hi]", "Bye]"],
        ["\U0001f600]]"],
        7,
    )
    assert [entry.role for entry in cy.mask] == ["system", "user", "assistant", "user"]


def test_long_multi_speaker_conversations_match_reference_renderer(spark):
    rng, dialogues = Random(0), {}
    for num_speakers, num_turns in (3, 9), (4, 16), (5, 33), (6, 6_000):
        messages = [
            (rng.choice("abcdef"[:num_speakers]), rng.choice(["ok", "", "é]\n["]))
            for _ in range(num_turns)
        ]
        dialogues[num_speakers] = [("system", "Be kind"), *messages]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in dialogues.items()
        for i, turn in enumerate(turns)
    ]
    examples = rotate_perspectives(
        make_turns(spark, rows), template=BRACKET_TEMPLATE
    ).collect()
    assert sorted(row[:2] for row in examples) == sorted(
        {row[::2] for row in rows if row[2] != "system"}
    )
    for example in examples:
        text, mask = "", []
        for i, (speaker, content) in enumerate(dialogues[example.conv_id]):
            role = {example.perspective: "assistant", "system": "system"}.get(
                speaker, "user"
            )
            text += f"[user name={speaker}\n" if role == "user" else f"[{role}\n"
            mask.append(
                (
                    i,
                    speaker,
                    role,
                    len(text),
                    len(text) + len(content) + 1,
                    role == "assistant",
                )
            )
            text += f"{content}]\n"
        assert (example.text, example.mask) == (text, mask)
    parts = rotate_perspectives(
        make_turns(spark, rows[:27]), template=BRACKET_TEMPLATE, part_characters=60
    ).collect()
    assert max(part.part for part in parts) > 2 and all(
        part.text.count("[system\nBe kind]") == 1 for part in parts
    )


def test_concatenated_parts_match_unsplit_conversation(
    spark, without_broadcasts, spread_out
):
    rows = [(None, i // 4, "abc"[i % 3], f"line {i % 7}") for i in range(300)]
    turns_df = make_turns(
        spark,
        [
            *rows,
            *[(None, None, "a", "again")] * 100,
            (None, 0, "once", "x"),
            (2, 0, "a", "y"),
        ],
    )
    unsplit = rotate_perspectives(turns_df).orderBy("conv_id", "perspective").collect()
    parts = (
        rotate_perspectives(turns_df, part_characters=1_000)
        .orderBy("conv_id", "perspective", "part")
        .collect()
    )
    assert max(len(part.mask) for part in parts) <= 25
    for example, (_, example_parts) in zip(
        unsplit, groupby(parts, lambda part: part[:2]), strict=True
    ):
        texts, spans = zip(
            *((part.text, get_trainable_spans(part)) for part in example_parts),
            strict=True,
        )
        assert "".join(texts) == example.text and sum(spans, []) == get_trainable_spans(
            example
        )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "a", None),
        (1, 0, None, "?"),
        (1, 1, "b\nc", ""),
        (1, 1, "b\nc", ""),
        (2, 0, "system", "s"),
    ]
    turns_df = make_turns(spark, [*rows, (3, 0, "a", "x" * 2_000_000)])
    examples = {
        row[:2]: row
        for row in rotate_perspectives(turns_df, template=BRACKET_TEMPLATE).collect()
    }
    assert set(examples) == {(1, "a"), (1, "b\nc"), (2, None), (3, "a")}
    assert (
        examples[1, "a"].text
        == "[user name=unknown\n?]\n" + "[user name=b c\n]\n" * 2 + "[assistant\n]\n"
    )
    assert (examples[2, None].trained_chars, examples[3, "a"].trained_chars) == (
        0,
        2_000_001,
    )
    assert rotate_perspectives(make_turns(spark, [])).collect() == []
