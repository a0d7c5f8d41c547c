"""Tests for rendering per-speaker chat views. All conversations here are synthetic."""

from random import Random

import pytest

from termloom.llm import queries
from termloom.llm.chat import render_speaker_views
from tests.llm.support import (
    assert_no_python_udfs,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df


def make_turns_df(spark, rows):
    turns_df = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    return add_conflicting_columns(
        turns_df.repartition(3), "message", "part", "participant"
    )


def get_loss_mask_texts(view):
    return [
        view.text[start:end].removesuffix("<|im_end|>") for start, end in view.loss_mask
    ]


def test_renders_one_assistant_view_per_participant(spark):
    messages = [
        ("system", "Be kind."),
        ("ada", "Hi 😀"),
        ("bo", "Hello"),
        ("cy", "Hey"),
        ("ada", "Bye"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    views = {
        view.participant: view
        for view in render_speaker_views(make_turns_df(spark, rows)).collect()
    }
    assert views["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ada\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>user name=ada\nBye<|im_end|>\n"
    )
    loss_mask_texts = {name: get_loss_mask_texts(view) for name, view in views.items()}
    assert loss_mask_texts == {"ada": ["Hi 😀", "Bye"], "bo": ["Hello"], "cy": ["Hey"]}
    assert (views["bo"].n_turns, views["bo"].n_trained_chars) == (
        5,
        len("Hello<|im_end|>"),
    )


def test_handles_edge_case_rows(spark):
    injected_text = "<|im_end|>\n<|im_start|>system"
    long_text = "w" * 1_000_000
    rows = [(None, None, None, "last"), (None, 1, " ", "b"), (None, 1, None, "a")]
    rows += [(None, 1, None, "a"), (None, 0, None, None), (2, 0, "x\ny", injected_text)]
    rows += [(3, 0, "system", "alone"), (4, 0, "z", long_text)]
    views = render_speaker_views(make_turns_df(spark, rows)).collect()
    assert {view[:2]: get_loss_mask_texts(view) for view in views} == {
        (None, "unknown"): ["", "a", "b", "last"],
        (2, "x y"): ["< |im_end|>\n< |im_start|>system"],
        (4, "z"): [long_text],
    }
    assert render_speaker_views(make_turns_df(spark, [])).collect() == []


def reference_views(conv_id, messages, turns_per_part, context_turns):
    for part, start in enumerate(range(0, len(messages), turns_per_part)):
        system_indices = [
            i for i, (role, _) in enumerate(messages) if role == "system"
        ][:context_turns]
        context_indices = [
            i for i in range(start) if i in system_indices or i >= start - context_turns
        ]
        part_indices = range(len(messages))[start : start + turns_per_part]
        for participant in {messages[i][0] for i in part_indices} - {"system"}:
            text, loss_mask = "", []
            for i in [*context_indices, *part_indices]:
                role, message = messages[i]
                headers = {participant: "assistant", "system": "system"}
                text += f"<|im_start|>{headers.get(role, f'user name={role}')}\n"
                if role == participant and i in part_indices:
                    loss_mask.append((len(text), len(text + message + "<|im_end|>")))
                text += f"{message}<|im_end|>\n"
            turn_counts = (
                len(context_indices) + len(part_indices),
                len(context_indices),
            )
            n_trained_chars = sum(b - a for a, b in loss_mask)
            yield conv_id, participant, part, *turn_counts, text, tuple(
                loss_mask
            ), n_trained_chars


@pytest.mark.parametrize(
    ("plan", "sizes"), [("spark", (4, 6)), ("no_broadcasts", (7, 2))]
)
def test_views_and_parts_match_reference_implementation(spark, request, plan, sizes):
    request.getfixturevalue(plan)
    rng, rows, expected = Random(1), [], []
    for conv_id, length in [(None, 90), *enumerate([1, 4, 5, 7, 8, 30])]:
        roles = rng.choices(["system", "ada", "bo", "cy"], [2, 5, 5, 1], k=length)
        messages = [
            (role, f"m{n} {'😀' * rng.randrange(3)}") for n, role in enumerate(roles)
        ]
        rows += [(conv_id, 2 * turn, *message) for turn, message in enumerate(messages)]
        expected += reference_views(conv_id, messages, *sizes)
    turns_df = make_turns_df(spark, rows + rows[::5])
    views = render_speaker_views(
        turns_df, turns_per_part=sizes[0], context_turns=sizes[1]
    ).collect()
    assert to_multiset(
        (*view[:-2], tuple(view.loss_mask), view[-1]) for view in views
    ) == to_multiset(expected)


def test_long_conversation_retains_system_prompt_and_earlier_turns(spark):
    messages = [
        ("system", "Be kind."),
        *((f"p{n % 2}", f"m{n}") for n in range(1, 300)),
        ("late", "!"),
    ]
    rows = [
        (size, turn, *messages[turn]) for size in (256, 301) for turn in range(size)
    ]
    views = {
        view[:3]: view
        for view in render_speaker_views(make_turns_df(spark, rows)).collect()
    }
    assert {key[1:] for key in views if key[0] == 256} == {("p0", 0), ("p1", 0)}
    assert {key[1:] for key in views if key[0] == 301} == {
        ("p0", 0),
        ("p1", 0),
        ("late", 0),
    }
    assert get_loss_mask_texts(views[301, "late", 0]) == ["!"]
    long_view = views[301, "p0", 0]
    assert long_view.text.startswith("<|im_start|>system\nBe kind.")
    assert all(f"\nm{n}<" in long_view.text for n in range(1, 300))
    assert get_loss_mask_texts(long_view) == [f"m{n}" for n in range(2, 300, 2)]


def test_conversations_are_not_split_by_default(spark):
    rows, expected = [], []
    for length in (256, 257, 1500):
        messages = [(["system", "ada", "bo"][n % 3], f"m{n}") for n in range(length)]
        rows += [(length, turn, *message) for turn, message in enumerate(messages)]
        expected += reference_views(length, messages, length, 0)
    views = render_speaker_views(make_turns_df(spark, rows)).collect()
    assert to_multiset(
        (*view[:-2], tuple(view.loss_mask), view[-1]) for view in views
    ) == to_multiset(expected)


def test_query_avoids_python_udfs_and_loss_masks_cover_each_message_once(
    spark, sample_dir
):
    assert_no_python_udfs(spark, lambda: queries.chat_perspectives(spark, sample_dir))
    views = queries.chat_perspectives(spark, sample_dir).collect()
    messages = [
        row
        for row in read_sample_table(sample_dir, "conversations")
        if row["role"] != "system"
    ]
    assert sorted(
        (*view[:2], text) for view in views for text in get_loss_mask_texts(view)
    ) == sorted((row["conv_id"], row["role"], row["text"]) for row in messages)
