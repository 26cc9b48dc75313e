"""Tests for chat prefix trees: prefix sharing, position IDs, attention and round trips."""

import random

import pytest

from reelmark.llm.chat import ChatTemplate, merge_conversations, read_conversations
from reelmark.llm.queries import BYTE_RANKS_FILE
from reelmark.llm.vocabulary import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, many_partitions, generate_text
from tests.support import rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(get_tokenizer_path(BYTE_RANKS_FILE))


def chats_to_rows(chats: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]


def round_trip_chats(trees_df, template) -> dict[int, tuple[list[tuple], str]]:
    rows = read_conversations(trees_df, template).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: (list(map(tuple, row.turns)), row.loss_text) for row in rows}


def expected_round_trip(
    chats: dict[int, list[tuple]],
) -> dict[int, tuple[list[tuple], str]]:
    return {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    }


def generate_branching_chats(num_chats: int) -> dict[int, list[tuple]]:
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    return {
        conv_id: [("system", "Be brief.")]
        + [
            (role, generate_text(rng.randrange(3), 4))
            for role in roles[: rng.randint(0, 6)]
        ]
        for conv_id in range(num_chats)
    }


def test_prefixes_are_deduplicated_and_match_unmerged_conversations(frame, template):
    chats = generate_branching_chats(120)
    turns_df = frame(chats_to_rows(chats), TURNS_SCHEMA)
    (tree,) = merge_conversations(turns_df, template).collect()
    prefixes = {
        tuple(chat[: i + 1]) for chat in chats.values() for i in range(len(chat))
    }
    assert len(tree.turns) == len(prefixes)

    unmerged = merge_conversations(turns_df, template, max_conversations=1).collect()
    unmerged_by_id = {row.tree_id: row for row in unmerged}
    expected_weights = [0] * len(tree.input_ids)
    for conv_id, last_turn in tree.conversations:
        last = tree.turns[last_turn]
        attended = [
            i for span in [*last.ancestors, last] for i in range(span.start, span.stop)
        ]
        assert [tree.input_ids[i] for i in attended] == unmerged_by_id[
            conv_id
        ].input_ids
        assert [tree.position_ids[i] for i in attended] == list(range(len(attended)))
        for i, weight in zip(attended, unmerged_by_id[conv_id].loss_weights):
            expected_weights[i] += weight
    assert tree.loss_weights == expected_weights


def test_special_token_strings_cannot_inject_turns(frame, template):
    rng = random.Random(2)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "$1",
        " ",
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", generate_payload()]), generate_payload())
            for _ in range(4)
        ]
        for conv_id in range(200)
    }
    trees_df = merge_conversations(frame(chats_to_rows(chats), TURNS_SCHEMA), template)
    assert round_trip_chats(trees_df, template) == expected_round_trip(chats)
    for (formatted,) in rows_of(
        read_conversations(trees_df, template).select("formatted")
    ):
        assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 4


def test_shared_prefix_is_split_across_tasks_and_bounded_trees(spark, frame, template):
    chats = generate_branching_chats(900) | dict.fromkeys(
        range(900, 1500), [("user", "Hello")]
    )
    with many_partitions(spark, 6):
        trees_df = merge_conversations(
            frame(chats_to_rows(chats), TURNS_SCHEMA), template, max_chars=500
        )
        assert round_trip_chats(trees_df, template) == expected_round_trip(chats)
        sizes = rows_of(trees_df.selectExpr("size(conversations)", "size(input_ids)"))
    assert max(num_conversations for num_conversations, _ in sizes) < 400
    assert max(num_tokens for _, num_tokens in sizes) < 500


def test_tree_size_limit_excludes_shared_prefix(frame, template):
    # Synthetic turns. Each assistant turn counts as 100 characters.
    prefix = [("system", "Be brief."), ("user", generate_text(1, 8000))]
    assert len(prefix[1][1]) > 32_768
    chats = {
        conv_id: [*prefix, ("assistant", f"{conv_id:090}")] for conv_id in range(12)
    }
    turns_df = frame(chats_to_rows(chats), TURNS_SCHEMA)
    unsplit_df = merge_conversations(turns_df, template)
    bounded_df = merge_conversations(turns_df, template, max_chars=400)
    assert rows_of(unsplit_df.selectExpr("size(conversations)", "size(turns)")) == [
        (12, 14)
    ]
    assert (
        rows_of(bounded_df.selectExpr("size(conversations)", "size(turns)"))
        == [(4, 6)] * 3
    )
    assert (
        round_trip_chats(unsplit_df, template)
        == round_trip_chats(bounded_df, template)
        == expected_round_trip(chats)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(
    frame, template
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (2, None, "user", "z"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, None, "c"),
    ]
    rows += [(3, 0, "assistant", "twice")] * 2 + [(None, 0, "user", "nobody's")]
    turns_df = frame(
        [(*row, 1, "x") for row in rows], f"{TURNS_SCHEMA}, turns long, path string"
    )
    assert round_trip_chats(
        merge_conversations(turns_df, template), template
    ) == expected_round_trip(
        {
            1: [("assistant", text or "") for text in texts],
            2: [("", "c"), ("user", "a"), ("user", "b"), ("user", "z")],
            3: [("assistant", "twice")] * 2,
        }
    )


def test_empty_input_returns_no_rows(frame, template):
    assert (
        round_trip_chats(
            merge_conversations(frame([], TURNS_SCHEMA), template), template
        )
        == {}
    )
