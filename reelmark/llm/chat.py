"""Merge chat transcripts into token prefix trees so that shared prefixes are computed once.

Sorting conversations by their turn hashes gives the depth-first order of a global prefix tree.
Range partitioning on that order avoids skew by spreading very common prefixes evenly across tasks.
Each task then only needs to compare a conversation with the previous one.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmark.llm import byte_bpe
from reelmark.llm.arrays import Ragged
from reelmark.llm.documents import sanitize_text
from reelmark.llm.vocabulary import parse_ranks
from reelmark.llm.workers import ship_library

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TREE_SCHEMA = """
    tree_id long, input_ids array<int>, position_ids array<int>, loss_weights array<int>,
    turns array<struct<start: int, stop: int, ancestors: array<struct<start: int, stop: int>>>>,
    conversations array<struct<conv_id: long, last_turn: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long, tree_id long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""
_ROWS_PER_BATCH = 512

_TEXT_CONTROLS = re.compile(r"\\|\|(?<=<\|)")
_ROLE_CONTROLS = re.compile(rf"\n|{_TEXT_CONTROLS.pattern}")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(rf"{re.escape(TURN_START)}((?:[^\\\n]|\\.)*+)\n(.*)", re.DOTALL)


class ChatTemplate:
    r"""Formats turns as ``<|im_start|>role\ntext<|im_end|>`` and tokenizes them with a rank file.

    The two special tokens get the first ids after the vocabulary. To prevent turn injection,
    backslashes and the pipe in ``<|`` are backslash-escaped in roles and text, as are newlines in
    roles.
    """

    def __init__(self, ranks_path: str, learned_role: str = "assistant") -> None:
        self.learned_role = learned_role
        self._ranks = Path(ranks_path).read_bytes()
        bytes_by_id = {
            token_id: token for token, token_id in parse_ranks(self._ranks).items()
        }
        vocab = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.markers = {TURN_START: len(vocab), TURN_END: len(vocab) + 1}
        self._spellings = Ragged.of_bytes(
            pa.array([*vocab, *self.markers], pa.binary())
        )

    def encode(
        self, turns: list[tuple[str, str]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and loss mask for each ``(role, text)`` turn."""
        escaped = []
        for role, text in turns:
            escaped.append(_ROLE_CONTROLS.sub(r"\\\g<0>", role) + "\n")
            escaped.append(_TEXT_CONTROLS.sub(r"\\\g<0>", text))
        encoded = Ragged.of_lists(
            byte_bpe.shared_codec(self._ranks).encode(pa.array(escaped))
        )
        for turn_idx, (role, _) in enumerate(turns):
            role_ids = encoded.row(2 * turn_idx)
            text_ids = encoded.row(2 * turn_idx + 1)
            ids = np.concatenate(
                [
                    [self.markers[TURN_START]],
                    role_ids,
                    text_ids,
                    [self.markers[TURN_END]],
                ]
            )
            mask = np.zeros(len(ids), np.int32)
            mask[1 + len(role_ids) : -1] = role == self.learned_role
            yield ids.astype(np.int32), mask

    def spell(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text."""
        return self._spellings.take(ids).values.tobytes().decode()

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the escaping added to a role or text during formatting."""
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, ...]]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        matches = map(_TURN.fullmatch, formatted.split(TURN_END)[:-1])
        return [tuple(map(self.unescape, match.groups())) for match in matches]


def merge_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    max_chars: int = 32_768,
    max_conversations: int = 1024,
) -> DataFrame:
    """Merge ``(conv_id, turn, role, text)`` rows into one ``TREE_SCHEMA`` row per prefix tree.

    A tree contains conversations with the same first turn and stores each distinct prefix once, in
    depth-first order. ``position_ids`` are token positions within a conversation. A token attends
    to its turn's ``ancestors`` intervals and causally within its own turn. ``loss_weights`` is the
    number of conversations that train on each token, and is nonzero only for the text of
    ``template.learned_role`` turns. A new tree starts when ``max_conversations`` or ``max_chars``
    would be exceeded. The prefix shared by all of a tree's conversations does not count towards
    ``max_chars`` and can be any length. Conversations are never truncated or split.

    Null roles and texts are treated as empty. Turns are ordered by turn number (nulls last), then
    by role and text; duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are
    dropped. Empty input produces no trees. Other columns are ignored.
    """
    ship_library()
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message.alias("said")))
    )
    conversations_df = (
        turns_df.where(F.isnotnull("conv_id"))
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns["said"].alias("turns"))
    )
    turn_hashes = F.transform("turns", lambda turn: F.xxhash64(turn)).alias("path")
    sorted_df = (
        conversations_df.select("*", turn_hashes)
        .orderBy("path", "conv_id")
        .drop("path")
    )
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in batched(
            _build_trees(batches, max_chars, max_conversations), _ROWS_PER_BATCH
        ):
            encoded_turns = template.encode(
                [turn for tree in trees for turn in tree.turns]
            )
            rows = [
                tree.flatten(islice(encoded_turns, len(tree.turns))) for tree in trees
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return sorted_df.mapInArrow(merge_partition, TREE_SCHEMA)


def read_conversations(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, ``tree_id``, the ``formatted`` text, its ``turns`` as ``(role, text)``, and
    ``loss_text``, the unescaped text of the tokens that contribute to the loss.
    """
    ship_library()
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        conversations = (
            row for tree in trees for row in _decode_conversations(tree, template)
        )
        for rows in batched(conversations, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return trees_df.drop("position_ids").mapInArrow(
        decode_partition, CONVERSATION_SCHEMA
    )


@dataclass
class _ConversationTree:
    """Prefix tree of turns in depth-first order, with parents and each conversation's last turn."""

    turns: list[tuple[str, str]] = field(default_factory=list)
    parents: list[int | None] = field(default_factory=list)
    visits: list[int] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    last_path: list[int] = field(default_factory=list)
    chars: int = 0
    opening_chars: int = 0

    def unshared(self, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
        """Return the turns after the prefix shared with the most recently added conversation."""
        for depth, turn in enumerate(turns):
            if (
                depth == len(self.last_path)
                or self.turns[self.last_path[depth]] != turn
            ):
                return turns[depth:]
        return []

    def branch_chars(
        self, turns: list[tuple[str, str]], new_turns: list[tuple[str, str]]
    ) -> int:
        """Return the tree's character count, excluding the common prefix, if ``turns`` were added.

        ``new_turns`` is the unshared suffix of ``turns``.
        """
        return (
            self.chars
            + _count_chars(new_turns)
            - min(self.opening_chars, _count_chars(turns) - _count_chars(new_turns))
        )

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        """Add a conversation to the tree. Conversations must be added in sorted order."""
        new_turns = self.unshared(turns)
        path = self.last_path
        del path[len(turns) - len(new_turns) :]
        for turn in new_turns:
            self.parents.append(path[-1] if path else None)
            path.append(len(self.turns))
            self.turns.append(turn)
            self.visits.append(0)
        for turn_idx in path:
            self.visits[turn_idx] += 1
        prefix_chars = _count_chars(turns) - _count_chars(new_turns)
        self.opening_chars = (
            min(self.opening_chars, prefix_chars)
            if self.conversations
            else _count_chars(new_turns)
        )
        self.chars += _count_chars(new_turns)
        self.conversations.append((conv_id, path[-1]))

    def flatten(self, encoded_turns: Iterable[tuple[np.ndarray, np.ndarray]]) -> dict:
        """Flatten the encoded turns into a ``TREE_SCHEMA`` row."""
        ids, masks = zip(*encoded_turns)
        spans, positions, start = [], [], 0
        for parent, turn_tokens in zip(self.parents, ids):
            ancestors = [] if parent is None else _extend_intervals(*spans[parent])
            prefix_len = sum(stop - begin for begin, stop in ancestors)
            positions.append(
                np.arange(prefix_len, prefix_len + len(turn_tokens), dtype=np.int32)
            )
            spans.append((start, start + len(turn_tokens), ancestors))
            start += len(turn_tokens)
        return {
            "tree_id": min(conv_id for conv_id, _ in self.conversations),
            "input_ids": np.concatenate(ids),
            "position_ids": np.concatenate(positions),
            "loss_weights": np.concatenate(
                [mask * n for mask, n in zip(masks, self.visits)]
            ),
            "turns": spans,
            "conversations": self.conversations,
        }


def _count_chars(turns: list[tuple[str, str]]) -> int:
    return sum(len(role) + len(text) + 1 for role, text in turns)


def _extend_intervals(start: int, stop: int, ancestors: list[tuple]) -> list[tuple]:
    """Return a turn's ancestor intervals plus its own, merged with the last one if adjacent."""
    if ancestors and ancestors[-1][1] == start:
        return [*ancestors[:-1], (ancestors[-1][0], stop)]
    return [*ancestors, (start, stop)]


def _build_trees(
    batches: Iterator[pa.RecordBatch], max_chars: int, max_conversations: int
) -> Iterator[_ConversationTree]:
    tree = _ConversationTree()
    for batch in batches:
        for conv_id, messages in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            turns = [(turn["role"], turn["text"]) for turn in messages.as_py()]
            new_turns = tree.unshared(turns)
            too_long = new_turns and tree.branch_chars(turns, new_turns) > max_chars
            is_full = too_long or len(tree.conversations) >= max_conversations
            if tree.turns and (is_full or len(new_turns) == len(turns)):
                yield tree
                tree = _ConversationTree()
            tree.add(conv_id, turns)
    if tree.turns:
        yield tree


def _decode_conversations(
    tree: pa.StructScalar, template: ChatTemplate
) -> Iterator[dict]:
    ids, weights = (
        tree[name].values.to_numpy() for name in ("input_ids", "loss_weights")
    )
    for conversation in tree["conversations"].as_py():
        last_turn = tree["turns"][conversation["last_turn"]].as_py()
        intervals = [*last_turn["ancestors"], last_turn]
        indices = np.concatenate(
            [np.arange(span["start"], span["stop"]) for span in intervals]
        )
        formatted = template.spell(ids[indices])
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": template.parse(formatted),
            "loss_text": template.unescape(
                template.spell(ids[indices[weights[indices] > 0]])
            ),
        }
