"""Format conversations as prefix trees so that shared leading turns are computed only once during training.

Each tree is one training example. Its turns are stored once each, in depth-first order, and it contains:

- ``ids``; ``positions``, each token's position within its own conversation; and ``loss_mask``;
- ``turns``: each turn's token range from ``start`` up to ``end``; ``shared_by``, the number of conversations sharing
  it, for loss weighting; ``attends``, the token intervals covering the turn and its ancestors; and ``prefix_id``, a
  digest of those tokens. A token may attend to any token in those intervals that does not come after it;
- ``conversations``: each ``conv_id`` with the index of its ``last_turn``.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm import ragged
from channelmart.llm.batches import SLICE_BYTES, Columns, map_batches, as_utf8_text
from channelmart.llm.chat_template import ChatTemplate, Turn
from channelmart.llm.tokens import Decoder, Encoder, Vocabulary
from channelmart.operators.skew import with_range_block

TREES_SCHEMA = """
    tree_id long,
    ids array<int>,
    positions array<int>,
    loss_mask array<boolean>,
    turns array<struct<
        start: int, end: int, shared_by: int, attends: array<struct<start: int, end: int>>, prefix_id: binary
    >>,
    conversations array<struct<conv_id: long, last_turn: int>>
"""
CONVERSATIONS_SCHEMA = """
    conv_id long, tree_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string
"""
_TREES_PER_BATCH = 64
# A block boundary stores up to _CUT_TURNS turn hashes. Fewer than 2 ** _CUT_BITS boundaries take under 6 MB.
_CUT_TURNS, _CUT_BITS = 16, 15


class Tree:
    """Prefix tree of conversations with the same first turn. Adding them in sorted order stores turns depth first."""

    def __init__(self):
        self.turns: list[Turn] = []
        self.parents: list[int | None] = []
        self.shared_by: list[int] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.characters = 0
        self._path: list[int] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        return sum(
            takewhile(
                bool,
                (
                    self.turns[idx] == turn
                    for idx, turn in zip(self._path, turns, strict=False)
                ),
            )
        )

    def add(self, conv_id: int | None, turns: list[Turn]) -> None:
        del self._path[self.shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            self.parents.append(self._path[-1] if self._path else None)
            self._path.append(len(self.turns))
            self.turns.append(turn)
            self.shared_by.append(0)
            self.characters += len(turn.text)
        for idx in self._path:
            self.shared_by[idx] += 1
        self.conversations.append((conv_id, self._path[-1]))


def build_chat_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate,
    trained_roles: Collection[str] = ("assistant",),
    max_characters: int = 32_000,
    max_conversations: int = 1024,
    block_conversations: int = 128,
) -> DataFrame:
    """Merge ``conv_id``, ``turn``, ``role`` and ``text`` rows into trees. Loss applies only to trained roles' text.

    Conversations are sorted by their turns so that common prefixes are adjacent. Those with the same first turn are
    split into blocks, so even a heavily skewed prefix is distributed across many tasks. A block holds about
    ``block_conversations``, or more if the boundaries would otherwise be too large to broadcast. Boundaries are
    sampled by a hash of ``conv_id``, so the trees do not depend on the input partitioning.

    A new tree starts at each block and whenever either limit would be exceeded; an oversized conversation is kept
    intact in its own tree. Each boundary duplicates at most one conversation's tokens, on average under 1% of all
    tokens with the defaults. ``token_sharing_stats`` reports the tokens duplicated across trees.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls last, then by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces no trees. Other columns are ignored.
    """
    content_cols = as_utf8_text("role").alias("role"), as_utf8_text("text").alias(
        "text"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", *content_cols))
    )
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        sorted_turns.alias("turns")
    )
    path = F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
    block_size = max(block_conversations, (2 * turns.count() >> _CUT_BITS) + 1)
    sorted_df = _partition_into_sorted_blocks(
        conversations.withColumn("path", path), block_size
    )

    def encode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(vocabulary)
        buffer = []
        buffered_chars = 0
        for tree in _merge_conversations(batches, max_characters, max_conversations):
            buffer.append(tree)
            buffered_chars += (
                tree.characters
                + len(tree.turns) * len(template.start)
                + len(tree.conversations)
            )
            if buffered_chars > SLICE_BYTES:
                yield _tokenize_trees(buffer, encoder, template, trained_roles)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _tokenize_trees(buffer, encoder, template, trained_roles)

    return map_batches(
        sorted_df.select("conv_id", "block", "turns.role", "turns.text"),
        encode_trees,
        TREES_SCHEMA,
    )


def read_chat_trees(
    trees: DataFrame, vocabulary: Vocabulary, template: ChatTemplate
) -> DataFrame:
    """Reconstruct each conversation from its last turn's context: ``formatted``, parsed ``turns`` and ``loss_text``.

    These are decoded from the token ids, attention intervals and loss mask, so the tokenizer must be lossless.
    """
    decoder = Decoder(vocabulary)

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _TREES_PER_BATCH):
                chunk = batch[start : start + _TREES_PER_BATCH].to_struct_array()
                yield list(
                    zip(
                        *(
                            row
                            for tree in chunk
                            for row in _decode_conversations(tree, decoder, template)
                        ),
                        strict=True,
                    )
                )

    projected_df = trees.select("tree_id", "ids", "loss_mask", "turns", "conversations")
    return map_batches(projected_df, decode_trees, CONVERSATIONS_SCHEMA)


def token_sharing_stats(trees: DataFrame) -> DataFrame:
    """Return one row of token counts without prefix sharing (``unshared_tokens``) and with it (``emitted_tokens``).

    ``repeated_tokens`` counts emitted tokens that unbounded trees would also deduplicate. Empty input returns zeros.
    """
    token_count = (F.col("end") - F.col("start")).cast("long")
    prefix_stats = (
        trees.select(F.inline("turns"))
        .groupBy("prefix_id")
        .agg(
            F.sum(token_count * F.col("shared_by")).alias("unshared_tokens"),
            F.sum(token_count).alias("emitted_tokens"),
            (F.sum(token_count) - F.max(token_count)).alias("repeated_tokens"),
        )
    )
    return prefix_stats.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in prefix_stats.columns[1:]]
    )


def _partition_into_sorted_blocks(
    conversations: DataFrame, block_size: int
) -> DataFrame:
    """Partition by first turn and range block, sorted by ``path``. About one row in ``block_size`` is a boundary."""
    sort_key = F.struct(F.slice("path", 1, _CUT_TURNS).alias("path"), "conv_id")
    keyed_df = conversations.withColumns(
        {"opening": F.col("path")[0], "position": sort_key}
    )
    boundaries_df = keyed_df.filter(F.xxhash64("conv_id") % block_size == 0)
    blocked_df = with_range_block(
        keyed_df, ["opening"], F.col("position"), boundaries_df, _CUT_BITS
    )
    return blocked_df.repartition("opening", "block").sortWithinPartitions(
        "opening", "block", "path", "conv_id"
    )


def _merge_conversations(
    batches: Iterable[pa.RecordBatch], max_characters: int, max_conversations: int
) -> Iterator[Tree]:
    tree, block = Tree(), None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        turns = list(map(Turn, row["role"].as_py(), row["text"].as_py()))
        prefix_length = tree.shared_turns(turns)
        char_count = tree.characters + sum(
            len(turn.text) for turn in turns[prefix_length:]
        )
        is_full = (
            char_count > max_characters or len(tree.conversations) >= max_conversations
        )
        previous_block = block
        block = row["block"].as_py()
        if tree.turns and (is_full or not prefix_length or block != previous_block):
            yield tree
            tree = Tree()
        tree.add(row["conv_id"].as_py(), turns)
    if tree.turns:
        yield tree


def _tokenize_trees(
    trees: list[Tree],
    encoder: Encoder,
    template: ChatTemplate,
    trained_roles: Collection[str],
) -> Columns:
    """Tokenize each turn's header, text and end marker separately so that no token spans a loss mask boundary."""
    parts = [
        part for tree in trees for turn in tree.turns for part in template.parts(turn)
    ]
    ids, offsets = encoder.encode(pa.array(parts, pa.large_string()))
    rows, part_index = [], 0
    for tree in trees:
        tree_offsets = offsets[part_index : part_index + 3 * len(tree.turns) + 1]
        part_index += 3 * len(tree.turns)
        part_loss_mask = [
            flag
            for turn in tree.turns
            for flag in (False, turn.role in trained_roles, False)
        ]
        token_ids = ids[tree_offsets[0] : tree_offsets[-1]].astype(np.int32)
        positions, turns = _compute_turn_positions(
            tree, token_ids, (tree_offsets[::3] - tree_offsets[0]).tolist()
        )
        token_columns = (
            token_ids,
            positions,
            np.repeat(part_loss_mask, np.diff(tree_offsets)),
        )
        rows.append(
            (tree.conversations[0][0], *token_columns, turns, tree.conversations)
        )
    return list(zip(*rows, strict=True))


def _compute_turn_positions(
    tree: Tree, ids: np.ndarray, offsets: list[int]
) -> tuple[np.ndarray, list[tuple]]:
    """Return token positions and the tree's ``turns``. Adjacent intervals are merged, so a chain needs only one."""
    attends: list[list[tuple[int, int]]] = []
    prefix_ids: list[bytes] = []
    for parent, start, end in zip(tree.parents, offsets, offsets[1:], strict=False):
        parent_spans, parent_id = (
            ([], b"") if parent is None else (attends[parent], prefix_ids[parent])
        )
        prefix_ids.append(
            hashlib.blake2b(ids[start:end], digest_size=16, salt=parent_id).digest()
        )
        is_adjacent = parent_spans and parent_spans[-1][1] == start
        attends.append(
            [*parent_spans[:-1], (parent_spans[-1][0], end)]
            if is_adjacent
            else [*parent_spans, (start, end)]
        )
    lengths = np.diff(offsets)
    context_lengths = np.array(
        [sum(end - start for start, end in intervals) for intervals in attends]
    )
    turns = list(
        zip(offsets[:-1], offsets[1:], tree.shared_by, attends, prefix_ids, strict=True)
    )
    return ragged.ranges(context_lengths - lengths, lengths).astype(np.int32), turns


def _decode_conversations(
    tree: pa.StructScalar, decoder: Decoder, template: ChatTemplate
) -> Iterator[tuple]:
    ids, loss_mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("ids", "loss_mask")
    )
    cache: dict[int, tuple] = {}
    for conv_id, last_turn in (
        conversation.values() for conversation in tree["conversations"].as_py()
    ):
        if last_turn not in cache:
            indices = np.concatenate(
                [
                    np.arange(*span.values())
                    for span in tree["turns"][last_turn]["attends"].as_py()
                ]
            )
            formatted = decoder.decode(ids[indices])
            loss_text = decoder.decode(ids[indices[loss_mask[indices]]])
            cache[last_turn] = (
                formatted,
                template.parse(formatted),
                template.unescape(loss_text),
            )
        yield conv_id, tree["tree_id"].as_py(), *cache[last_turn]
