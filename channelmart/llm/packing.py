"""Packing of documents into training sequences using online sum-of-squares bin packing (Csirik et al., 2006).

The algorithm counts the partially filled windows at each fill level and places each item to minimize the sum of the
squared counts. This keeps windows available at many fill levels, so most items find an exact fit.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import Columns, map_batches, slice_batches, as_utf8_text
from channelmart.llm.tokens import Encoder, Vocabulary
from channelmart.session import shuffle_partitions

DOCUMENTS_PER_SHARD = 8192

SEQUENCES = """
    sequence_id long,
    n_tokens long,
    ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, beginning at offset ``start`` in the document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindows:
    """Partially filled windows. ``counts[level]`` is the number of windows holding ``level`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level (0 for a new window) at which placing an item minimizes the sum of squared counts.

        Ties go to the fullest level. Incrementing a count of n adds 2n + 1 to the sum, and decrementing it adds 1 - 2n.
        Empty and full windows are not counted.
        """
        source_counts = self.counts[: self.size - length + 1]
        cost_delta = 2 * (self.counts[length:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.size:
            return window
        self._at_level[level].append(window)
        self.counts[level] += 1
        return None

    def fullest_first(self) -> list[list[Piece]]:
        return [
            window
            for level in sorted(self._at_level, reverse=True)
            for window in self._at_level[level]
        ]


def pack(
    documents: Iterable[Piece], size: int, top_up: bool = True
) -> Iterator[list[Piece]]:
    """Pack documents into windows in input order. Long documents are split into full windows and a remainder to pack."""
    windows = OpenWindows(size)
    for remainder in documents:
        while len(remainder.ids) > size:
            head, remainder = remainder.cut(size)
            yield [head]
        # Copy the slice so a buffered piece does not keep its whole batch's token ids in memory.
        if full_window := windows.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_window
    yield from (
        _top_up_windows(windows.fullest_first(), size)
        if top_up
        else windows.fullest_first()
    )


def _top_up_windows(
    sorted_windows: list[list[Piece]], size: int
) -> Iterator[list[Piece]]:
    """Fill windows, sorted fullest first, with pieces from the emptiest ones, making at most one split per window."""
    pending = deque(sorted_windows)
    while pending:
        window = pending.popleft()
        free_space = size - sum(len(piece.ids) for piece in window)
        while free_space and pending:
            head, remainder = pending[-1].pop().cut(free_space)
            window.append(head)
            free_space -= len(head.ids)
            if len(remainder.ids):
                pending[-1].append(remainder)
            elif not pending[-1]:
                pending.pop()
        yield window


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    size: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    top_up: bool = True,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document, and return one row per sequence of at most ``size`` tokens.

    ``ids`` holds little-endian 32-bit integers. It is padded to ``size`` unless ``n_tokens`` is a power of two, in which
    case the sequence can be batched with others of that length. ``pieces`` records the source of each span of ids.

    If ``shards`` is set, documents are hash-partitioned into that many shards, each packed independently. This mixes
    the corpus and produces the same sequences on any cluster; see ``shard_count``. Otherwise each input partition is a
    shard, which avoids a shuffle. Documents are sorted by hash within a shard, so task retries are deterministic.
    With ``top_up``, windows still open at the end are merged by splitting pieces, and only a shard's last sequence is
    padded. Without it, only documents longer than ``size`` are split.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are packed like
    any other. Empty input produces no sequences. Other columns are ignored.
    """
    if size < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "there must be at least one shard, and one token in a sequence"
        )
    vocabulary.check_id(end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            ((shard << 32) + window_idx, *_build_sequence(window, size, pad_id))
            for shard, shard_docs in groupby(
                _tokenize_batches(batches, Encoder(vocabulary), end_id), itemgetter(0)
            )
            for window_idx, window in enumerate(
                pack(map(itemgetter(1), shard_docs), size, top_up)
            )
        )
        return (
            list(zip(*row_batch, strict=True))
            for row_batch in batched(rows, max(_TOKENS_PER_BATCH // size, 1))
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), as_utf8_text("text").alias("text")
    )
    if shards:
        num_partitions = min(
            shards,
            max(texts.rdd.getNumPartitions(), shuffle_partitions(texts.sparkSession)),
        )
        sharded_df = texts.withColumn(
            "shard", F.pmod(F.hash("doc_id", "text"), F.lit(shards))
        )
        sharded_df = sharded_df.repartitionById(num_partitions, "shard")
    else:
        sharded_df = texts.withColumn("shard", F.spark_partition_id())
    sorted_df = sharded_df.sortWithinPartitions(
        "shard", F.xxhash64("doc_id"), "doc_id", "text"
    )
    return map_batches(sorted_df, pack_partition, SEQUENCES)


def shard_count(
    documents: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return a shard count based only on the number of rows."""
    return documents.count() // documents_per_shard + 1


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids", F.col("ids").substr(4 * piece.offset + 1, 4 * piece.length)
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, Piece]]:
    for batch in slice_batches(batches, "text"):
        ids, bounds = encoder.encode(batch["text"], end_id)
        shards = batch["shard"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for shard, doc_id, (start, end) in zip(
            shards, doc_ids, pairwise(bounds.tolist()), strict=True
        ):
            yield shard, Piece(doc_id, 0, end - start, ids[start:end])


def _build_sequence(
    window: list[Piece], size: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in window), initial=0)
    ids = np.full(n_tokens if n_tokens.bit_count() == 1 else size, pad_id, "<u4")
    ids[:n_tokens] = np.concatenate([piece.ids for piece in window])
    pieces = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets, strict=True)
    ]
    return n_tokens, ids.tobytes(), pieces
