"""Test sum-of-squares bin packing against its definition, and packed sequences against the documents' token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from channelmart.llm import packing, queries
from channelmart.llm.packing import (
    OpenWindows,
    Piece,
    pack,
    pack_documents,
    explode_pieces,
)
from tests.builders import values
from tests.comparison import physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def pieces(lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def test_placement_minimizes_sum_of_squares():
    rng, windows, level_counts = random.Random(0), OpenWindows(20), Counter()

    def simulate_placement(level, length):
        updated_counts = level_counts - Counter([level]) + Counter([level + length])
        return updated_counts - Counter({20: updated_counts[20]})

    for piece in pieces(rng.randint(1, 20) for _ in range(2000)):
        feasible_levels = [
            level for level in (0, *level_counts) if level + len(piece.ids) <= 20
        ]
        best_level = min(
            feasible_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, len(piece.ids)).values()),
                -level,
            ),
        )
        assert windows.best_level(len(piece.ids)) == best_level
        windows.place(piece)
        level_counts = simulate_placement(best_level, len(piece.ids))


@pytest.mark.parametrize("top_up", [False, True])
def test_windows_are_nearly_full_and_few_documents_are_split(top_up):
    rng = random.Random(1)
    lengths = [rng.randint(1, 70) for _ in range(5000)]
    windows = list(pack(pieces(lengths), 100, top_up))
    fill_levels = [sum(len(piece.ids) for piece in window) for window in windows]
    assert sum(fill_levels) == sum(lengths) and max(fill_levels) == 100
    assert len(windows) <= (
        -(-sum(lengths) // 100) if top_up else 1.01 * sum(lengths) / 100
    )
    assert sum(map(len, windows)) - len(lengths) <= (30 if top_up else 0)


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, vocabulary, ids_of):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n)) for n in range(10, 60)]
    sequences_df = pack_documents(documents(spark, rows), vocabulary, size=128)
    assert "Exchange" not in physical_plan(sequences_df)

    packed_tokens = Counter()
    fill_levels = defaultdict(int)
    for piece in sorted(
        explode_pieces(sequences_df).collect(), key=lambda piece: piece.offset
    ):
        assert (
            piece.offset == fill_levels[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length
        )
        fill_levels[piece.sequence_id] += piece.length
        ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        packed_tokens.update((piece.doc_id, piece.doc_tokens, *token) for token in ids)
    tokenized = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )
    assert (
        max(fill_levels.values()) == 128
        and sum(level < 128 for level in fill_levels.values()) <= 2
    )
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()


def test_sequences_ignore_row_order_and_are_padded_unless_length_is_power_of_two(
    spark, vocabulary
):
    rows = [(1, "a a a a a a a"), (2, "a a a a a a a a a"), (3, "a a a a a a a a a a")]
    forward_result, reversed_result = (
        values(
            pack_documents(
                documents(spark, ordered_rows, 1),
                vocabulary,
                size=16,
                pad_id=7,
                top_up=False,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    padding = {
        num_tokens: np.frombuffer(ids, "<u4")[num_tokens:].tolist()
        for _, num_tokens, ids, _ in forward_result
    }
    assert padding == {8: [], 10: [7] * 6, 11: [7] * 5}


def test_sharded_packing_is_independent_of_partition_count(
    spark, vocabulary, monkeypatch
):
    rows = [(n if n % 9 else None, generate_text(n, n)) for n in range(90)]
    results = []
    for num_partitions in (2, 8):
        monkeypatch.setattr(
            packing,
            "shuffle_partitions",
            lambda _, num_partitions=num_partitions: num_partitions,
        )
        results.append(
            values(
                pack_documents(
                    documents(spark, rows).repartition(num_partitions),
                    vocabulary,
                    128,
                    shards=5,
                )
            )
        )
    assert results[0] == results[1] and {row[0] >> 32 for row in results[0]} == set(
        range(5)
    )


def test_sample_corpus_is_packed_losslessly_with_little_padding(
    spark, sample_dir, ids_of
):
    texts = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    token_ids = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    packed = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in packed
    )
    num_tokens = sum(piece.length for piece in packed)
    assert (
        num_tokens
        == sum(map(len, token_ids.values()))
        > 0.98 * 1024 * len({piece.sequence_id for piece in packed})
    )
