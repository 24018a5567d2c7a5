"""Test lossless round trips through the entropy coder and the token store. Corruption is simulated."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from channelmart.llm import queries, rans
from channelmart.llm.token_store import read_token_store, write_token_store
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TOKEN_IDS = np.random.default_rng(0).zipf(1.3, 200_000) % 70_000
TABLE = rans.FrequencyTable.from_counts(np.bincount(TOKEN_IDS))


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000, 65_537, 200_000])
def test_blocks_of_any_size_round_trip(size):
    assert np.array_equal(
        rans.decode(rans.encode(TOKEN_IDS[:size], TABLE, steps=32), TABLE),
        TOKEN_IDS[:size],
    )


def test_single_symbol_and_rare_symbol_round_trip():
    for counts, symbols in [([0, 5], [1] * 3000), ([10**15, 1], [0, 1, 1, 0] * 700)]:
        table = rans.FrequencyTable.from_counts(np.array(counts))
        assert (
            rans.decode(rans.encode(np.array(symbols), table), table).tolist()
            == symbols
        )


def test_encoded_size_is_close_to_entropy():
    probs = np.unique(TOKEN_IDS, return_counts=True)[1] / len(TOKEN_IDS)
    assert (
        8 * len(rans.encode(TOKEN_IDS, TABLE)) / len(TOKEN_IDS)
        < -1.03 * (probs * np.log2(probs)).sum()
    )


def test_corruption_is_detected_and_does_not_affect_other_checkpoints():
    block = bytearray(rans.encode(TOKEN_IDS, TABLE, steps=32))
    block[-5000] ^= 1
    assert np.array_equal(
        rans.decode(block, TABLE, 70_000, 110_000), TOKEN_IDS[70_000:110_000]
    )
    other_table = rans.FrequencyTable.from_counts(np.ones(5, int))
    for corrupted, table in [
        (block, TABLE),
        (block[:-4000], TABLE),
        (block[:9], TABLE),
        (block, other_table),
    ]:
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(corrupted, table)


def test_documents_round_trip_in_order_across_files_and_blocks(
    spark, tmp_path, vocabulary, ids_of
):
    rows = [
        (10 + n * 37 % 200, generate_text(n, n)) for n in range(200)
    ] + EDGE_CASE_ROWS
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        vocabulary,
        2,
        block_tokens=2000,
        shard_tokens=10_000,
    )

    ordered = sorted(
        (doc_id, [*ids_of(text), 2]) for doc_id, text in rows if doc_id is not None
    )
    offsets = accumulate((len(ids) for _, ids in ordered), initial=0)
    expected = [
        (doc_id, offset, as_bytes(ids))
        for (doc_id, ids), offset in zip(ordered, offsets, strict=False)
    ]
    assert values(read_token_store(spark, str(tmp_path))) == expected

    files = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(tmp_path.glob("blocks/*.parquet"))
    ]
    assert len(files) > 3 and max(map(len, files)) > 2
    assert [doc_id for blocks in files for block in blocks for doc_id in block] == [
        doc_id for doc_id, _ in ordered
    ]


def test_empty_input_writes_empty_store(spark, tmp_path, vocabulary):
    write_token_store(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_round_trips_and_corrupted_copy_fails_checksum(
    spark, sample_dir, tmp_path, ids_of
):
    expected, offset = [], 0
    for doc_id, text in values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = [*ids_of(text), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(as_bytes(ids))))
        offset += len(ids)
    assert (
        values(queries.stored_token_ids(spark, sample_dir, f"{tmp_path}/store"))
        == expected
    )

    spark.read.parquet(f"{tmp_path}/store/frequencies").write.parquet(
        f"{tmp_path}/copy/frequencies"
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/store/blocks")
    blocks_df.withColumn(
        "payload", F.overlay("payload", F.lit(b"junk"), 9000)
    ).write.parquet(f"{tmp_path}/copy/blocks")
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_store(spark, f"{tmp_path}/copy").collect()
