"""A compressed store of token ids, with documents sorted by ascending ``doc_id``.

A store is a directory of two Parquet tables, so Spark handles file commits and input splits:

- ``frequencies``: the frequency table shared by all blocks, computed over every token in the corpus;
- ``blocks``: one row per independent block of whole documents, with ``start`` (the block's global token offset),
  ``doc_ids``, their ``lengths``, the ``payload`` (see ``rans``) and its ``checksum``. File names and the rows
  within a file are both in document order.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import ragged, rans
from channelmart.llm.batches import Columns, map_batches, slice_batches, as_utf8_text
from channelmart.llm.tokens import Encoder, Vocabulary
from channelmart.session import run_concurrently
from channelmart.sources.datasets import read_parquet
from channelmart.sources.scratch import temporary_table

BLOCKS_SCHEMA = "start long, doc_ids array<long>, lengths array<long>, checksum long, payload binary"
FREQUENCIES_SCHEMA = "token_id long, frequency long"
MAX_SHARDS = 1 << 17
_SAMPLES_PER_SHARD = 32


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int = 1 << 20,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize ``text``, append ``end_id`` to each document, and write a store. ``path`` must not already hold one.

    Texts are tokenized once. The token ids are shuffled once, into ``doc_id`` ranges of about ``shard_tokens``
    tokens, with one file per range; beyond ``MAX_SHARDS`` the files grow instead. A block ends with the document that
    brings it to ``block_tokens``.

    A null or empty text is stored as just ``end_id``, and a long text is never split across blocks. Rows with a
    duplicate ``doc_id`` are all stored, ordered by the bytes of their token ids. Rows with a null ``doc_id`` cannot be
    ordered and are dropped. Empty input produces an empty store. Other columns are ignored.
    """
    vocabulary.check_id(end_id)
    spark = documents.sparkSession
    with temporary_table(_tokenize(documents, vocabulary, end_id)) as tokenized:
        tokens = tokenized.dropna(subset="doc_id")
        counts = _sum_by_index(
            tokenized.dropna(subset="token_id").select("token_id", "count"),
            vocabulary.size,
        )
        freq_table = rans.FrequencyTable.from_counts(counts)
        boundaries = _shard_boundaries(
            tokens, max(shard_tokens, int(counts.sum()) // MAX_SHARDS)
        )
        shard_starts = _shard_starts(tokens, boundaries)

        def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tokens_written = 0
            for block in _rebatch_into_blocks(
                batches, block_tokens * vocabulary.dtype.itemsize
            ):
                ids, offsets = ragged.from_arrow(block["ids"], vocabulary.dtype)
                doc_ids = block["doc_id"].to_numpy()
                start = (
                    shard_starts[np.searchsorted(boundaries, doc_ids[0])]
                    + tokens_written
                )
                yield [start], [doc_ids], [np.diff(offsets)], [None], [
                    rans.encode(ids, freq_table)
                ]
                tokens_written += len(ids)

        ordered = (
            _with_shard(tokens.select("doc_id", "ids"), boundaries)
            .repartitionById(len(shard_starts), "shard")
            .sortWithinPartitions("doc_id", "ids")
        )
        blocks = map_batches(ordered, encode_blocks, BLOCKS_SCHEMA).withColumn(
            "checksum", F.crc32("payload")
        )
        frequencies = pa.table(
            {
                "token_id": np.arange(len(counts)),
                "frequency": freq_table.frequencies.astype(np.int64),
            }
        )
        run_concurrently(
            spark,
            lambda: spark.createDataFrame(frequencies)
            .coalesce(1)
            .write.parquet(f"{path}/frequencies"),
            lambda: blocks.write.parquet(f"{path}/blocks", compression="none"),
        )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``ids`` as little-endian 32-bit integers.

    Tasks decode their blocks independently. A checksum mismatch fails the job.
    """
    frequencies = (
        read_parquet(spark, f"{path}/frequencies", FREQUENCIES_SCHEMA)
        .toArrow()
        .sort_by("token_id")
    )
    freq_table = rans.FrequencyTable(frequencies["frequency"].to_numpy())

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            offsets = ragged.sizes_to_bounds(block["lengths"].values.to_numpy())
            ids = rans.decode(block["payload"].as_py(), freq_table)
            if len(ids) != offsets[-1]:
                raise rans.CorruptBlockError(
                    f"the block at id {block['start']} does not match its documents' lengths"
                )
            yield block["doc_ids"].values, block["start"].as_py() + offsets[
                :-1
            ], ragged.to_arrow(ids, offsets)

    blocks = read_parquet(spark, f"{path}/blocks", BLOCKS_SCHEMA)
    checksum_error = F.raise_error(
        F.format_string("the block at id %d fails its checksum", "start")
    )
    payload = F.when(
        F.crc32("payload") == F.col("checksum"), F.col("payload")
    ).otherwise(checksum_error)
    return map_batches(
        blocks.withColumn("payload", payload),
        decode_blocks,
        "doc_id long, start long, ids binary",
    )


def _tokenize(documents: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Return each document's ``length`` and ``ids``, plus separate rows with per-task counts for each ``token_id``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(vocabulary)
        counts = np.zeros(vocabulary.size, np.int64)
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"], end_id)
            counts += np.bincount(ids, minlength=len(counts))
            yield batch["doc_id"], np.diff(offsets), ragged.to_arrow(ids, offsets), *[
                pa.nulls(len(batch))
            ] * 2
        seen_ids = np.flatnonzero(counts)
        yield *[pa.nulls(len(seen_ids))] * 3, seen_ids, counts[seen_ids]

    texts = documents.select(
        F.col("doc_id").cast("long"), as_utf8_text("text").alias("text")
    ).dropna(subset="doc_id")
    return map_batches(
        texts,
        tokenize,
        "doc_id long, length long, ids binary, token_id int, count long",
    )


def _shard_boundaries(tokens: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the last ``doc_id`` of every shard except the final one.

    Documents are sampled by hash in proportion to their length, and each shard spans a fixed number of samples.
    Long documents therefore produce narrower ranges, and the boundaries are deterministic for a given corpus.
    """
    interval = max(shard_tokens // _SAMPLES_PER_SHARD, 1)
    hits = F.floor(
        (F.pmod(F.xxhash64("doc_id"), F.lit(interval)) + F.col("length")) / interval
    )
    sampled = (
        tokens.filter(hits > 0)
        .groupBy("doc_id")
        .agg(F.sum(hits).alias("marks"))
        .toArrow()
        .sort_by("doc_id")
    )
    full_shards = np.cumsum(sampled["marks"].to_numpy()) // _SAMPLES_PER_SHARD
    return sampled["doc_id"].to_numpy()[np.diff(full_shards, prepend=0) > 0]


def _shard_starts(tokens: DataFrame, boundaries: np.ndarray) -> np.ndarray:
    lengths = _with_shard(tokens.select("doc_id", "length"), boundaries).select(
        "shard", "length"
    )
    return ragged.sizes_to_bounds(_sum_by_index(lengths, len(boundaries) + 1))[:-1]


def _with_shard(df: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Add ``shard``, the number of boundaries below ``doc_id``, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries.tolist())), "array<long>")
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(shard: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, shard + step - 1) < F.col("doc_id"), shard + step
        ).otherwise(shard)

    return df.withColumn("shard", F.aggregate(steps, F.lit(0), advance))


def _sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum the second column into a dense array, grouped by the first column, which holds indices below ``size``."""
    summed = (
        df.toDF("number", "amount")
        .groupBy("number")
        .agg(F.sum("amount").alias("total"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[summed["number"].to_numpy()] = summed["total"].to_numpy()
    return totals


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks of about ``block_bytes``, regardless of input batch boundaries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        offsets = ragged.from_arrow(batch["ids"])[1]
        start = 0
        while (
            end := np.searchsorted(
                offsets, offsets[start] + block_bytes - buffered_bytes
            )
        ) < len(offsets):
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer, buffered_bytes, start = [], 0, end
        buffer.append(batch[start:])
        buffered_bytes += offsets[-1] - offsets[start]
    if buffered_bytes:
        yield pa.concat_batches(buffer)
