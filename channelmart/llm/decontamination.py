"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join (Chaudhuri et al., 2006).

Each benchmark item is split into sliding word windows, and each window is a set of (shingle, offset) pairs.
A document span that contains all but ``k`` of them must contain at least one of any ``k + 1``. The steps are:

1. Rank the shingles by corpus frequency, rarest first.
2. Join only each window's prefix (its ``k + 1`` rarest shingles) with the document shingles.
3. Apply length and position filters, so that the window fits in the document around the matched shingle.
4. Verify each candidate span against the window by comparing the actual words.

The corpus is scanned twice and never shuffled. The scans emit only shingles that pass a Bloom filter.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.llm import ragged
from channelmart.llm.batches import Columns, map_batches, slice_batches, as_utf8_text
from channelmart.llm.bloom import BloomFilter
from channelmart.llm.words import TokenizedTexts
from channelmart.operators.skew import SkewAwareLookup
from channelmart.sources.scratch import materialize

_SCAN_SCHEMA = "row long, doc_id long, n_words long, shingle long, position long, before long, context array<string>"
_CANDIDATES_PER_BATCH = 20_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the benchmark items with a window matching each document's ``text``, along with the matched spans.

    Text is tokenized by ``TokenizedTexts``. An item shorter than ``window_words`` is one window. A window matches when
    at least ``min_containment`` of its shingles appear at their offsets; the default requires a word-for-word match.

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (word ranges from
    ``start`` to ``end``, exclusive), ``item_ids`` (as sorted strings) and ``contaminated``.

    Null texts have no words, and an item without words has no windows. Each document row yields one output row,
    including duplicates and null ids. Items with the same ``item_id`` count as one, and a null id becomes the empty
    string. An empty benchmark flags no documents. Documents and items are never truncated. Other columns are ignored.
    """
    if not 1 <= shingle_words <= window_words or not 0 < min_containment <= 1:
        raise ValueError(
            "shingles must fit in a window, and containment must lie above 0 and up to 1"
        )
    texts = documents.select(
        F.col("doc_id").cast("long"), as_utf8_text("text").alias("text")
    )
    windows = materialize(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        )
    )
    n_windows, shingle_sizes = windows.agg(
        F.count("*"), F.collect_set("shingle_words")
    ).first()

    frequencies = _count_shingles(
        texts,
        BloomFilter.of(windows.select(F.explode("shingles")), n_windows),
        shingle_sizes,
    )
    prefixes = SkewAwareLookup(_build_prefix_index(windows, frequencies), ["shingle"])
    scanned = materialize(
        _scan_candidates(
            texts,
            BloomFilter.of(prefixes.rows.select("shingle"), n_windows),
            shingle_sizes,
            window_words,
        )
    )
    hits = _merge_occurrences(
        _verify_candidates(prefixes.join_to(scanned.filter(F.isnotnull("shingle"))))
    )
    return (
        scanned.filter(F.isnull("shingle"))
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.isnotnull("n_hit").alias("contaminated"),
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return distinct windows with their ``words``, ``shingles``, ``item_ids`` and shingle count ``needed`` to match."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", limit=1 << 17):
            tokens = TokenizedTexts(batch["text"])
            starts = tokens.shingle_starts(window_words)
            lengths = np.minimum(tokens.remaining[starts], window_words)
            shingle_sizes = np.minimum(lengths, shingle_words)
            hashes = tokens.shingles(shingle_words).view(np.int64)[
                ragged.ranges(starts, lengths - shingle_sizes + 1)
            ]
            shingles = pa.ListArray.from_arrays(
                ragged.sizes_to_bounds(lengths - shingle_sizes + 1), hashes
            )
            yield batch["item_id"].take(tokens.owners[starts]), tokens.runs(
                starts, lengths
            ), shingle_sizes, shingles

    items = benchmark.select(
        as_utf8_text("item_id").alias("item_id"), as_utf8_text("text").alias("text")
    )
    schema = (
        "item_id string, words array<string>, shingle_words int, shingles array<long>"
    )
    return (
        map_batches(items, extract_windows, schema)
        .groupBy("words", "shingle_words", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn(
            "needed",
            F.greatest(
                F.ceil(F.round(F.size("shingles") * min_containment, 9)), F.lit(1)
            ),
        )
        .withColumn("window_id", F.monotonically_increasing_id())
    )


def _filter_shingles(
    tokens: TokenizedTexts, bloom_filter: BloomFilter, shingle_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shingle size, yield the start indices and hashes of the shingles that pass the Bloom filter."""
    for size in shingle_sizes:
        hashes = tokens.shingles(size).view(np.int64)
        starts = bloom_filter.select(hashes)
        starts = starts[tokens.remaining[starts] >= size]
        yield starts, hashes[starts]


def _count_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, shingle_sizes: Sequence[int]
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            for _, hashes in _filter_shingles(
                TokenizedTexts(batch["text"]), bloom_filter, shingle_sizes
            ):
                yield np.unique(hashes, return_counts=True)

    partial_counts = map_batches(
        texts.select("text"), count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_prefix_index(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return a row per window and prefix ``shingle``, with its ``offset``. Drop shingles absent from the corpus."""
    shingles = windows.select(
        "window_id", F.posexplode("shingles").alias("offset", "shingle")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "offset"))
    ).alias("rarest_first")
    ranked = (
        SkewAwareLookup(frequencies, ["shingle"])
        .join_to(shingles, "left")
        .groupBy("window_id")
        .agg(rarest_first)
    )
    prefix = F.slice(
        "rarest_first", 1, (F.size("shingles") - F.col("needed") + 1).cast("int")
    )
    return (
        windows.join(ranked, "window_id")
        .select("words", "shingle_words", "needed", "item_ids", F.inline(prefix))
        .filter(F.isnotnull("frequency"))
        .drop("frequency")
    )


def _scan_candidates(
    texts: DataFrame,
    bloom_filter: BloomFilter,
    shingle_sizes: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Emit a row with a null ``shingle`` per document, plus a row per candidate with the context needed to verify it."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            tokens = TokenizedTexts(batch["text"])
            yield batch["row"], batch["doc_id"], tokens.counts, *[
                pa.nulls(len(batch))
            ] * 4
            for all_starts, hashes in _filter_shingles(
                tokens, bloom_filter, shingle_sizes
            ):
                for chunk_start in range(0, len(hashes), _CANDIDATES_PER_BATCH):
                    chunk = slice(chunk_start, chunk_start + _CANDIDATES_PER_BATCH)
                    starts = all_starts[chunk]
                    doc_indices = tokens.owners[starts]
                    positions = tokens.positions[starts]
                    n_before = np.minimum(positions, window_words - 1)
                    context = tokens.runs(
                        starts - n_before,
                        n_before + np.minimum(tokens.remaining[starts], window_words),
                    )
                    doc_columns = (
                        batch["row"].take(doc_indices),
                        pa.nulls(len(starts)),
                        tokens.counts[doc_indices],
                    )
                    yield *doc_columns, hashes[chunk], positions, n_before, context

    # The result is materialized before use, so the generated row ids stay stable.
    return map_batches(
        texts.withColumn("row", F.monotonically_increasing_id()),
        find_candidates,
        _SCAN_SCHEMA,
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the joined candidates that match their window, as word ranges from ``start`` to ``end``, exclusive."""
    length = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    span_words = F.slice(
        "context", (F.col("before") - F.col("offset") + 1).cast("int"), length
    )

    def shingle_matches(position: Column) -> Column:
        return F.slice(span_words, position, "shingle_words") == F.slice(
            "words", position, "shingle_words"
        )

    n_matching = F.size(
        F.filter(
            F.sequence(F.lit(1), length - F.col("shingle_words") + 1), shingle_matches
        )
    )
    is_match = F.when(
        in_bounds, (span_words == F.col("words")) | (n_matching >= F.col("needed"))
    )
    return candidates.filter(is_match).select(
        "row", start.alias("start"), (start + length).alias("end"), "item_ids"
    )


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into spans and aggregate them per document."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    return (
        occurrences.withColumn(
            "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            distinct_item_ids.alias("item_ids"),
        )
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sort_array(distinct_item_ids).alias("item_ids"),
        )
    )
