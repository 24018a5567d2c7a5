"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Two documents are linked if they share a band and their probability Jaccard similarity, computed on the full texts,
meets the threshold. Classes are the connected components of those links. A bucket can hold a third of the corpus, so
its pairs are never enumerated. Instead, a bucket is *unresolved* while it holds more than one class, and is resolved
in stages:

1. Compare each document with one pivot, the smallest id in its buckets. This resolves most duplicate groups.
2. Use the shingles that no other class has to bound a document's similarity to all other classes. This prunes
   documents that share only boilerplate with their buckets, as well as heavily edited copies.
3. Compare the remaining documents with a second pivot, the member with the least unshared text.
4. Compare unresolved buckets exhaustively, in tiles of bounded size that emit only cross-class links. Heavily
   overlapping buckets from all bands are pooled first, so their texts are shuffled and compared only once.

The resulting classes match an all-pairs comparison within every bucket. Only candidates' texts are shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.llm import ragged
from channelmart.llm.batches import (
    Columns,
    map_batches,
    slice_batches,
    slices,
    as_utf8_text,
)
from channelmart.llm.joins import classes_of, join_group_aggregates, exclude_documents
from channelmart.llm.overlap_index import OverlapIndex
from channelmart.llm.probminhash import (
    WeightedSets,
    band_keys,
    probability_jaccard,
    signatures,
)
from channelmart.operators.skew import SkewAwareLookup
from channelmart.session import shuffle_partitions
from channelmart.sources.scratch import materialize

LINKS = "doc_id long, other long"
BLOCK_BYTES = 4 << 20
# Floor on a document's estimated size, which also bounds the number of documents in a block or tile.
MIN_DOCUMENT_BYTES = 500
# Minimum chunk size when a pool is split further than memory requires in order to increase parallelism.
MIN_CHUNK_BYTES = 64 << 10
# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
_TOLERANCE = 1e-9


class Similarity(NamedTuple):
    """Near-duplicate matching parameters. With the defaults, banding misses 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> WeightedSets:
        texts = texts if isinstance(texts, pa.Array) else texts.combine_chunks()
        return WeightedSets.joined(
            [WeightedSets.of(texts[part], self.shingle_words) for part in slices(texts)]
        )

    def is_reached(self, similarity: float) -> bool:
        return similarity >= self.threshold - _TOLERANCE

    @property
    def max_excess(self) -> float:
        """Upper bound on the combined excess of two near duplicates.

        A text's *excess* relative to another is the ratio of its unshared to its shared shingle mass. The bound holds
        because the similarity of two texts is at most 1 / (1 + the sum of their excesses).
        """
        return 1 / (self.threshold - 2 * _TOLERANCE) - 1


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity | None = None,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, the smallest id in its class as ``class_id``, and whether they match as ``kept``.

    Word comparison ignores case and punctuation, and a text shorter than a shingle forms a single shingle. Null text
    is treated as empty, and a text without words matches only identical texts. Rows with the same ``doc_id`` are
    treated as one document, linked through any of its texts, and each produces an output row. Rows with a null
    ``doc_id`` are not compared: they have no class and are kept. Texts are sketched and compared without truncation.
    Empty input produces no rows. Other columns are ignored.
    """
    similarity = similarity or Similarity()
    if not 0.01 <= similarity.threshold <= 1 or min(similarity[1:]) < 1:
        raise ValueError(
            "the threshold must lie between 0.01 and 1, and sizes must be positive"
        )
    rows = documents.select(
        F.col("doc_id").cast("long"), as_utf8_text("text").alias("text")
    )
    sketches = materialize(_compute_sketches(rows, similarity))
    valid_sketches = sketches.dropna(subset="doc_id")
    min_id = F.min("doc_id").alias("other")
    exact_duplicates = _filter_mixed_groups(
        valid_sketches, "digest", "doc_id", min_id
    ).filter(F.col("doc_id") != F.col("other"))

    deduplicated = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    banded = deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
    members = materialize(_filter_mixed_groups(banded, "bucket", "doc_id", min_id))
    links = _link_bucket_members(members, rows, similarity, tile_bytes)
    classes = _with_class_id(
        sketches.select("doc_id"),
        _build_class_lookup(links.union(exact_duplicates.select("doc_id", "other"))),
    )
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Deduplicate to one row per class, keeping the smallest ``doc_id`` and breaking ties by the text that sorts first.

    All columns are preserved. Rows with a null ``doc_id`` are always kept.
    """
    row_counts = (
        find_near_duplicates(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        row_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(documents, duplicate_ids)
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    doc_structs = documents.select(
        "doc_id", as_utf8_text("text").alias("text"), F.struct("*").alias("document")
    )
    repeated_docs = SkewAwareLookup(duplicate_ids.filter("kept"), ["doc_id"]).join_to(
        doc_structs, "left_semi"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id")
        .agg(F.min_by("document", "text").alias("first"))
        .select("first.*")
    )


def _link_bucket_members(
    members: DataFrame, rows: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    """Return links with the same connected components as an all-pairs comparison within each bucket."""
    first_pivots = SkewAwareLookup(
        members.groupBy("doc_id").agg(F.min("other").alias("other")), ["doc_id"]
    )
    doc_bytes = F.greatest(F.octet_length("text"), F.lit(MIN_DOCUMENT_BYTES))
    candidates = materialize(
        first_pivots.join_to(rows).distinct().withColumn("bytes", doc_bytes)
    )
    texts = candidates.drop("other")
    classes = _build_class_lookup(
        _verify_pairs(
            candidates.filter(F.col("doc_id") != F.col("other")), texts, similarity
        )
    )
    members = _filter_unresolved_buckets(members.select("bucket", "doc_id"), classes)
    if members.isEmpty():
        return classes.rows

    members = materialize(_prune_by_pivot(members, texts, similarity))
    unmatched = members.filter(F.col("class_id") != F.col("pivot.class_id"))
    if unmatched.isEmpty():
        return classes.rows
    second_pivots = SkewAwareLookup(
        unmatched.groupBy("doc_id").agg(F.min("pivot")["doc_id"].alias("other")),
        ["doc_id"],
    )
    classes = _build_class_lookup(
        classes.rows.union(
            _verify_pairs(second_pivots.join_to(texts), texts, similarity)
        )
    )
    members = _filter_unresolved_buckets(
        members.select("bucket", "doc_id", "bytes"), classes
    )
    if members.isEmpty():
        return classes.rows
    return classes.rows.union(_compare_in_tiles(members, texts, similarity, tile_bytes))


def _compute_sketches(rows: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            sets = similarity.sets(batch["text"])
            keys = band_keys(
                signatures(sets, similarity.bands * similarity.band_registers),
                similarity.bands,
            )
            has_words = sets.sizes > 0
            buckets = pa.ListArray.from_arrays(
                ragged.sizes_to_bounds(has_words * similarity.bands),
                keys[has_words].ravel(),
            )
            yield batch["doc_id"], batch["digest"], buckets

    hashed_rows = rows.withColumn("digest", F.unhex(F.sha1("text")))
    return map_batches(
        hashed_rows, sketch_batches, "doc_id long, digest binary, buckets array<long>"
    )


def _filter_mixed_groups(
    rows: DataFrame, key: str, value_col: str, *aggregates: Column
) -> DataFrame:
    """Keep the rows of groups with more than one distinct ``value_col`` value, and add the group aggregates."""
    is_mixed = (F.min(value_col) != F.max(value_col)).alias("is_mixed")
    joined = join_group_aggregates(
        rows,
        key,
        "doc_id",
        [is_mixed, *aggregates],
        lambda groups: groups.filter("is_mixed"),
    )
    return joined.drop("is_mixed")


def _build_class_lookup(links: DataFrame) -> SkewAwareLookup:
    return SkewAwareLookup(classes_of(links), ["doc_id"])


def _with_class_id(rows: DataFrame, classes: SkewAwareLookup) -> DataFrame:
    return classes.join_to(rows, "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _filter_unresolved_buckets(
    members: DataFrame, classes: SkewAwareLookup
) -> DataFrame:
    bucket_size = F.count("*").alias("crowd")
    return materialize(
        _filter_mixed_groups(
            _with_class_id(members, classes), "bucket", "class_id", bucket_size
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each row's ``text`` with that of document ``other`` and return the pairs that are near duplicates."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", "other_text"):
            pivots = pc.dictionary_encode(batch["other_text"])
            doc_sets, pivot_sets = similarity.sets(batch["text"]), similarity.sets(
                pivots.dictionary
            )
            is_match = [
                similarity.is_reached(
                    probability_jaccard(
                        doc_sets.one(row_idx), pivot_sets.one(pivot_idx)
                    )
                )
                for row_idx, pivot_idx in enumerate(pivots.indices.to_pylist())
            ]
            yield batch.select(["doc_id", "other"]).filter(is_match).columns

    other_texts = texts.select(
        F.col("doc_id").alias("other"), F.col("text").alias("other_text")
    )
    text_pairs = join_group_aggregates(
        pairs,
        "other",
        "doc_id",
        finish=lambda pivots: pivots.join(other_texts, "other"),
    )
    return map_batches(
        text_pairs.select("doc_id", "other", "text", "other_text"),
        verify_batches,
        LINKS,
    )


def _prune_by_pivot(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the members that could still match another class, adding the bucket's lowest-excess member as ``pivot``.

    A match's excess is at least the pivot's. A match also shares at most ``shared_shingles`` with the member and has
    at least as many shingles as the bucket's smallest text, so the remainder gives a second lower bound on its excess.
    """
    overlaps = _cross_class_overlaps(
        members.select("doc_id", "class_id").distinct(), texts, similarity
    )
    candidates = SkewAwareLookup(
        overlaps.filter(F.col("excess") <= similarity.max_excess), ["doc_id"]
    ).join_to(members)
    bucket_aggregates = [
        F.min(F.struct("excess", "doc_id", "class_id")).alias("pivot"),
        F.min("shingles").alias("least_shingles"),
        F.min("base_mass").alias("least_base_mass"),
    ]
    min_unshared_mass = F.col("least_base_mass") * (
        1 - F.col("shared_shingles") / F.col("least_shingles")
    )
    min_match_excess = F.greatest(
        "pivot.excess", min_unshared_mass / (1 - min_unshared_mass)
    )
    can_match = F.col("excess") + min_match_excess <= similarity.max_excess
    with_bucket_stats = _filter_mixed_groups(
        candidates, "bucket", "class_id", *bucket_aggregates
    )
    return with_bucket_stats.filter(can_match).select(
        "bucket", "doc_id", "class_id", "bytes", "pivot"
    )


def _cross_class_overlaps(
    documents: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute each document's overlap with all other classes combined, an upper bound for any single text in them.

    Returns the document's ``excess`` relative to those classes, its number of distinct ``shingles``, and how many of
    those are ``shared_shingles``. ``base_mass`` is the total shingle mass if no shingle were repeated.

    Documents are hash-partitioned into blocks. Each block emits its distinct shingles, so a shingle found in every
    document produces only one row per block. Shingles found in multiple classes are then cogrouped with their blocks.
    """

    def list_shingles(block: pa.Table) -> pa.Table:
        sets = similarity.sets(block["text"])
        postings = pa.table(
            {
                "shingle": sets.hashes.view(np.int64),
                "holder": np.repeat(block["class_id"], sets.sizes),
            }
        )
        class_ranges = postings.group_by("shingle", use_threads=False).aggregate(
            [("holder", "min"), ("holder", "max")]
        )
        return class_ranges.append_column(
            "block", pa.repeat(block["block"][0], len(class_ranges))
        )

    def compute_overlaps(block: pa.Table, shared: pa.Table) -> pa.Table:
        sets = similarity.sets(block["text"])
        is_shared = pc.is_in(sets.hashes.view(np.int64), shared["shingle"]).to_numpy(
            zero_copy_only=False
        )
        masses = ragged.sums(sets.masses * is_shared, sets.bounds)
        counts = ragged.sums(is_shared.astype(np.int64), sets.bounds)
        base_masses = sets.sizes * sets.least_masses
        columns = {
            "mass": masses,
            "shared_shingles": counts,
            "shingles": sets.sizes,
            "base_mass": base_masses,
        }
        return pa.table({"doc_id": block["doc_id"], "bytes": block["bytes"], **columns})

    num_blocks = max(
        texts.agg(F.sum("bytes")).first()[0] // BLOCK_BYTES,
        shuffle_partitions(texts.sparkSession),
    )
    block_texts = texts.join(documents, "doc_id").withColumn(
        "block", F.pmod(F.hash("doc_id"), F.lit(num_blocks))
    )
    by_block = block_texts.repartitionById(num_blocks, "block").groupBy("block")
    block_shingles = by_block.applyInArrow(
        list_shingles, "shingle long, holder_min long, holder_max long, block int"
    )
    shingle_window = Window.partitionBy("shingle")
    is_cross_class = F.min("holder_min").over(shingle_window) != F.max(
        "holder_max"
    ).over(shingle_window)
    shared = (
        block_shingles.withColumn("is_shared", is_cross_class)
        .filter("is_shared")
        .select("block", "shingle")
    )
    schema = "doc_id long, bytes int, mass double, shared_shingles long, shingles long, base_mass double"
    overlaps = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        compute_overlaps, schema
    )
    return overlaps.groupBy("doc_id").agg(
        (F.try_divide(F.lit(1), F.max("mass")) - 1).alias("excess"),
        *[F.max(name).alias(name) for name in ("bytes", "shared_shingles")],
        *[F.min(name).alias(name) for name in ("shingles", "base_mass")],
    )


def _pool_buckets(members: DataFrame) -> DataFrame:
    """Assign each bucket to the ``pool`` of the largest bucket it shares a member with, and return the pools' members."""
    largest_bucket = F.max(F.struct("crowd", "bucket")).over(
        Window.partitionBy("doc_id")
    )
    pooled = join_group_aggregates(
        members.withColumn("home", largest_bucket),
        "bucket",
        "doc_id",
        [F.max("home")["bucket"].alias("pool")],
    )
    return pooled.select("pool", "doc_id", "class_id", "bytes").distinct()


def _compare_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    assignments = _place_in_tiles(materialize(_pool_buckets(members)), tile_bytes).join(
        texts.drop("bytes"), "doc_id"
    )
    tile_rows = assignments.select("doc_id", "class_id", "text", F.inline("places"))
    tiles = tile_rows.repartitionById(
        shuffle_partitions(members.sparkSession), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(lambda tile: _link_tile(tile, similarity), LINKS)


def _place_in_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Split each pool into chunks and list each member's tile assignments in ``places``.

    A tile compares two chunks: the texts of one probe an index built on the other. A pool's largest class (``core``)
    is not compared with itself.
    """
    target_chunks = math.isqrt(2 * shuffle_partitions(members.sparkSession))

    def count_chunks(size: Column) -> Column:
        return F.greatest(
            F.ceil(2 * size / tile_bytes),
            F.least(F.ceil(size / MIN_CHUNK_BYTES), F.lit(target_chunks)),
        )

    class_sizes = members.groupBy("pool", "class_id").agg(F.sum("bytes").alias("bytes"))
    largest_class = F.max(F.struct("bytes", "class_id"))
    chunk_plans = class_sizes.groupBy("pool").agg(
        largest_class["class_id"].alias("core"),
        count_chunks(largest_class["bytes"]).alias("core_chunks"),
        count_chunks(F.sum("bytes") - largest_class["bytes"]).alias("rest_chunks"),
    )
    # Chunks of the largest class get negative ids.
    in_largest_class = F.col("class_id") == F.col("core")
    doc_hash = F.xxhash64("doc_id")
    chunk = F.when(in_largest_class, -1 - F.pmod(doc_hash, "core_chunks")).otherwise(
        F.pmod(doc_hash, "rest_chunks")
    )

    def assign_tile(other_chunk: Column) -> Column:
        """Number a pool's tiles consecutively to balance partitions. Tile id collisions only cause extra work."""
        probe_chunk = F.greatest(chunk, other_chunk)
        indexed_chunk = F.least(chunk, other_chunk)
        tile_offset = (
            F.shiftright(probe_chunk * (probe_chunk + 1), 1)
            + probe_chunk * F.col("core_chunks")
            + indexed_chunk
        )
        tile = (
            F.pmod(F.hash("pool") + tile_offset, F.lit(2**31)).cast("int").alias("tile")
        )
        return F.struct(
            tile,
            (chunk == probe_chunk).alias("probes"),
            (chunk == indexed_chunk).alias("is_indexed"),
        )

    paired_chunks = F.sequence(
        F.when(in_largest_class, 0).otherwise(-F.col("core_chunks")),
        F.col("rest_chunks") - 1,
    )
    members_with_plan = SkewAwareLookup(chunk_plans, ["pool"]).join_to(members)
    return members_with_plan.select(
        "doc_id", "class_id", F.transform(paired_chunks, assign_tile).alias("places")
    )


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the links that merge matching classes within a tile. Pairs are prefiltered by shared shingle count."""
    sets = similarity.sets(tile["text"])
    ids = tile["doc_id"].to_numpy()
    classes = tile["class_id"].to_numpy().copy()
    indexed_rows = np.flatnonzero(tile["is_indexed"])
    sizes = sets.sizes
    index = OverlapIndex(sets, indexed_rows)
    min_masses = sets.least_masses
    links = []
    for probe in np.flatnonzero(tile["probes"]):
        overlaps = index.shared_with(probe)
        probe_mass, indexed_mass = (
            1 - (sizes[side] - overlaps) * min_masses[side]
            for side in (probe, indexed_rows)
        )
        candidates = indexed_rows[
            (overlaps > 0)
            & (
                probe_mass + indexed_mass
                <= (2 + similarity.max_excess) * probe_mass * indexed_mass
            )
        ]
        while len(candidates := candidates[classes[candidates] != classes[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.is_reached(
                probability_jaccard(sets.one(probe), sets.one(candidate))
            ):
                links.append((ids[probe], ids[candidate]))
                classes[classes == classes[candidate]] = classes[probe]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["doc_id", "other"]
    )
