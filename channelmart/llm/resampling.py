"""Select documents similar to a target corpus using importance resampling on hashed n-grams (Xie et al., 2023).

A document's weight is the log likelihood ratio of its features under the target and corpus distributions. Adding
Gumbel noise and taking the top scores samples without replacement in proportion to that ratio. Log values are stored
as fixed-point integers (thousandths), so sums are exact and independent of summation order.

The corpus is scanned twice: once to count features and once to score. Text is never shuffled, and only the scores of
sampled documents are sorted.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm import ragged
from channelmart.llm.batches import (
    Columns,
    map_batches,
    slice_batches,
    as_utf8_text,
    with_computed_columns,
)
from channelmart.llm.selection import key_at_rank, key_literal, with_rank
from channelmart.llm.words import TokenizedTexts
from channelmart.operators.skew import SkewAwareLookup
from channelmart.sources.scratch import materialize

UNITS_PER_NAT = 1000
# The log ratios are sent to every task, at eight bytes per bucket.
MAX_BUCKETS = 1 << 22


class FeatureConfig(NamedTuple):
    """Hashed n-gram features: 1 to ``max_words`` words, space-joined and hashed into ``buckets`` with CRC-32."""

    max_words: int = 1
    buckets: int = 10_000

    def of(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket of every n-gram and the per-text offsets into that array."""
        for length in range(1, self.max_words + 1):
            starts = np.flatnonzero(words.remaining >= length)
            ngrams = pc.dictionary_encode(
                pc.binary_join(words.runs(starts, np.full(len(starts), length)), " ")
            )
            ngram_bytes = ngrams.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            buckets = (
                np.fromiter(map(zlib.crc32, ngram_bytes), np.int64, len(ngram_bytes))
                % self.buckets
            )
            yield buckets[ngrams.indices.to_numpy()], np.searchsorted(
                starts, words.bounds
            )


class SamplingConfig(NamedTuple):
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down. ``seed`` seeds the noise."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def resample(
    documents: DataFrame,
    target: DataFrame,
    config: SamplingConfig | None = None,
    features: FeatureConfig | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The highest scores are selected, with ties broken by ascending ``doc_id``. Null and empty texts have no features
    and a weight of 0; long texts are never truncated. Duplicate rows count separately and get consecutive ranks; if
    they straddle the cutoff, only those within it are sampled. Rows with a null ``doc_id`` contribute to the corpus
    counts, but have no score and are excluded from sampling. An empty target is treated as uniform over the buckets,
    and an empty corpus returns no rows. Other columns are ignored.
    """
    config = config or SamplingConfig()
    features = features or FeatureConfig()
    if not 0 <= config.percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {config.percent!r}")
    log_ratios = bucket_log_ratios(
        count_features(documents, features), count_features(target, features)
    )
    weighted = add_importance_weights(
        documents.select(F.col("doc_id").cast("long"), "text"), log_ratios, features
    ).drop("text")
    # A unique row id distinguishes duplicate rows, so any number of them can be distributed across tasks.
    new_columns = {
        "score": F.col("weight") + _gumbel_noise(config.seed),
        "row": F.monotonically_increasing_id(),
    }
    scored = materialize(weighted.withColumns(new_columns))

    order = [(-F.col("score")).alias("lag"), F.col("doc_id"), F.col("row")]
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= config.min_words)
    is_sampled = F.lit(False)
    if sample_size := scored.filter(is_eligible).count() * config.percent // 100:
        cutoff = key_at_rank(scored.filter(is_eligible).select(*order), sample_size)
        is_sampled = is_eligible & (F.array(*order) <= key_literal(cutoff))
    sampled = with_rank(scored.filter(is_sampled), order)
    return sampled.unionByName(
        scored.filter(~is_sampled), allowMissingColumns=True
    ).drop("row")


def get_sampled_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` has a rank in the output of ``resample``, keeping all columns."""
    sampled_ids = SkewAwareLookup(
        ranked.dropna(subset="rank").select("doc_id"), ["doc_id"]
    )
    packed = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("document")
    )
    return sampled_ids.join_to(packed, "left_semi").select("document.*")


def count_features(texts: DataFrame, features: FeatureConfig) -> np.ndarray:
    """Count features per bucket across all texts. Each task pre-aggregates into one array before the shuffle."""
    if features.max_words < 1 or not 1 <= features.buckets <= MAX_BUCKETS:
        raise ValueError(
            f"features need at least one word, and from 1 to {MAX_BUCKETS} buckets"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in slice_batches(batches, "text"):
            for buckets, _ in features.of(TokenizedTexts(batch["text"])):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial = map_batches(
        texts.select(as_utf8_text("text").alias("text")),
        count_partition,
        "bucket long, uses long",
    )
    totals = partial.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def add_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, features: FeatureConfig
) -> DataFrame:
    """Add or replace ``n_words``, ``n_features`` and ``weight`` (the sum of the features' log ratios)."""

    def compute_weights(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts)
        feature_counts, weights = np.zeros((2, len(texts)), np.int64)
        for buckets, offsets in features.of(words):
            feature_counts += np.diff(offsets)
            weights += ragged.sums(log_ratios[buckets], offsets)
        return words.counts, feature_counts, weights

    return with_computed_columns(
        documents,
        as_utf8_text("text"),
        compute_weights,
        "n_words long, n_features long, weight long",
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and ``doc_id``, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))
