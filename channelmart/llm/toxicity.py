"""Toxicity scoring with a factorization machine over hashed terms.

Linear weights capture each term's individual contribution. The model also learns pairwise interactions, such as an
insult combined with the mention of a group. Terms are words and word prefixes, so unseen inflections also match.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm import ragged
from channelmart.llm.batches import Columns, slices, as_utf8_text, with_computed_columns
from channelmart.llm.factorization_machine import (
    BATCH_ROWS,
    FactorizationMachine,
    SparseRows,
)
from channelmart.llm.sampling import sample_examples
from channelmart.llm.words import TokenizedTexts
from channelmart.operators.skew import SkewAwareLookup

STEM_BYTES = (5, 7)
MIN_EXAMPLES_PER_TERM = 2
MIN_EPOCHS, MIN_STEPS = 3, 600
# Midpoint and scale of the sigmoid that maps a term's likelihood-ratio statistic to a confidence weight.
SIGNIFICANCE, SIGNIFICANCE_SPREAD = 11.0, 2.5
# Length normalisation scale: a single salient term is down-weighted in texts longer than this.
TYPICAL_WORDS = 200
MAX_ORDINARY_TOTAL = 20


class ToxicityModel(NamedTuple):
    """Toxicity classifier. ``terms`` is the vocabulary of 32-bit hashes, and ``salience`` their toxicity weights."""

    terms: pd.Index
    salience: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.machine.predict(self.features(texts))

    def features(self, texts: pa.Array) -> SparseRows:
        """Build sparse features from in-vocabulary terms, normalised so that length alone cannot make a text toxic.

        Neutral terms share a capped total weight, weakly salient terms are weighted by density, and only the most
        salient terms retain much of their weight in a long text.
        """
        words = TokenizedTexts.in_any_script(texts)
        hashes, text_indices = _hash_terms(words)
        features = self.terms.get_indexer(hashes)
        entries, counts = np.unique(
            (text_indices << 32 | features)[features >= 0], return_counts=True
        )
        text_indices = entries >> 32
        features = entries.astype(np.int32)
        sizes = np.bincount(text_indices, minlength=len(texts))
        salience = self.salience[features]
        lengths = (1 + words.counts / TYPICAL_WORDS).astype(np.float32)
        baseline = np.minimum((1 + sizes) ** -0.5, MAX_ORDINARY_TOTAL / (1 + sizes))
        values = np.maximum(
            salience * np.sqrt(counts) * lengths[text_indices] ** (0.75 * salience - 1),
            baseline[text_indices],
        )
        return SparseRows(
            features, values.astype(np.float32), ragged.sizes_to_bounds(sizes)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    factors: int = 4,
    max_labels: int = 100_000,
    max_rows: int = 10_000,
    max_bytes: int = 20 << 20,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_labels`` labels are sampled by hash and joined to their texts, so the corpus is never shuffled. The
    training sample is further capped by ``max_rows`` and ``max_bytes``. Null labels and duplicates are dropped, and a
    text with conflicting labels is used for both classes. With no examples, every text scores near 0.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id", "toxic")).limit(
        max_labels
    )
    examples = SkewAwareLookup(sampled_labels, ["doc_id"]).join_to(
        documents.select("doc_id", "text")
    )
    texts, targets = sample_examples(examples, "toxic", max_rows, max_bytes)
    return fit_toxicity(texts, targets.astype(bool), factors)


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, factors: int = 4
) -> ToxicityModel:
    """Fit a model on in-memory examples."""
    # Add the empty string as a non-toxic example, which also anchors the bias term.
    texts, labels = pa.concat_arrays([pa.array([""], texts.type), texts]), np.append(
        False, labels
    )
    unique_indices = _deduplicate_examples(texts, labels)
    texts, labels = texts.take(unique_indices), labels[unique_indices]
    terms, salience = _compute_term_salience(texts, labels)
    model = ToxicityModel(
        pd.Index(terms), salience, FactorizationMachine(len(terms), factors)
    )
    features, values, bounds = zip(
        *(model.features(texts[batch]) for batch in slices(texts)), strict=True
    )
    sizes = np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
    rows = SparseRows(
        np.concatenate(features), np.concatenate(values), ragged.sizes_to_bounds(sizes)
    )
    model.machine.fit(
        rows, labels, epochs=max(MIN_EPOCHS, MIN_STEPS // -(-len(labels) // BATCH_ROWS))
    )
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Returns one row per input row, including duplicates. Null text is scored as an empty string, which is non-toxic.
    Other columns pass through without being read, but any that share a name with an output column are overwritten.
    """

    def score_batch(texts: pa.Array) -> Columns:
        scores = model.score(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(
        documents, as_utf8_text("text"), score_batch, "score double, predicted int"
    )


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every term occurrence."""
    hashes = [words.hashes]
    text_indices = [words.owners]
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(words.sizes >= size)
        hashes.append(words.beginnings(word_indices, size))
        text_indices.append(words.owners[word_indices])
    return np.concatenate(hashes).astype(np.uint32), np.concatenate(text_indices)


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the index of one example per label and MinHash (minimum shingle hash).

    Near-duplicates usually share a MinHash. Keeping them would make every word of a toxic original look toxic.
    """
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max)
    for batch in slices(texts):
        words = TokenizedTexts.in_any_script(texts[batch])
        np.minimum.at(min_hashes[batch], words.owners, words.shingles(8))
    return np.sort(np.unique(min_hashes << 1 | labels, return_index=True)[1])


def _compute_term_salience(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms that meet the minimum document frequency, and their confidence-weighted toxicity lift (0 to 1)."""
    labelled_hashes = []
    for batch in slices(texts):
        hashes, text_indices = _hash_terms(TokenizedTexts.in_any_script(texts[batch]))
        entries, _ = np.unique(text_indices << 32 | hashes, return_counts=True)
        labelled_hashes.append(
            (entries.astype(np.uint32), labels[batch][entries >> 32])
        )
    hashes, is_toxic = (
        np.concatenate(column) for column in zip(*labelled_hashes, strict=True)
    )
    terms, doc_freq = np.unique(hashes, return_counts=True)
    terms = terms[doc_freq >= MIN_EXAMPLES_PER_TERM]
    doc_freq = doc_freq[doc_freq >= MIN_EXAMPLES_PER_TERM]
    toxic_hashes = np.sort(hashes[is_toxic])
    toxic_freq = np.searchsorted(toxic_hashes, terms, "right") - np.searchsorted(
        toxic_hashes, terms
    )

    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    rate = np.clip(toxic_freq / doc_freq, 1e-9, 1 - 1e-9)
    g_statistic = (
        2
        * doc_freq
        * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
    )
    lift = np.maximum(rate - base_rate, 0) / (1 - base_rate)
    confidence = np.exp(
        -np.logaddexp(0, (SIGNIFICANCE - g_statistic) / SIGNIFICANCE_SPREAD)
    )
    return terms, (lift * confidence).astype(np.float32)
