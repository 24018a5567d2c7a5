"""Language identification with averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Each word's character n-grams are hashed into an embedding table, and a text is represented by their mean embedding.
Scores are calibrated on held-out texts, and low-confidence predictions are rejected to meet a target precision.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from channelmart.llm import ragged
from channelmart.llm.batches import Columns, as_utf8_text, with_computed_columns
from channelmart.llm.sampling import sample_examples
from channelmart.llm.words import GOLDEN_GAMMA, TokenizedTexts

UNDETERMINED = "und"
MAX_NGRAM = 4
BUCKET_BITS = 18
BATCH_SPANS = 64
STEPS_PER_LANGUAGE = 150
EMBEDDING_RATE, SOFTMAX_RATE = 2.0, 0.02
# Maximum span lengths. Spans can be as short as one word, so the model also learns to classify short texts.
TRAINING_WORDS, CALIBRATION_WORDS = 48, 256
CALIBRATION_SPANS = 4000
# Every nth sampled text is held out for calibration.
CALIBRATION_STRIDE = 6
MIN_ACCEPTED_SCORE = 0.6


class Subwords:
    """Hashed character n-grams for a batch of texts, computed once per distinct word.

    ``buckets[n - 1, c]`` is the bucket of the n-gram starting at character ``c``, or 0 if it overruns the word.
    Each word has a boundary marker at both ends. ``entry`` maps each token in ``words`` to its index in ``bounds``.
    """

    def __init__(self, texts: pa.Array):
        self.words = tokens = TokenizedTexts.in_any_script(texts)
        encoded = pc.dictionary_encode(tokens.hashes)
        self.entry = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[self.entry] = np.arange(len(self.entry))
        padded_bytes = tokens.data[
            ragged.ranges(
                tokens.starts[unique_indices] - 1, tokens.sizes[unique_indices] + 2
            )
        ]
        code_points = np.frombuffer(
            padded_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.bounds = np.append(np.flatnonzero(code_points == 0)[::2], len(code_points))
        lengths = np.diff(self.bounds)
        remaining = np.repeat(lengths, lengths) - ragged.ranges(0, lengths)
        self.buckets = np.zeros((MAX_NGRAM, len(code_points)), np.int32)
        hashes = np.ones(len(code_points), np.uint64)
        for offset, buckets in enumerate(self.buckets):
            hashes = (hashes + np.roll(code_points, -offset)) * GOLDEN_GAMMA
            buckets[:] = ((hashes >> 64 - BUCKET_BITS) + 1) * (remaining > offset)
        # Ignore the boundary marker unigram, since it occurs in every word of every script.
        self.buckets[0, code_points == 0] = 0

    def means(
        self,
        embeddings: np.ndarray,
        word_indices: np.ndarray | slice,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the mean n-gram embedding for each span of ``word_indices`` delimited by ``bounds``."""
        vocab_ids = self.entry[word_indices]

        def sum_by_span(values: np.ndarray) -> np.ndarray:
            return ragged.sums(
                ragged.sums(values.sum(axis=0), self.bounds).astype(np.float64)[
                    vocab_ids
                ],
                bounds,
            )

        ngram_counts = np.maximum(sum_by_span(self.buckets > 0), 1)
        return np.array(
            [sum_by_span(row.take(self.buckets)) / ngram_counts for row in embeddings]
        ).T

    def shares(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets used by the given word spans and each bucket's relative frequency within each span."""
        vocab_ids = self.entry[ragged.ranges(starts, counts)]
        lengths = self.bounds[vocab_ids + 1] - self.bounds[vocab_ids]
        buckets = self.buckets[:, ragged.ranges(self.bounds[vocab_ids], lengths)]
        span_ids = np.broadcast_to(
            np.repeat(ragged.owners(counts), lengths), buckets.shape
        )[buckets > 0]
        bucket_ids, inverse = np.unique(buckets[buckets > 0], return_inverse=True)
        bucket_counts = np.bincount(
            span_ids * len(bucket_ids) + inverse,
            minlength=len(counts) * len(bucket_ids),
        ).reshape(len(counts), -1)
        return bucket_ids, np.divide(
            bucket_counts, bucket_counts.sum(axis=1, keepdims=True), dtype=np.float32
        )


class Calibration(NamedTuple):
    """Scales logits by ``scale * word_count ** growth``, since a mean over more words is more reliable."""

    scale: float = 1.0
    growth: float = 0.0
    min_score: float = MIN_ACCEPTED_SCORE

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.scale * np.clip(word_counts, 1, CALIBRATION_WORDS) ** self.growth)[
                :, None
            ]
        )


class LanguageModel(NamedTuple):
    """A language classifier. ``embeddings`` has a column per bucket; ``weights`` maps their mean to language logits."""

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    def predict(self, texts: pa.Array) -> Columns:
        subwords = Subwords(texts)
        logits = (
            subwords.means(self.embeddings, slice(None), subwords.words.bounds)
            @ self.weights
        )
        probabilities = self.calibration.probabilities(logits, subwords.words.counts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter, self.languages[probabilities.argmax(axis=1)], UNDETERMINED
        )
        scores = probabilities.max(axis=1) * (languages != UNDETERMINED)
        return languages, scores, scores < self.calibration.min_score


def train_language_id(
    examples: DataFrame,
    label: str = "lang",
    dimensions: int = 16,
    precision: float = 0.99,
    max_rows: int = 20_000,
    max_bytes: int = 6 << 20,
) -> LanguageModel:
    """Fit a model on ``text`` and ``label``, using a sample capped by ``max_rows`` and ``max_bytes``.

    The rejection threshold is set so that accepted predictions reach ``precision`` on the held-out texts. Unlabeled
    rows, rows with no words and duplicates are dropped. With no examples, the model always predicts ``UNDETERMINED``.
    """
    return fit_language_id(
        *sample_examples(examples, label, max_rows, max_bytes), dimensions, precision
    )


def fit_language_id(
    texts: pa.Array, labels: np.ndarray, dimensions: int, precision: float
) -> LanguageModel:
    """Fit a model on in-memory examples."""
    subwords = Subwords(texts)
    non_empty = np.flatnonzero(subwords.words.counts)
    if not len(non_empty):
        zero_embeddings = np.zeros((1, (1 << BUCKET_BITS) + 1), np.float32)
        return LanguageModel(
            np.array([UNDETERMINED]), zero_embeddings, np.ones((1, 1)), Calibration()
        )
    languages, targets = np.unique(labels.astype(str), return_inverse=True)
    rng = np.random.default_rng(0)
    # Stratify the holdout by language so that no language loses all of its training examples.
    holdout = np.concatenate(
        [
            non_empty[targets[non_empty] == target][
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
            for target in set(targets)
        ]
    )
    embeddings, weights = _train_sgd(
        subwords, targets, np.setdiff1d(non_empty, holdout), dimensions, rng
    )
    # The weights span at most one dimension per language, so project onto that subspace to save memory and compute.
    basis, weights = np.linalg.qr(weights)
    model = LanguageModel(
        languages, np.ascontiguousarray((embeddings @ basis).T), weights, Calibration()
    )
    if not len(holdout):
        return model
    sample_indices = rng.choice(holdout, CALIBRATION_SPANS)
    starts, counts = _random_spans(
        subwords.words, sample_indices, CALIBRATION_WORDS, rng
    )
    logits = (
        subwords.means(
            model.embeddings,
            ragged.ranges(starts, counts),
            ragged.sizes_to_bounds(counts),
        )
        @ weights
    )
    return model._replace(
        calibration=_calibrate(logits, counts, targets[sample_indices], precision)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` for the whole ``text``, its calibrated probability ``score``, and a ``rejected`` flag.

    A rejected prediction still reports the most likely language. Text that is null or has no letters is
    ``UNDETERMINED``, scored 0 and rejected. Ties are broken by language name. Each input row yields one output row,
    including duplicates. Other columns pass through unchanged, unless an output column of the same name replaces them.
    """
    return with_computed_columns(
        documents,
        as_utf8_text("text"),
        model.predict,
        "lang_pred string, score double, rejected boolean",
    )


def _train_sgd(
    subwords: Subwords,
    targets: np.ndarray,
    train_indices: np.ndarray,
    dimensions: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy on random spans using SGD with linear learning rate decay.

    Embeddings are initialized to zero, so n-grams unseen in training don't favor any language.
    """
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, dimensions), np.float32)
    weights = rng.standard_normal((dimensions, targets.max() + 1), np.float32)
    for lr_scale in np.linspace(
        1, 0, STEPS_PER_LANGUAGE * weights.shape[1], endpoint=False
    ).tolist():
        batch_indices = rng.choice(train_indices, BATCH_SPANS)
        bucket_ids, frequencies = subwords.shares(
            *_random_spans(subwords.words, batch_indices, TRAINING_WORDS, rng)
        )
        span_embeddings = frequencies @ embeddings[bucket_ids]
        errors = _softmax(span_embeddings @ weights)
        errors[np.arange(BATCH_SPANS), targets[batch_indices]] -= 1
        embeddings[bucket_ids] -= (
            lr_scale * EMBEDDING_RATE * (frequencies.T @ (errors @ weights.T))
        )
        weights -= lr_scale * SOFTMAX_RATE * (span_embeddings.T @ errors)
    return embeddings, weights


def _random_spans(
    tokens: TokenizedTexts,
    text_indices: np.ndarray,
    max_words: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one span per text, favoring short spans, and return the start indices and word counts."""
    counts = np.minimum(
        (max_words + 1) ** rng.random(len(text_indices)), tokens.counts[text_indices]
    ).astype(np.int64)
    return (
        tokens.bounds[text_indices]
        + rng.integers(tokens.counts[text_indices] - counts + 1),
        counts,
    )


def _calibrate(
    logits: np.ndarray, word_counts: np.ndarray, targets: np.ndarray, precision: float
) -> Calibration:
    """Grid-search the temperature that minimizes log loss, then find the lowest threshold that meets ``precision``."""

    def log_loss(calibration: Calibration) -> float:
        return -np.log(
            calibration.probabilities(logits, word_counts)[
                np.arange(len(targets)), targets
            ]
            + 1e-6
        ).mean()

    grid = [
        Calibration(scale, growth)
        for scale in np.geomspace(0.25, 2, 10)
        for growth in np.linspace(0, 0.75, 6)
    ]
    best = min(grid, key=log_loss)
    scores = best.probabilities(logits, word_counts).max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == targets)[descending_order])
    valid_thresholds = scores[descending_order][
        cumulative_correct >= precision * np.arange(1, len(scores) + 1)
    ]
    return best._replace(
        min_score=max(valid_thresholds.min(initial=np.inf), MIN_ACCEPTED_SCORE)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
