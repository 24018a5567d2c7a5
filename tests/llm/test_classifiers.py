"""Held-out accuracy tests for the toxicity and language ID models. Insults, groups and languages are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from channelmart.llm import language_id, queries, toxicity
from channelmart.llm.factorization_machine import FactorizationMachine, SparseRows
from channelmart.llm.words import GOLDEN_GAMMA, TokenizedTexts
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["snarg", "blorf", "gribble"]
GROUPS = ["zorbians", "quellites", "tovans"]
LANGUAGE_SYLLABLES = {
    "aa": "ta re mi lo su ka",
    "bb": "sch ung ö ei ta re",
    "cc": "ка но ми ру то ле",
}


def test_factorization_machine_sums_all_pairwise_interactions():
    model = FactorizationMachine(features=6, factors=3)
    model.factors *= 50
    model.weights[:] = np.arange(6) / 10
    feature_ids = np.array([0, 2, 5])
    feature_values = np.array([1, 0.5, 2], np.float32)
    vectors = model.factors[:, feature_ids] * feature_values
    logit = (
        model.weights[feature_ids] @ feature_values
        + np.triu(vectors.T @ vectors, 1).sum()
    )
    predicted = model.predict(
        SparseRows(feature_ids, feature_values, np.array([0, 0, 3]))
    )
    assert predicted == pytest.approx([0.5, 1 / (1 + np.exp(-logit))], abs=1e-6)


def test_learns_insult_group_interactions_that_linear_model_misses():
    rng, texts = random.Random(0), []
    for _ in range(600):
        toxic_pair = [rng.choice(INSULTS), rng.choice(GROUPS)]
        for words in (toxic_pair, rng.sample(INSULTS, 2), rng.sample(GROUPS, 2)):
            texts.append(
                f"{words[0]} {generate_text(rng.random(), 2)} {words[1]} {generate_text(rng.random(), 1)}"
            )
    labels = np.arange(len(texts)) % 3 == 0

    def accuracy(factors):
        model = toxicity.fit_toxicity(pa.array(texts[300:]), labels[300:], factors)
        return np.mean((model.score(pa.array(texts[:300])) >= 0.5) == labels[:300])

    assert accuracy(factors=0) < 0.8 and accuracy(factors=4) > 0.95


def test_toxicity_score_matches_reference_implementation():
    texts = [
        generate_text(n, 12)
        + f" {INSULTS[n % 3]}, {GROUPS[n % 2].title()}!" * (n % 4 == 0)
        for n in range(200)
    ]
    model = toxicity.fit_toxicity(pa.array(texts), np.arange(200) % 4 == 0)
    fm = model.machine
    term_ids = {term: term_id for term_id, term in enumerate(model.terms)}

    def reference_score(text):
        words = re.findall(r"[^\W_]+", text.lower())
        terms = (
            term
            for word in words
            for term in toxicity._hash_terms(TokenizedTexts(pa.array([word])))[0]
        )
        counts = Counter(term_ids[term] for term in terms if term in term_ids)
        feature_values = {}
        min_value = min(
            (1 + len(counts)) ** -0.5, toxicity.MAX_ORDINARY_TOTAL / (1 + len(counts))
        )
        for n, count in counts.items():
            length_norm = (1 + len(words) / toxicity.TYPICAL_WORDS) ** (
                0.75 * model.salience[n] - 1
            )
            feature_values[n] = max(
                model.salience[n] * math.sqrt(count) * length_norm, min_value
            )
        logit = fm.bias[0] + sum(
            fm.weights[n] * value for n, value in feature_values.items()
        )
        for (a, value_a), (b, value_b) in combinations(feature_values.items(), 2):
            logit += fm.factors[:, a] @ fm.factors[:, b] * value_a * value_b
        return 1 / (1 + math.exp(-logit))

    unseen = [
        "",
        "Snarg",
        generate_text("a", 60),
        f"{generate_text('b', 400)} blorf zorbians",
        "gribbles… quellites quellites",
    ]
    assert model.score(pa.array(unseen)) == pytest.approx(
        list(map(reference_score, unseen)), rel=1e-3
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    examples = [
        (n, generate_text(n, 40) + f" {INSULTS[n % 3]} snarg!" * (n % 4 == 0))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in examples] + [
        (None, 1),
        (1, None),
        (101, 1),
        (101, 0),
        (999, 1),
    ]
    labels_df = create_local_df(spark, labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity(
        documents(spark, examples + EDGE_CASE_ROWS), labels_df
    )
    toxic_suffix_row = (9, generate_text("late", 5000) + " “Snarg”, BLORF" * 20)
    scored_rows = toxicity.score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row]), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(EDGE_CASE_ROWS) + [1]
    assert all(0 <= row.score <= 1 and row.kept == "extra" for row in scored_rows)
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train_toxicity(
        documents(spark, []), create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert model.score(pa.array(["", "snarg"])).max() < 0.1


def test_held_out_toxicity_has_high_auc_and_few_false_positives(spark, sample_dir):
    scored_df = queries.document_toxicity(spark, sample_dir).filter("held_out")
    labeled_scores = values(
        scored_df.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"),
        "toxic",
        "score",
    )
    toxic, clean = (
        np.array([score for label, score in labeled_scores if label == target])
        for target in (1, 0)
    )
    assert np.mean(toxic[:, None] > clean) > 0.9 and np.mean(clean < 0.5) > 0.97


def test_held_out_toxicity_has_high_recall_with_large_training_set(spark, sample_dir):
    larger_dir = f"{sample_dir}/../sf0.1"
    scored_df = queries.document_toxicity(spark, larger_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{larger_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_text((lang, n), 60, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(40)
    ]
    rows += [(None, "aa"), ("123", None), ("?!", "never")]
    return language_id.train_language_id(
        create_local_df(spark, rows, "text string, lang string")
    )


def test_language_prediction_matches_softmax_of_mean_ngram_embedding(language_model):
    def hash_to_bucket(ngram):
        hashed = 1
        for character in ngram:
            hashed = (hashed + ord(character)) * int(GOLDEN_GAMMA) % 2**64
        return (hashed >> 64 - language_id.BUCKET_BITS) + 1

    texts = [
        "Ta",
        "tare, Schö!",
        generate_text(1, 300, LANGUAGE_SYLLABLES["bb"]),
        "ми tami ми",
    ]
    for text, language, score, _ in zip(
        texts, *language_model.predict(pa.array(texts)), strict=True
    ):
        words, sizes = [
            f"\0{word}\0" for word in re.findall(r"\w+", text.lower())
        ], range(1, language_id.MAX_NGRAM + 1)
        ngrams = [
            word[i : i + n]
            for word in words
            for n in sizes
            for i in range(len(word) - n + 1)
        ]
        mean = np.mean(
            [
                language_model.embeddings[:, hash_to_bucket(ngram)]
                for ngram in ngrams
                if ngram != "\0"
            ],
            axis=0,
        )
        scale, exponent, _ = language_model.calibration
        logits = (
            mean
            @ language_model.weights
            * scale
            * min(len(words), language_id.CALIBRATION_WORDS) ** exponent
        )
        assert language == language_model.languages[logits.argmax()]
        assert score == pytest.approx(1 / np.exp(logits - logits.max()).sum(), rel=1e-3)


def test_language_scores_are_calibrated_and_accepted_predictions_have_high_precision(
    language_model,
):
    labels = np.array([*LANGUAGE_SYLLABLES] * 500)
    texts = pa.array(
        [
            generate_text(n, 1 + n % 2, LANGUAGE_SYLLABLES[lang])
            for n, lang in enumerate(labels)
        ]
    )
    predicted, scores, rejected = language_model.predict(texts)
    assert abs(scores.mean() - np.mean(predicted == labels)) < 0.03
    assert np.mean((predicted == labels)[~rejected]) > 0.98 and rejected.mean() < 0.2


def test_rejects_unknown_script_and_predicts_dominant_language(language_model):
    mixed_text = f"{generate_text(1, 300, LANGUAGE_SYLLABLES['aa'])} {generate_text(2, 3000, LANGUAGE_SYLLABLES['cc'])}"
    predicted, _, rejected = language_model.predict(
        pa.array([generate_text(0, 80, "ሰላ ም ቀሊ ሞ"), mixed_text])
    )
    assert (
        rejected.tolist() == [True, False]
        and predicted[0] in LANGUAGE_SYLLABLES
        and predicted[1] == "cc"
    )


def test_language_id_handles_edge_case_rows(spark, language_model):
    predictions = language_id.identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (9, "12 34")]), language_model
    ).collect()
    assert [
        row.doc_id for row in predictions if row.lang_pred not in LANGUAGE_SYLLABLES
    ] == [1, 2, 3, 4, 9]
    assert {
        (row.score, row.rejected) for row in predictions if row.lang_pred == "und"
    } == {(0, True)}
    assert language_id.identify_languages(
        documents(spark, []), language_model
    ).isEmpty()


@pytest.mark.parametrize(("label", "expected"), [(None, "und"), ("aa", "aa")])
def test_language_id_trains_on_zero_or_one_labeled_example(spark, label, expected):
    model = language_id.train_language_id(
        create_local_df(spark, [("word", label)], "text string, lang string")
    )
    assert model.predict(pa.array(["other"]))[0].tolist() == [expected]


def test_held_out_language_id_has_high_accuracy(spark, sample_dir):
    labeled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )
