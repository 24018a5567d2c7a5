"""Test importance resampling against a pure-Python reference, and rank selection against sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from channelmart.llm import queries, selection
from channelmart.llm.resampling import (
    SamplingConfig,
    FeatureConfig,
    get_sampled_documents,
    resample,
)
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

RESULT = "doc_id", "n_features", "weight", "score", "rank"
TARGET_DOCS = [(n, generate_text(n, 80, "zo zu xi qa")) for n in range(20)] + [
    (20, None)
]


def reference_resample(
    rows, target, sampling=SamplingConfig(), features=FeatureConfig()
):
    def tokenize_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize_words(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, features.max_words + 1)
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]

    src_counts, tgt_counts = (
        Counter(bucket for _, text in corpus for bucket in hash_ngrams(text))
        for corpus in (rows, target)
    )
    src_total = src_counts.total() + features.buckets
    tgt_total = tgt_counts.total() + features.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (tgt_counts[bucket] + 1)
                * src_total
                / ((src_counts[bucket] + 1) * tgt_total)
            )
        )
        for bucket in src_counts
    }
    results, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        id_hash = int(
            hashlib.sha256(f"{sampling.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        weight = sum(map(log_ratios.get, buckets))
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append(
            [
                doc_id,
                len(buckets),
                weight,
                None if doc_id is None else weight + noise,
                None,
            ]
        )
        if doc_id is not None and len(tokenize_words(text)) >= sampling.min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda result: (-result[3], result[0]))
    for rank, result in enumerate(
        eligible[: len(eligible) * sampling.percent // 100], start=1
    ):
        result[4] = rank
    return Counter(map(tuple, results))


def test_selection_matches_sorting_and_prunes_at_least_a_quarter_per_round(
    spark, monkeypatch
):
    rng = random.Random(1)
    # Sorted input maximises the spread of the per-chunk medians. A third of the keys are identical.
    keys = sorted(
        [(rng.randrange(-9, 9), rng.randrange(-(2**63), 2**63)) for _ in range(400)]
        + [(0, 0)] * 200
    )
    df = create_local_df(spark, keys, "a long, b long").coalesce(2)
    sizes = []
    weighted_median = selection.weighted_median
    monkeypatch.setattr(selection, "KEYS_PER_PART", 50)
    monkeypatch.setattr(
        selection,
        "weighted_median",
        lambda medians: sizes.append(selection._total_size(medians))
        or weighted_median(medians),
    )
    for rank in (1, 77, 300, 600):
        sizes.clear()
        assert selection.key_at_rank(df, rank) == keys[rank - 1]
        assert all(
            4 * size <= 3 * prev_size
            for prev_size, size in zip(sizes, sizes[1:], strict=False)
        )
    with pytest.raises(ValueError, match="no rank 601"):
        selection.key_at_rank(df, 601)


def test_edge_case_rows_with_bigrams_match_reference(spark):
    sampling = SamplingConfig(percent=60, min_words=1, seed=7)
    features = FeatureConfig(max_words=2, buckets=97)
    result_df = resample(
        documents(spark, EDGE_CASE_ROWS),
        documents(spark, TARGET_DOCS),
        sampling,
        features,
    )
    assert Counter(values(result_df, *RESULT)) == reference_resample(
        EDGE_CASE_ROWS, TARGET_DOCS, sampling, features
    )


def test_duplicates_at_cutoff_do_not_exceed_sample_size(spark):
    result_df = resample(
        documents(spark, [(1, generate_text("copy", 30))] * 30), documents(spark, [])
    )
    assert values(result_df, "rank") == [None] * 27 + [1, 2, 3]


def test_score_ties_are_broken_by_smaller_id(spark):
    rows = [(n, "") for n in range(400)]
    sampling = SamplingConfig(percent=50, min_words=0)
    actual = values(
        resample(documents(spark, rows), documents(spark, TARGET_DOCS), sampling),
        *RESULT,
    )
    assert len({score for *_, score, rank in actual if rank}) < 200
    assert Counter(actual) == reference_resample(rows, TARGET_DOCS, sampling)


def test_documents_similar_to_target_are_sampled_with_all_columns(spark):
    corpus_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_text(-n, 40)
                    if n % 10
                    else generate_text(-n, 40, "zo zu xi qa")
                ),
            )
            for n in range(1, 61)
        ],
    )
    sampled_df = get_sampled_documents(
        corpus_df, resample(corpus_df, documents(spark, TARGET_DOCS))
    )
    assert sampled_df.columns == corpus_df.columns and values(sampled_df, "doc_id") == [
        10,
        20,
        30,
        40,
        50,
        60,
    ]


def test_empty_or_tiny_corpus_samples_nothing_and_invalid_percent_raises(spark):
    assert resample(documents(spark, []), documents(spark, TARGET_DOCS)).isEmpty()
    assert (
        values(
            resample(documents(spark, TARGET_DOCS[:9]), documents(spark, TARGET_DOCS)),
            "rank",
        )
        == [None] * 9
    )
    with pytest.raises(ValueError, match="percent"):
        resample(
            documents(spark, []), documents(spark, []), SamplingConfig(percent=101)
        )


def test_resampling_sample_corpus_matches_reference(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    target = values(
        spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "item_id", "text"
    )
    assert Counter(
        values(queries.resampled_documents(spark, sample_dir))
    ) == reference_resample(rows, target)
