"""Test signatures, similarities and near-duplicate clusters against their definitions and all-pairs comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from channelmart.llm import joins, near_duplicates, queries
from channelmart.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from channelmart.llm.overlap_index import OverlapIndex
from channelmart.llm.probminhash import (
    WeightedSets,
    arrivals,
    probability_jaccard,
    signatures,
)
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, generate_text

REPETITIVE_TEXT = (
    f"{generate_text('verse', 40)} {' '.join([generate_text('refrain', 8)] * 12)}"
)
TEXTS = [
    "",
    "one",
    REPETITIVE_TEXT,
    edited(REPETITIVE_TEXT, 1, 6),
    generate_text("verse", 40),
    generate_text("long", 3000),
]


def reference_weights(text):
    words = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    ).items()
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pairs)
        for (a, b), n in pairs
        if a and b
    )


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(component_ids.items())


def reference_clusters(rows):
    """Cluster near-duplicates by comparing every pair of texts that share a shingle."""
    weights = {doc_id: reference_weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    candidates = [
        (a, b)
        for a, b in pairs
        if 4 * len(weights[a].keys() & weights[b].keys()) > len(weights[a])
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if reference_similarity(weights[a], weights[b]) > 0.8 - 1e-9
    ]
    return reference_components(weights, edges)


def test_probability_jaccard_matches_reference():
    sets = WeightedSets.of(pa.array(TEXTS), 5)
    for a, b in combinations(range(len(TEXTS)), 2):
        expected = reference_similarity(
            reference_weights(TEXTS[a]), reference_weights(TEXTS[b])
        )
        assert probability_jaccard(sets.one(a), sets.one(b)) == pytest.approx(expected)


def test_early_stopping_does_not_change_signature():
    sets = WeightedSets.of(pa.array(TEXTS[1:]), 5)
    for i, signature in enumerate(signatures(sets, 16)):
        hashes, weights = sets.one(i)
        gaps, registers = arrivals(hashes, np.arange(300), 16)
        arrival_times = gaps.cumsum(axis=0) / weights
        earliest_indices = [
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
            for register in range(16)
        ]
        assert signature.tolist() == hashes[earliest_indices].tolist()


def test_register_match_rate_approximates_similarity():
    sets = WeightedSets.of(pa.array(TEXTS), 5)
    signature_matrix = signatures(sets, 8000)
    for other in (3, 4):
        similarity = probability_jaccard(sets.one(2), sets.one(other))
        assert np.mean(signature_matrix[2] == signature_matrix[other]) == pytest.approx(
            similarity, abs=0.02
        )


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_clusters_match_connected_components(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(20)] + [(n, 1000) for n in range(1001, 1200)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(100)]
    result_df = joins.classes_of(
        create_local_df(spark, edges, "a long, b long"), links_per_task
    )
    assert values(result_df) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_clusters_match_brute_force_when_pivots_are_insufficient(spark, monkeypatch):
    rng = random.Random(2)
    original = generate_text("original", 200)
    boilerplate = generate_text("notice", 100)
    passages = [generate_text(("passage", n), 30) for n in range(14)]
    story_words = generate_text("story", 500).split()
    texts = [edited(original, n, n % 7) for n in range(60)]
    texts += [f"{boilerplate} {generate_text(n, 5 + n)}" for n in range(50)]
    texts += [
        " ".join(story_words[i : i + 104])
        for i in (*range(0, 200, 11), *range(210, 390, 12))
    ]
    texts += [" ".join(sorted(rng.sample(passages, 11))) for _ in range(50)]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("edge", 67),
        generate_text("edge", 67).upper() + "!",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    calls = []
    original_compare = near_duplicates._compare_in_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_compare_in_tiles",
        lambda *args: calls.append(1) or original_compare(*args),
    )

    result_df = find_near_duplicates(documents(spark, rows), tile_bytes=30_000)
    assert values(result_df, "doc_id", "class_id") == reference_clusters(rows)
    assert calls


def make_templated_ads(count, values_per_slot):
    """Generate synthetic ads from a 300-word template in which every 25th word is a randomly filled slot."""
    rng = random.Random(count)
    words = generate_text("advert", 300).split()
    return [
        " ".join(
            f"v{rng.randrange(values_per_slot)}" if i % 25 == 12 else word
            for i, word in enumerate(words)
        )
        for _ in range(count)
    ]


def test_overlap_index_counts_shared_shingles():
    sets = WeightedSets.of(pa.array([*make_templated_ads(30, 2), *TEXTS]), 5)
    shingle_sets = [set(sets.one(i)[0]) for i in range(36)]
    indexed_ids = np.arange(5, 34)
    index = OverlapIndex(sets, indexed_ids)
    for i, shingles in enumerate(shingle_sets):
        assert index.shared_with(i).tolist() == [
            len(shingles & shingle_sets[other]) for other in indexed_ids
        ]


def test_templated_texts_cluster_correctly_without_per_band_replication(
    spark, monkeypatch
):
    rows = list(enumerate(make_templated_ads(250, 12)))
    placements = []
    original_place = near_duplicates._place_in_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_place_in_tiles",
        lambda *args: placements.append(original_place(*args)) or placements[-1],
    )
    actual = values(find_near_duplicates(documents(spark, rows)), "doc_id", "class_id")
    assert actual == reference_clusters(rows) and any(
        doc_id != class_id for doc_id, class_id in actual
    )
    assert placements[0].agg(F.sum(F.size("places"))).first()[0] < 7 * len(rows)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, "?!"),
            (10, edited(EDGE_CASE_ROWS[5][1], 0, 100)),
            (None, None),
        ],
    )
    duplicate_of = {2: 1, 9: 4, 10: 6}
    doc_ids = values(docs_df, "doc_id")
    assert values(find_near_duplicates(docs_df)) == [
        (n, duplicate_of.get(n, n), n not in duplicate_of) for n in doc_ids
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        None,
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        2**63 - 1,
    ]


def test_empty_input_has_no_clusters_and_invalid_threshold_raises(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, []), Similarity(threshold=0))


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert values(
        queries.near_duplicate_classes(spark, sample_dir), "doc_id", "class_id"
    ) == reference_clusters(rows)
