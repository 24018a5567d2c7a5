"""Test the prefix-filtered decontamination join against brute-force n-gram matching."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from channelmart.llm import queries
from channelmart.llm.decontamination import find_contamination
from channelmart.operators import skew
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[i : i + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    return ngram_index


def reference_overlap(text, ngram_index, match_fn=None):
    """Return the word count, matched word count and sorted IDs of the matched benchmark items.

    ``match_fn`` maps a span of words to the indexed n-grams it matches. The default is exact matching.
    """
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for i in range(len(words) - length + 1):
            span = words[i : i + length]
            for ngram in match_fn(span) if match_fn else {span} & ngram_index.keys():
                matched_positions.update(range(i, i + length))
                item_ids |= ngram_index[ngram]
    return len(words), len(matched_positions), sorted(item_ids)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("containment", "broadcast_bytes"), [(1.0, 0), (0.6, skew.MAX_BROADCAST_BYTES)]
)
def test_matches_brute_force_on_random_small_vocabulary_texts(
    spark, monkeypatch, containment, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_text(num_words):
        return " ".join(rng.choices(["a", "B", "b,", "é", "É", "7"], k=num_words))

    items = [(n, make_text(2 + n % 11)) for n in range(12)]
    rows = [(n, make_text(n % 40)) for n in range(200)]
    ngram_index = build_ngram_index(items, 6)

    def find_matches(span):
        for ngram in (ngram for ngram in ngram_index if len(ngram) == len(span)):
            bigram_matches = [
                ngram[i : i + 2] == span[i : i + 2] for i in range(len(ngram) - 1)
            ]
            if sum(bigram_matches) >= math.ceil(
                containment * len(bigram_matches) - 1e-9
            ):
                yield ngram

    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 6, 2, containment
    )
    expected = [
        (doc_id, *reference_overlap(text, ngram_index, find_matches))
        for doc_id, text in rows
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text_suffix = " ".join(EDGE_CASE_ROWS[5][1].split()[-12:])
    items = [
        (10, long_text_suffix),
        (9, long_text_suffix.upper()),
        (9, generate_text("twice", 10)),
        (None, "ENDOFTEXT"),
        (3, None),
    ]
    items += [(4, "?!"), (5, generate_text("no id", 9) + " different")]
    result_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, items)
    )
    rows = values(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    expected = [
        (doc_id, *reference_overlap(text, build_ngram_index(items, 10)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert values(result_df.filter("contaminated"), "doc_id", "spans", "item_ids") == [
        (5, [(3, 4)], [""]),
        (6, [(59_988, 60_000)], ["10", "9"]),
        *[(8, [(0, 10)], ["9"])] * 2,
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert values(
        find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    ) == [(1, 1, 0, [], [], False)]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()


def test_sample_corpus_overlap_matches_brute_force(spark, sample_dir):
    ngram_index = build_ngram_index(
        values(spark.read.parquet(f"{sample_dir}/benchmark.parquet")), 10
    )
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        num_words, num_matched, item_ids = reference_overlap(text, ngram_index)
        expected.append(
            (
                doc_id,
                num_words,
                num_matched,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                num_matched > 0,
            )
        )
    assert values(queries.benchmark_overlap(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)
