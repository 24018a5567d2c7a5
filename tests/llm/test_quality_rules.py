"""Test the quality filter cascade against reference metrics. The low-quality texts are synthetic."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from channelmart.llm import queries
from channelmart.llm.quality_rules import (
    MEASURES,
    RULES,
    Estimates,
    Rule,
    Text,
    apply_quality_rules,
    estimate_rules,
    order_rules,
)
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(st.text("ab#é💊 \n\t\r\x0b\x1c\u00a0", max_size=60))
def test_metrics_match_reference(text):
    assert tuple(
        getattr(Text(text.encode()), name) for name in MEASURES
    ) == reference_metrics(text)


def test_each_rule_rejects_targeted_text_and_accepts_clean_text():
    clean_text = generate_text(1, 80)
    bad_text_by_rule = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nagain" * 5,
        "dominant_word": clean_text.replace(" ", " and "),
        "symbols": clean_text.replace(" ", "# "),
        "word_length": " ".join(word * 4 for word in clean_text.split()),
        "upper_case": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1080))),
        "teaser_lines": clean_text.replace("a ", "a...\n"),
    }
    for rule in RULES:
        assert rule.rejects(Text(bad_text_by_rule[rule.name].encode())), rule.name
        assert not rule.rejects(Text(generate_text(1, 50).encode())), rule.name


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cost = {"cheap": 10, "overlapping": 12, "costly": 100, "idle": 5}
    outcomes = {
        frozenset({"cheap", "overlapping"}): 50,
        frozenset({"costly"}): 80,
        frozenset(): 900,
    }
    ordered_rules = order_rules(
        [Rule(name, bool) for name in cost], Estimates(cost, outcomes)
    )
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "costly",
        "idle",
        "overlapping",
    ]


def test_expensive_rule_has_higher_estimated_cost_and_runs_last(spark):
    rules = [
        Rule("costly", lambda text: sum(range(100_000)) > 0),
        Rule("cheap", lambda text: text.utf8 != b"last"),
    ]
    docs_df = documents(spark, [*enumerate("abcdefghi"), (9, "last")])
    estimates = estimate_rules(docs_df, rules)
    assert estimates.cost["costly"] > 5 * estimates.cost["cheap"]
    assert estimates.outcomes == {
        frozenset({"costly", "cheap"}): 9,
        frozenset({"costly"}): 1,
    }
    assert values(apply_quality_rules(docs_df, rules), "rejected_by") == [
        "cheap"
    ] * 9 + ["costly"]


def test_computes_metrics_and_kept_flag_for_edge_case_rows(spark):
    results = apply_quality_rules(
        documents(spark, EDGE_CASE_ROWS), measures=MEASURES
    ).collect()
    assert [(row.doc_id, *(row[name] for name in MEASURES)) for row in results] == [
        (doc_id, *reference_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [row.kept for row in results] == [row.n_words >= 50 for row in results]
    assert {row.score for row in results} == {"extra"}
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_rejects_low_quality_sample_documents_and_keeps_the_rest(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = queries.document_quality(spark, sample_dir).join(labels_df, "doc_id")
    outcomes = Counter(values(labeled_df, "quality", "base_failed", "kept"))
    assert set(outcomes) == {
        (0, False, False),
        (0, True, False),
        (1, True, False),
        (1, False, True),
    }
