"""Test rule-based and vocabulary-based filtering on synthetic URLs."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmart.llm import queries, url_filter
from channelmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRuleIndex,
    UrlRule,
    UrlVocabulary,
    filter_urls,
)
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import with_conflicting_columns

URL_CASES = [
    (
        "https://WWW.Example.ORG/en/19?a=1",
        "www.example.org",
        "/en/19",
        "example.org/en/1",
        BLOCK,
    ),
    ("https://example.org/en/2#/es/", "example.org", "/en/2", "org/", ALLOW),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
    (
        "https://casino.example.com/fr/1",
        "casino.example.com",
        "/fr/1",
        "com/fr/",
        ALLOW,
    ),
    ("http://example.com/DE/", "example.com", "/DE/", None, ALLOW),
    (
        "http://casino.example.org?to=http://a.org/",
        "casino.example.org",
        "",
        None,
        BLOCK,
    ),
    ("x://É.com/de/\n", "É.com", "/de/\n", "com/de/", BLOCK),
    ("https://" + "a." * 50_000 + "org/", "a." * 50_000 + "org", "/", "org/", ALLOW),
    ("example.org/free-bets", "", "", None, BLOCK),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_applies_longest_matching_rule_with_vocabulary_fallback(spark):
    pages_df = with_conflicting_columns(
        create_local_df(spark, [row[:1] for row in URL_CASES], "url string")
    )
    result_df = filter_urls(pages_df, queries.URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, result_df.collect())) == URL_CASES
    assert filter_urls(pages_df.limit(0)).isEmpty()


def test_block_rule_takes_precedence_at_equal_length():
    rules = [UrlRule(ALLOW, "a.net", "/"), UrlRule(BLOCK, "net", "/x/")]
    assert (
        UrlRuleIndex(rules).find("a.net", "/x/")
        == UrlRuleIndex(rules[::-1]).find("a.net", "/x/")
        == rules[1]
    )


@pytest.mark.parametrize(
    ("location", "parameters", "is_rejected"),
    [
        ("Casino24.example", "", True),
        ("example/c%61sino", "", True),
        ("example/payday_loans", "", True),
        ("example/specialist", "", False),
        ("essex.example/alphabets", "", False),
        ("example/adult-education", "?ref=x", False),
        ("example/poker/poker/poker", "", False),
        ("example/free-download", "", False),
        ("cheap-pills.example", "", True),
    ],
)
def test_rejects_url_with_one_strict_or_multiple_soft_terms(
    location, parameters, is_rejected
):
    vocabulary = UrlVocabulary()
    assert vocabulary.rejects(vocabulary.search(location, parameters)) == is_rejected


@settings(deadline=None, max_examples=300)
@given(st.text("ab1-/", max_size=20))
def test_vocabulary_search_matches_whole_words(location):
    words = set(re.findall("[ab]+|1+", location))
    hits = UrlVocabulary(
        strict=["aba"], soft={"a": 1, "ab": 2, "ba": 4, "1": 8}
    ).search(location)
    assert (hits.strict_terms, hits.soft_terms) == (
        sorted(words & {"aba"}),
        sorted(words & {"a", "ab", "ba", "1"}),
    )
    assert UrlVocabulary(strict=[], soft={}).search(location) == ([], [], 0)


def reference_url_decision(url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.lower()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
        return host, path, rule.name, rule.verdict
    words = f" {' '.join(re.findall(r'[0-9]+|[^\W0-9_]+', host + path.lower()))} "
    weights = [
        weight for term, weight in url_filter.SOFT_TERMS.items() if f" {term} " in words
    ]
    is_blocked = (
        any(f" {term} " in words for term in url_filter.STRICT_TERMS)
        or sum(weights) >= 1.5
    )
    return host, path, None, BLOCK if is_blocked else ALLOW


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    pages = values(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "url")
    expected = [(page_id, *reference_url_decision(url)) for page_id, url in pages]
    assert values(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    assert set(values(result_df.filter("rule IS NULL"), "verdict")) == {ALLOW, BLOCK}
