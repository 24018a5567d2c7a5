"""Test sketch estimates against exact results to verify their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from channelmart.operators import channels
from channelmart.operators import terms as term_operators
from channelmart.queries import analyses, shared_sql, terms
from tests.builders import message, posts, values, write_tables
from tests.comparison import connect


def run_exact_query(data_dir, query):
    return (
        connect(data_dir).sql(f"WITH {shared_sql.TERM_OCCURRENCES} {query}").fetchall()
    )


def test_distinct_terms_are_estimated_for_any_set_of_months(spark, data_dir, tmp_path):
    counts_sql = "count(*), count(DISTINCT term) FROM (SELECT term, strftime(day, '%Y-%m') AS month FROM term_uses)"
    expected = sorted(
        run_exact_query(
            data_dir,
            f"SELECT coalesce(month, 'all'), {counts_sql} GROUP BY ROLLUP (month)",
        )
    )
    estimates = values(terms.approx_term_count(spark, data_dir, str(tmp_path)))
    assert estimates == [
        (period, total, pytest.approx(distinct, rel=0.05, abs=2))
        for period, total, distinct in expected
    ]

    sketches_df = spark.read.parquet(str(next(tmp_path.glob("term_sketches/data/*"))))
    ((total, distinct),) = run_exact_query(
        data_dir, f"SELECT {counts_sql} WHERE month IN ('2025-05', '2025-06')"
    )
    merged_df = term_operators.merge_sketches(
        sketches_df.filter("period IN ('2025-05', '2025-06')")
    )
    assert values(merged_df) == [(total, pytest.approx(distinct, rel=0.05, abs=2))]


def test_empty_input_returns_only_overall_term_count(spark, tmp_path):
    empty_dir = write_tables(tmp_path)
    assert values(terms.approx_term_count(spark, empty_dir)) == [("all", 0, 0)]
    assert values(terms.approx_frequent_terms(spark, empty_dir)) == []
    assert values(analyses.approx_view_percentiles(spark, empty_dir)) == []


def test_frequent_term_estimates_are_within_error_bounds(spark, data_dir):
    counts = dict(
        run_exact_query(data_dir, "SELECT term, count(*) FROM term_uses GROUP BY term")
    )
    total = sum(counts.values())
    reported = values(terms.approx_frequent_terms(spark, data_dir))
    assert {term for term, _, _ in reported} >= {
        term for term, count in counts.items() if count > total / 1000
    }
    for term, estimate, reported_total in reported:
        assert (
            counts[term] >= total / 2000
            and abs(estimate - counts[term]) <= total / 2000
            and reported_total == total
        )


def test_frequent_terms_are_found_in_high_cardinality_input(spark):
    noise_texts = [" ".join(f"rare{n}x{k}" for k in range(950)) for n in range(120)]
    texts = [
        f"{noise} common" + " scarce" * (n % 3 == 0)
        for n, noise in enumerate(noise_texts)
    ]
    result_df = term_operators.frequent_terms(
        posts(spark, [message(n, message_text=text) for n, text in enumerate(texts)])
    )
    assert values(result_df) == [("common", pytest.approx(120, abs=57), 114_160)]


def test_view_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = dict(
        run_exact_query(
            data_dir,
            "SELECT channel_name, list(views ORDER BY views) FROM posts GROUP BY ROLLUP (1)",
        )
    )
    rows = values(analyses.approx_view_percentiles(spark, data_dir))
    assert {channel: count for channel, count, *_ in rows} == {
        channel: len(views) for channel, views in groups.items()
    }
    for channel, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(groups[channel], estimate) + 1,
                bisect_right(groups[channel], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_percentiles_are_accurate_when_group_exceeds_sketch_size(spark):
    size = 300_000
    permuted_df = spark.range(size).selectExpr(
        "'hot' AS channel_name", f"int(id * 7919 % {size}) + 1 AS views"
    )
    expected = [
        pytest.approx(quantile * size, abs=0.002 * size)
        for quantile in (0.5, 0.9, 0.99)
    ]
    assert values(channels.view_percentiles(permuted_df)) == [
        (None, size, *expected),
        ("hot", size, *expected),
    ]
