"""Term frequency, trend and relevance queries over post text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators import search, terms
from channelmart.queries import inputs
from channelmart.queries import shared_sql as sql
from channelmart.sources.scratch import resolve_output_folder
from channelmart.sources.tables import publish


def term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-term statistics so that any product can be looked up without rescanning the posts."""
    statistics = terms.term_statistics(inputs.posts(spark, data_dir, spread=True))
    return publish(
        statistics, f"{resolve_output_folder(spark, output_dir)}/term_statistics"
    )


TERM_STATISTICS_SQL = f"""
WITH {sql.TERM_OCCURRENCES}
SELECT term, count(*) AS occurrences, count(DISTINCT (message_id, channel_name)) AS post_count,
    count(DISTINCT message_id) AS mention_count, count(DISTINCT channel_name) AS channel_count,
    sum(views)::BIGINT AS total_views, sum(forwards)::BIGINT AS total_forwards,
    min(message_timestamp) AS first_seen, max(message_timestamp) AS last_seen
FROM term_uses GROUP BY term"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products and terms by week-over-week growth."""
    return terms.trending(inputs.posts(spark, data_dir, spread=True))


TRENDING_TERMS_SQL = f"""
WITH {sql.TERM_OCCURRENCES}, weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, term, count(DISTINCT (message_id, channel_name)) AS post_count
    FROM term_uses GROUP BY ALL),
compared AS (
    SELECT w.*, coalesce(p.post_count, 0) AS previous_count, (w.post_count + 1) / (previous_count + 1) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.term = w.term AND p.week_start = w.week_start - 7)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, post_count DESC, term))::INT AS term_rank,
    term, post_count, previous_count, growth
FROM compared WHERE post_count >= 3 AND post_count > previous_count QUALIFY term_rank <= 10"""


def ranked_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "zelvarin syrup children",
    limit: int = search.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top posts for a multi-word query, ranked by BM25 relevance instead of date."""
    return search.rank_by_relevance(
        inputs.posts(spark, data_dir, spread=True), query, limit
    )


RANKED_SEARCH_SQL = rf"""
WITH {sql.POSTS}, worded AS (
    SELECT message_id, channel_name, regexp_extract_all(lower(message_text), '[\pL\pM\pN]+') AS words,
        len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS total
    FROM posts),
uses AS (
    SELECT message_id, channel_name, relative_length, total, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT * EXCLUDE words, unnest(words) AS word FROM worded)
    WHERE word IN ('zelvarin', 'syrup', 'children') GROUP BY message_id, channel_name, relative_length, total, word)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, channel_name, message_id))::INT AS hit_rank, *
FROM (SELECT message_id, channel_name, count(*)::INT AS matched_words,
        sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM uses GROUP BY ALL)
QUALIFY hit_rank <= 20"""


def approx_term_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct term counts per month and overall, from monthly sketches that are stored for reuse."""
    sketches = terms.monthly_sketches(inputs.posts(spark, data_dir, spread=True))
    published = publish(
        sketches, f"{resolve_output_folder(spark, output_dir)}/term_sketches"
    )
    overall_count = terms.merge_sketches(published).withColumn("period", F.lit("all"))
    return terms.merge_sketches(published, "period").unionByName(overall_count)


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the most frequent terms (heavy hitters) with estimated counts, without counting every term."""
    return terms.frequent_terms(inputs.posts(spark, data_dir, spread=True), min_share)
