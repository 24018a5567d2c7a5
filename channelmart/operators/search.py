"""Keyword search over posts: single queries, batched saved searches and relevance ranking."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.errors import require_between
from channelmart.functions import text, wildcards
from channelmart.operators.keyword_join import match_keywords
from channelmart.operators.skew import SkewAwareLookup, top_rows, top_with_count
from channelmart.schemas import POST_KEY
from channelmart.sources.scratch import materialize

DEFAULT_LIMIT = 20
MAX_LIMIT = 100
EXCERPT_LENGTH = 500

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

_RANKING_COLUMNS = (*POST_KEY, "message_timestamp")
_IS_DESCENDING = {"message_timestamp": True, "channel_name": False, "message_id": False}


def filter_matching_posts(
    posts: DataFrame, query: str, channel_name: str | None = None
) -> DataFrame:
    """Return posts whose full text contains ``query``, ignoring case; see ``wildcards``. Defaults to all channels."""
    if not query:
        raise ValueError("query must not be empty")
    scoped_posts = (
        posts.filter(F.col("channel_name") == channel_name) if channel_name else posts
    )
    return scoped_posts.filter(
        wildcards.contains_pattern(query.lower()).matches(_lowered_text())
    )


def latest_matches(matches: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest matching posts, each with ``hit_rank`` and a text excerpt."""
    require_between("limit", limit, 1, MAX_LIMIT)
    return top_rows(_to_search_hits(matches), _newest_first(), limit, "hit_rank")


def latest_matches_with_total(
    matches: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Like ``latest_matches``, but add the total match count as ``total_found`` in the same scan."""
    require_between("limit", limit, 1, MAX_LIMIT)
    hits = _to_search_hits(matches)
    request_hits = hits.withColumn("request_id", F.lit(0))
    ranked = top_with_count(
        request_hits, ["request_id"], _IS_DESCENDING, limit, "hit_rank", "total_found"
    )
    return ranked.select("hit_rank", *hits.columns, "total_found")


def count_matches(matches: DataFrame) -> DataFrame:
    return matches.agg(F.count("*").alias("total_found"))


def match_searches(
    posts: DataFrame, searches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``request_id`` and the post's ``columns`` for each matching (search, post) pair.

    ``searches`` has ``request_id``, ``search_text`` and an optional ``channel_name``. All searches share one scan of
    the posts; see ``keyword_join``.
    """
    return match_keywords(
        posts, _lowered_text(), searches.select("request_id", *_criteria()), columns
    )


def run_searches(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the latest ``row_limit`` matches for each search, with ``total_found``.

    Searches are deduplicated, then matched, counted and ranked in one scan. Each task keeps only its latest matches,
    so even a search that matches every post shuffles and materializes few rows. Message text is joined back last,
    for the top hits only.
    """
    criteria = ["keyword", "scope"]
    requests = searches.select("request_id", "row_limit", *_criteria())
    unique_searches = requests.groupBy(*criteria).agg(
        F.min("request_id").alias("request_id")
    )
    matches = match_keywords(posts, _lowered_text(), unique_searches, _RANKING_COLUMNS)
    ranked = top_with_count(
        matches, ["request_id"], _IS_DESCENDING, MAX_LIMIT, "hit_rank", "total_found"
    )
    request_hits = (
        ranked.join(unique_searches, "request_id")
        .drop("request_id")
        .join(requests, criteria)
    )
    hits = request_hits.filter(F.col("hit_rank") <= F.col("row_limit"))
    hits_with_text = SkewAwareLookup(hits, POST_KEY).join_to(
        posts.select(*POST_KEY, "message_text")
    )
    return hits_with_text.select(
        "request_id",
        "hit_rank",
        *POST_KEY,
        "message_timestamp",
        _excerpt(),
        "total_found",
    )


def rank_by_relevance(
    posts: DataFrame, query: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the posts most relevant to ``query``, ranked by BM25 score.

    Message text is scanned once into a narrow table of document lengths and term frequencies, which is used for
    both the corpus statistics and the scores.
    """
    require_between("limit", limit, 1, MAX_LIMIT)
    query_terms = (
        posts.sparkSession.range(0, 1, 1, 1)
        .select(F.array_distinct(text.words(F.lit(query))))
        .first()[0]
    )
    if not query_terms:
        raise ValueError("query must hold at least one word")
    tf_cols = [f"uses_{i}" for i in range(len(query_terms))]
    length = F.size("words")
    term_freqs = materialize(
        posts.withColumn("words", text.words(F.col("message_text"))).select(
            *POST_KEY,
            length.alias("length"),
            *[
                (length - F.size(F.array_remove("words", term))).alias(name)
                for term, name in zip(query_terms, tf_cols)
            ],
        )
    )
    has_terms = [F.col(name) > 0 for name in tf_cols]
    n_docs, avg_length, *doc_freqs = term_freqs.agg(
        F.count("*"), F.avg("length"), *map(F.count_if, has_terms)
    ).first()

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / (avg_length or 1))
    term_scores = [
        F.log1p(F.lit((n_docs - n + 0.5) / (n + 0.5)))
        * (BM25_K1 + 1)
        * F.col(name)
        / (F.col(name) + length_norm)
        for name, n in zip(tf_cols, doc_freqs)
    ]
    scored = term_freqs.filter(reduce(or_, has_terms)).select(
        *POST_KEY,
        reduce(add, [has_term.cast("int") for has_term in has_terms]).alias(
            "matched_words"
        ),
        reduce(add, term_scores).alias("score"),
    )
    return top_rows(
        scored,
        [F.round("score", 9).desc(), "channel_name", "message_id"],
        limit,
        "hit_rank",
    )


def _to_search_hits(matches: DataFrame) -> DataFrame:
    return matches.select(
        *POST_KEY, "message_timestamp", _excerpt(), "views", "forwards", "has_image"
    )


def _criteria() -> list[Column]:
    """Return a search's ``keyword`` and ``scope`` columns; an empty scope means all channels."""
    return [
        F.lower("search_text").alias("keyword"),
        F.coalesce("channel_name", F.lit("")).alias("scope"),
    ]


def _lowered_text() -> Column:
    return F.lower(F.coalesce("message_text", F.lit("")))


def _excerpt() -> Column:
    return F.substring("message_text", 1, EXCERPT_LENGTH).alias("message_text")


def _newest_first() -> list[Column]:
    return [
        F.desc(name) if is_descending else F.asc(name)
        for name, is_descending in _IS_DESCENDING.items()
    ]
