"""Match a table of keyword searches against posts, at a cost that does not grow with non-matching searches.

Each keyword is assigned an *anchor*: a byte n-gram of its literal part that few other keywords contain. As posts are
scanned, the n-grams at each text position are hash-joined to the anchors. Only the resulting candidate keywords are
checked for an exact match. Searches stay in DataFrames on the cluster, and posts are never shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.wildcards import pattern_columns
from channelmart.operators import skew
from channelmart.sources.scratch import materialize

# Each size in use costs one lookup per byte of text. A keyword uses the largest size that fits its literal part.
ANCHOR_SIZES = (0, 1, 2, 4, 8)


def match_keywords(
    posts: DataFrame, text: Column, searches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a row of ``request_id`` and the post's ``columns`` for each search whose keyword matches its ``text``.

    ``searches`` has ``request_id``, ``keyword`` and ``scope`` (a channel name, or an empty string for all channels).
    Searches are broadcast, so above ``MAX_BROADCAST_BYTES`` (about 200,000 searches) they are split across scans.
    """
    anchored = materialize(
        _with_anchors(searches.withColumns(pattern_columns(F.col("keyword"))))
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", "keyword", "scope", "literal", "regex"))
        + 4 * skew.ROW_OVERHEAD_BYTES
    )
    total_bytes, sizes = anchored.agg(F.sum(row_bytes), F.collect_set("size")).first()
    n_scans = math.ceil((total_bytes or 1) / skew.MAX_BROADCAST_BYTES)
    ngrams = _explode_ngrams(posts, text, columns, sizes or [0])
    scan = F.pmod(F.xxhash64("request_id"), F.lit(n_scans))
    return reduce(
        DataFrame.union,
        [_match(ngrams, anchored.filter(scan == n), columns) for n in range(n_scans)],
    )


def _with_anchors(searches: DataFrame) -> DataFrame:
    """Add ``anchor`` and its ``size``. The anchor is the literal's n-gram that occurs in the fewest literals."""
    content = F.col("literal").cast("binary")
    size = F.col("size")
    anchor_size = F.array_max(
        F.filter(F.lit(list(ANCHOR_SIZES)), lambda n: n <= F.length(content))
    )
    ngrams = F.transform(
        F.sequence(F.lit(1), F.length(content) - size + 1),
        lambda pos: F.substr(content, pos, size),
    )
    literals = searches.select("literal").distinct().withColumn("size", anchor_size)
    candidates = literals.withColumn("anchor", F.explode(F.array_distinct(ngrams)))
    rarest = F.min(F.struct("count", F.xxhash64("anchor", "literal"), "anchor"))[
        "anchor"
    ].alias("anchor")
    anchors = (
        candidates.join(candidates.groupBy("anchor").count(), "anchor")
        .groupBy("literal", "size")
        .agg(rarest)
    )
    return searches.join(anchors, "literal")


def _explode_ngrams(
    posts: DataFrame, text: Column, columns: Sequence[str], sizes: list[int]
) -> DataFrame:
    """Emit one row per byte position and anchor size. The rows exist only inside the scan's codegen loop."""
    texts = posts.select(
        *columns,
        F.col("channel_name").alias("channel"),
        text.cast("binary").alias("content")
    )
    positions = texts.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.greatest(F.length("content"), F.lit(1))))
    )
    spans = positions.withColumn("size", F.explode(F.lit(sorted(sizes)))).filter(
        "size > 0 OR at = 1"
    )
    return spans.withColumn(
        "gram", F.xxhash64(F.substr("content", "at", "size"), "size")
    )


def _match(ngrams: DataFrame, searches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Match each distinct keyword once, then join to the requests scoped to the post's channel or to all channels."""
    keywords = searches.select(
        "keyword",
        "literal",
        "regex",
        "anchor",
        F.xxhash64("anchor", "size").alias("gram"),
    )
    text = F.col("content").cast("string")
    size = F.col("size")
    is_first_hit = (size == 0) | ~F.contains(
        F.substr("content", F.lit(1), F.col("at") + size - 2), F.col("anchor")
    )
    is_match = text.contains(F.col("literal")) & (
        F.isnull("regex") | F.regexp_like(text, F.col("regex"))
    )
    matches = ngrams.join(F.broadcast(keywords.distinct()), "gram").filter(
        F.when(is_first_hit, is_match)
    )
    scoped = matches.withColumn(
        "scope", F.explode(F.array_distinct(F.array(F.lit(""), "channel")))
    )
    requests = F.broadcast(searches.select("keyword", "scope", "request_id"))
    return scoped.join(requests, ["keyword", "scope"]).select("request_id", *columns)
