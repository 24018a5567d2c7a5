"""Test batched keyword search against a reference that runs one regex per search. The texts are synthetic."""

import random
import re

from channelmart.operators import search, skew
from channelmart.sources.datasets import create_local_df
from channelmart.sources.scratch import materialize
from tests.builders import values
from tests.comparison import physical_plan

POST_SCHEMA = "message_id LONG, channel_name STRING, message_text STRING"
SEARCH_SCHEMA = "request_id LONG, channel_name STRING, search_text STRING"


def reference_matches(posts, searches):
    matches = []
    for request_id, channel_filter, keyword in searches:
        tokens = re.findall(r"(?s)\\.|.", f"%{keyword.lower()}%")
        fullmatch = re.compile(
            "(?s)"
            + "".join({"%": ".*", "_": "."}.get(t) or re.escape(t[-1]) for t in tokens)
        ).fullmatch
        matches += [
            (request_id, n)
            for n, channel, text in posts
            if (channel_filter or channel) == channel
            and fullmatch((text or "").lower())
        ]
    return matches


def test_batched_search_matches_reference_for_wildcards_escapes_and_channel_filters(
    spark,
):
    rng = random.Random(3)

    def generate_rows(count, alphabet, lengths, channels):
        texts = (
            "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)
        )
        return [(n, rng.choice(channels), text) for n, text in enumerate(texts)]

    posts = [
        *generate_rows(200, "aaA.%_\\💊\ne$", range(14), ["x", "y", ""]),
        (200, "x", None),
    ]
    searches = generate_rows(500, "aaA.%_\\💊E$", range(1, 6), [None, None, "", "x"])
    tables = create_local_df(spark, posts, POST_SCHEMA), create_local_df(
        spark, searches, SEARCH_SCHEMA
    )
    result = search.match_searches(*tables, ["message_id"])
    assert values(result) == reference_matches(posts, searches)


def test_ten_thousand_searches_share_one_scan_and_are_not_inlined_in_plan(spark):
    posts = [
        (n, "x", f"Buy item{n * 37}x now, item{n * 37}x or item{n}x")
        for n in range(100)
    ]
    searches = [
        (n, None, f"item{n}x" if n % 3 else f"b_y%item{n}x") for n in range(10_000)
    ]
    posts_df = materialize(create_local_df(spark, posts, POST_SCHEMA))
    result = search.match_searches(
        posts_df, create_local_df(spark, searches, SEARCH_SCHEMA), ["message_id"]
    )
    plan = physical_plan(result)
    assert len(re.findall("ReadSchema.*message_text", plan)) == 1 and "item" not in plan
    assert values(result) == reference_matches(posts, searches)


def test_top_with_count_returns_top_rows_and_group_sizes(spark):
    df = spark.range(0, 3000, 1, 7).selectExpr(
        "id", "if(id % 3 > 0, id % 1400, -1) AS key"
    )
    groups = {}
    for row_id, key in reversed(values(df)):
        groups.setdefault(key, []).append(row_id)
    expected = [
        (key, rank, n, len(ids))
        for key, ids in groups.items()
        for rank, n in enumerate(ids[:2], start=1)
    ]
    result = skew.top_with_count(df, ["key"], {"id": True}, 2, "rank", "size")
    assert values(result, "key", "rank", "id", "size") == sorted(expected)
