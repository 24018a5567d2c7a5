"""Test JSON splitting and parsing in Spark against Python's parser. Malformed and edge-case documents are synthetic."""

import json
import random

from pyspark.sql import functions as F

from channelmart.functions import json_text, json_values
from channelmart.operators import lake_records
from channelmart.sources.datasets import create_local_df
from tests.builders import make_df, make_lake_file, values

MALFORMED_JSON = [
    "",
    " ",
    "[",
    "[1",
    "[1] x",
    "[1]]",
    "[1],[2]",
    "[1][2]",
    "[1,]",
    "['a']",
    "[NaN]",
    '[1],"x"]',
    ",1]",
    "[01]",
]
MALFORMED_JSON += [
    '["\t"]',
    '["\\x"]',
    "[1 2]",
    '[{"a"}]',
    '[{"a":1,}]',
    "[[[[[[{]]]]]]}",
    "\ufeff[]",
    "[1.]",
]
MALFORMED_JSON += ["[-]", "[truefalse]"]


def collect_children(spark, documents):
    df = create_local_df(
        spark, [(document,) for document in documents], "document STRING"
    ).repartition(2)
    return dict(df.select("document", json_text.children(F.col("document"))).collect())


def random_value(rng, max_depth):
    if not max_depth or rng.random() < 0.25:
        return rng.choice([0, -1.5e300, 12, True, None, "", 'a"],\\', "💊\n", [], {}])
    children = [random_value(rng, max_depth - 1) for _ in range(rng.randint(1, 3))]
    return (
        children
        if rng.random() < 0.5
        else dict(zip(["a", '}:"', ""], children, strict=False))
    )


def typed(spark, *contents):
    files = make_df(
        spark,
        "lake_files",
        [make_lake_file(f"{n}.json", content) for n, content in enumerate(contents)],
    )
    return lake_records.with_typed_fields(lake_records.parse_json_files(files))


def test_document_must_be_exactly_one_json_value(spark):
    valid = {
        "[ ]": [],
        "null": [],
        '"text"': [],
        " {} ": [],
        '{"a": 1 , "b":[]}': ['"a": 1', '"b":[]'],
    }
    assert collect_children(spark, [*valid, *MALFORMED_JSON]) == valid | dict.fromkeys(
        MALFORMED_JSON
    )


def test_raw_element_text_is_preserved_at_any_depth(spark):
    texts = [
        "1e400",
        "0.12345678901234567890123",
        '{"a": [1, "],"]}',
        '{"a": 1, "a": 2.0}',
        '"\\u00e9"',
    ]
    for elements in (texts, [*texts, '[ [[ {"a" : [[[ 1 ,2]]]}]] ]']):
        document = f" [{' , '.join(elements)}]\n"
        assert collect_children(spark, [document]) == {document: elements}


def test_splitting_fuzzed_documents_matches_python_parser(spark):
    rng, documents = random.Random(4), set()
    for _ in range(1000):
        elements = [
            random_value(rng, rng.randrange(8)) for _ in range(rng.randrange(4))
        ]
        valid = json.dumps(
            elements, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        offset = rng.randrange(1, len(valid))
        documents |= {
            valid,
            valid[:offset]
            + rng.choice(["", *'[]{},:"0 \\'])
            + valid[offset + rng.randrange(2) :],
        }
    for document, children in collect_children(spark, documents).items():
        try:
            expected = json.loads(document)
        except ValueError:
            expected = None
        assert (
            children and [json.loads(text) for text in children]
        ) == expected, document


def test_records_exceeding_spark_parser_limits_load_without_affecting_others(spark):
    extra_fields = [
        f'"message_text": "{"x" * 21_000_000}\\n"',
        f'"extra": {"9" * 1200}',
        f'"extra": {"[" * 1100}{"]" * 1100}',
        f'"{"n" * 60_000}": 1',
        '"views": 1, "\\u0076iews": 2, "extra": {"a": 1, "a": 2}, "has_media": null',
        f'"views": {"9" * 1200}',
    ]
    records = [
        f'{{"message_id": {n}, "channel_name": "a", {extra}}}'
        for n, extra in enumerate(extra_fields)
    ]
    parsed = typed(spark, f"[{','.join([*records, '[' * 50_000 + ']' * 50_000])}]")
    assert values(
        parsed.select(
            "element_no",
            "reject_reason",
            F.length("message_text"),
            "views",
            "has_media",
        )
    ) == [
        (0, None, 21_000_001, None, False),
        *[(element_no, None, 0, None, False) for element_no in (1, 2, 3)],
        (4, None, 0, 2, None),
        (5, "bad_value", None, None, None),
        (6, "not_object", None, None, None),
    ]


def test_only_oversized_record_is_rejected_as_too_large(spark, monkeypatch):
    monkeypatch.setattr(json_values, "MAX_VALUE_BYTES", 50)
    monkeypatch.setattr(
        lake_records, "parsed_record", lake_records.parsed_record.__wrapped__
    )
    key = '"message_id": 1, "channel_name": "a"'
    assert values(typed(spark, f"[{{{key}}}, {{{key}, {key}}}]"), "reject_reason") == [
        None,
        "too_large",
    ]
