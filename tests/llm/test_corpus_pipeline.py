"""Test that each corpus pipeline stage removes only the documents it targets. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from channelmart.sources.datasets import create_local_df
from channelmart.sources.scratch import materialize
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, generate_text

CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(100, 220)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 40)} snarg blorf {generate_text(-n, 40)}")
    for n in range(300, 340)
]
LOW_QUALITY_DOCS = [(400, "buy now " * 100), (401, generate_text(401, 80).upper())]
DUPLICATE_DOCS = [(500, CLEAN_DOCS[0][1]), (501, edited(CLEAN_DOCS[1][1], 0, 1))]
CONTAMINATED_DOCS = [(600, f"{generate_text(600, 70)} {generate_text('question', 12)}")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 0) for n, _ in CLEAN_DOCS[20:]] + [(n, 1) for n, _ in TOXIC_DOCS[10:]]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_local_df(
        spark, [(1, generate_text("question", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, tables):
    docs_df = documents(
        spark,
        CLEAN_DOCS
        + TOXIC_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS,
    ).withColumn("lang", F.lit("xx"))
    expected_dtypes = docs_df.dtypes
    expected_ids = values(docs_df, "doc_id")
    removed_by_stage = [
        range(300, 340),
        [1, 2, 3, 4, 5, 7, 400, 401],
        [8, 500, 501],
        [600],
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed in zip(filters, removed_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, tables))
        for doc_id in removed:
            expected_ids.remove(doc_id)
        assert (
            docs_df.dtypes == expected_dtypes
            and values(docs_df, "doc_id") == expected_ids
        ), name
    assert set(values(pack(spark, docs_df, tables), "doc_id")) == set(expected_ids)


@pytest.mark.parametrize(
    ("name", "removed"), [("near_duplicates", [2, 8]), ("decontamination", [])]
)
def test_downstream_filter_handles_null_and_empty_texts_in_isolation(
    spark, tables, name, removed
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tables)
    expected_ids = values(docs_df, "doc_id")
    for doc_id in removed:
        expected_ids.remove(doc_id)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and values(filtered_df, "doc_id") == expected_ids
    )


def test_packing_emits_only_eos_token_for_null_and_empty_texts(spark, tables):
    pieces_df = corpus_pipeline.pack(spark, documents(spark, EDGE_CASE_ROWS), tables)
    assert values(pieces_df.filter("doc_id IN (1, 2)"), "doc_id", "ids") == [
        (1, bytes(4)),
        (2, bytes(4)),
    ]


def test_empty_corpus_produces_no_sequences(spark, tables):
    assert corpus_pipeline.run(spark, tables).isEmpty()
