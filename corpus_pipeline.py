"""Pipeline that turns raw documents into packed training sequences.

The toxicity and quality filters run first because they need no shuffle. Near duplicates are then deduplicated to the
lowest id, documents that overlap the benchmark are dropped, and the rest are tokenized and packed. Every stage takes a
session, the previous stage's output, and the directory containing the ``labels`` and ``benchmark`` tables.

Every stage reads texts of any length without truncation and returns no rows for empty input. All but the last pass
extra columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm.batches import filter_documents
from channelmart.llm.decontamination import find_contamination
from channelmart.llm.joins import exclude_documents
from channelmart.llm.near_duplicates import drop_near_duplicates
from channelmart.llm.packing import pack_documents, explode_pieces, shard_count
from channelmart.llm.quality_rules import apply_quality_rules
from channelmart.llm.tokens import Vocabulary
from channelmart.llm.toxicity import score_toxicity, train_toxicity
from channelmart.sources.datasets import repartition_small_input, table_path
from channelmart.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic.

    Each row is scored on its own text, so duplicate rows are kept or dropped together. A null text is treated as empty
    and scored as having no terms. If there are no labels, all documents are kept.
    """
    model = train_toxicity(docs_df, spark.read.parquet(table_path(sf_dir, "labels")))
    return filter_documents(
        repartition_small_input(docs_df),
        lambda df: score_toxicity(df, model).filter("predicted = 0"),
    )


def drop_low_quality(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text.

    Each row is checked on its own text, so duplicate rows are kept or dropped together and a null id has no effect.
    """
    return filter_documents(
        repartition_small_input(docs_df),
        lambda df: apply_quality_rules(df).filter("kept"),
    )


def drop_copies(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates: the first when ordered by id, then text.

    Null and empty texts count as duplicates of each other, as do identical rows. All rows with a null id are kept.
    """
    return drop_near_duplicates(repartition_small_input(docs_df))


def drop_contaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item.

    Null and empty texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    """
    matches_df = find_contamination(
        repartition_small_input(docs_df),
        spark.read.parquet(table_path(sf_dir, "benchmark")),
    )
    return exclude_documents(docs_df, matches_df.filter("contaminated"))


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return each piece with its position, token ids and their checksum.

    A null or empty text yields only the end-of-text token, and a long text is split. Duplicate rows and rows with a
    null id are packed like any other. The sequences do not depend on the cluster.
    """
    sequences_df = pack_documents(docs_df, Vocabulary(), shards=shard_count(docs_df))
    return explode_pieces(sequences_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory for the next."""
    docs_df = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df
