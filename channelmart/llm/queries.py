"""Queries that run each operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). When an operator returns token IDs or lists, its
query returns their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import (
    decontamination,
    language_id,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    resampling,
    token_store,
    toxicity,
    url_filter,
)
from channelmart.llm.sampling import assign_fold
from channelmart.llm.tokens import Vocabulary
from channelmart.llm.top_k_join import quantize, top_k_join
from channelmart.llm.url_filter import ALLOW, BLOCK, UrlRule
from channelmart.sources.datasets import repartition_small_input, table_path
from channelmart.sources.scratch import resolve_output_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SPLITS_PER_TASK = 8


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, whether it is too short or repetitive, and if it passes all rules."""
    result = quality_rules.apply_quality_rules(
        _read_texts(spark, data_dir, "documents"), measures=quality_rules.MEASURES
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return result.select(
        "doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"), "kept"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a decision tree trained on the bundled pages."""
    tree = main_text.train_block_tree(main_text.load_bundled_pages(spark))
    extracted = main_text.extract_main_text(_read_texts(spark, data_dir, "pages"), tree)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read back each one's offset, token count and checksum."""
    path = resolve_output_folder(spark, output_dir)
    documents = _coalesce_splits(_read_table(spark, data_dir, "documents"))
    token_store.write_token_store(documents, path, Vocabulary(), end_id=2)
    return token_store.read_token_store(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of a fifth of the documents are held out from training."""
    is_held_out = assign_fold("doc_id", 5) == 0
    train_labels = _read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity(
        _read_table(spark, data_dir, "documents"), train_labels
    )
    scored = toxicity.score_toxicity(_read_texts(spark, data_dir, "documents"), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's URL is allowed, applying ``URL_RULES`` first and then the default vocabulary."""
    verdicts = url_filter.filter_urls(_read_table(spark, data_dir, "pages"), URL_RULES)
    term_cols = [
        F.array_join(name, ",").alias(name) for name in ("strict_terms", "soft_terms")
    ]
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", *term_cols, "soft_weight"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a minimum similarity of 0.8."""
    return near_duplicates.find_near_duplicates(
        _read_texts(spark, data_dir, "documents")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position in its document and sequence."""
    documents = _read_table(spark, data_dir, "documents")
    pieces = packing.explode_pieces(
        packing.pack_documents(
            documents, Vocabulary(), shards=packing.shard_count(documents)
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents = _read_texts(spark, data_dir, "documents")
    benchmark = _read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    is_held_out = assign_fold("doc_id", 4) == 2
    model = language_id.train_language_id(
        _read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = language_id.identify_languages(
        _read_texts(spark, data_dir, "documents"), model
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark word distribution and its rank in the 10% sample."""
    ranked = resampling.resample(
        _read_texts(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by quantized inner product for each embedding whose ID is divisible by 50."""
    embeddings = _read_texts(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale=256).alias("vector")
    )
    return top_k_join(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to parallelize expensive per-row processing."""
    return repartition_small_input(_read_table(spark, data_dir, table_name))


def _coalesce_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits, keeping at least one task per core. Larger tasks get more tokenizer cache hits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_small_input(
        df.coalesce(max(cores, df.rdd.getNumPartitions() // SPLITS_PER_TASK))
    )
