"""Size-bounded sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import as_utf8_text

MAX_LABELS = 1000
_OVERSAMPLING = 4


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign a deterministic, zero-based fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds


def sample_examples(
    examples: DataFrame, label_column: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample up to ``max_rows`` distinct (text, label) pairs, with at most ``max_bytes`` of untruncated text.

    Examples are selected in hash order, so the sample does not depend on partitioning or row order.
    A label's share is proportional to the square root of its row count, which favours rare labels. Only hashes and
    sizes are sorted; the selected texts are fetched afterwards. Rows with a null label and texts larger than a
    quarter of ``max_bytes`` are excluded.
    """
    labelled = examples.select(
        as_utf8_text("text").alias("text"), F.col(label_column).alias("label")
    ).dropna(subset="label")
    label_counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_column} has more than {MAX_LABELS} different values")
    if not label_counts:
        return pa.array([], pa.string()), np.array([])

    labelled = labelled.withColumn("key", F.xxhash64("text", "label"))
    sqrt_counts = F.create_map(
        *[
            F.lit(value)
            for label, count in label_counts
            for value in (label, count**0.5)
        ]
    )
    priority = F.shiftrightunsigned("key", 1) * sqrt_counts[F.col("label")]
    candidates = labelled.select(
        priority.alias("priority"), "key", F.octet_length("text").alias("bytes")
    )
    # The most frequent label alone has several times ``max_rows`` rows below this threshold, so skip sorting the rest.
    max_priority = (
        2.0**63
        * _OVERSAMPLING
        * max_rows
        / max(count for _, count in label_counts) ** 0.5
    )
    eligible = candidates.filter(
        (F.col("priority") <= max_priority) & (F.col("bytes") <= max_bytes // 4)
    )
    sizes = eligible.distinct().orderBy("priority", "key").limit(max_rows).toArrow()
    selected_keys = sizes.filter(
        np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    ).select(["key"])
    keys_df = F.broadcast(examples.sparkSession.createDataFrame(selected_keys))
    sample = (
        labelled.join(keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
