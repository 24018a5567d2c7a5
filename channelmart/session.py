"""SparkSession setup with tuned defaults, and a helper for running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have many partition folders; with one task per folder, task startup would outweigh the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming and iterative jobs repeat more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listeners receive a plan description after every stage, and the detailed format is slow to generate.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    local_checksums: bool = True,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it.

    Results do not depend on these settings, so every function also accepts an externally created session. On a local
    disk, Hadoop writes a checksum file for each data file, which adds significant overhead for small folders. Setting
    ``local_checksums`` to False disables these checksums for the entire process.
    """
    builder = SparkSession.builder.appName("channelmart").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not local_checksums:
        spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            spark._jsc.hadoopConfiguration()
        ).setWriteChecksum(False)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs can use idle cores, and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
