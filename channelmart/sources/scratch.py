"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from channelmart.sources.storage import ManagedFolder, literal


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="channelmart-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch directory."""
    return (
        output_dir
        or f"{get_scratch_folder(spark)}/channelmart-output-{uuid.uuid4().hex}"
    )


def write_scratch(rows: DataFrame) -> tuple[DataFrame, ManagedFolder]:
    """Materialize rows and return them with their directory, which lasts until removed or the application exits."""
    folder = ManagedFolder(rows.sparkSession, get_scratch_folder(rows.sparkSession))
    materialized_df = _write_and_read(rows, folder.path)
    folder.remove_at_exit()
    return materialized_df, folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the join planner accurate size statistics.
    """
    return write_scratch(rows)[0]


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    folder = ManagedFolder(rows.sparkSession, get_scratch_folder(rows.sparkSession))
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints iterative state. Each checkpoint deletes the previous one, invalidating its DataFrame."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder = self._folder
        materialized_df, self._folder = write_scratch(rows)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))
