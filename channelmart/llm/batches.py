"""Handing texts to Python tasks in Arrow slices of bounded size, and taking results back as columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take tens of bytes per byte of text, so this keeps them within the processor's caches.
SLICE_BYTES = 1 << 20

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def as_utf8_text(column: str) -> Column:
    """A column as valid UTF-8 text, with null as the empty text."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def get_columns(rows: DataFrame, without: Iterable[str] = ()) -> list[Column]:
    """The columns of a table, whatever characters their names hold, apart from some in any letter case."""
    unwanted = {name.lower() for name in without}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in unwanted
    ]


def slices(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows of texts or byte strings into runs that exceed ``limit`` bytes by at most their last row."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``columns`` at most."""
    return (
        batch[part]
        for batch in batches
        for part in slices(*batch.select(columns).columns, limit=limit)
    )


def with_computed_columns(
    rows: DataFrame, text: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` gives for a slice of texts, in place of any of those names.

    Nothing is shuffled, and only the texts travel to Python.
    """
    results = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(results)

    @F.arrow_udf(results)
    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(texts):
                yield _to_record_batch(
                    compute(texts[part]), arrow_schema
                ).to_struct_array()

    # Behind a generator, the function is not evaluated a second time for a filter on its results.
    return rows.select(
        *get_columns(rows, without=results.names),
        F.inline(F.array(compute_in_slices(text)))
    )


def filter_documents(
    documents: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The documents that ``keep`` leaves, judging by ``doc_id`` and ``text``. Columns that it adds cannot clash."""
    return keep(
        documents.select("doc_id", "text", F.struct("*").alias("document"))
    ).select("document.*")


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields plain columns in the order of ``schema``."""
    results = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(results)

    @wraps(compute)
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in compute(batches))

    return rows.mapInArrow(convert, results)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
