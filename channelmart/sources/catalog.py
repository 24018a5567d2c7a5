"""Register stored tables in the catalog with their partitions, buckets, descriptions and statistics.

Tables are registered as external, so creating or dropping them never modifies data files.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from channelmart.descriptions import TableDescription
from channelmart.sources import storage
from channelmart.sources.datasets import create_local_df
from channelmart.sources.tables import PartitionedTable, Table

PARTITIONS_PER_STATEMENT = 1000

DICTIONARY = """
    table_name STRING, column_name STRING, data_type STRING, description STRING,
    row_count BIGINT, null_count BIGINT, distinct_count BIGINT"""


def publish_table(
    table: Table,
    name: str,
    description: TableDescription,
    column_statistics: bool = False,
) -> None:
    """Register the current version of a table in the catalog as ``name``.

    The table is created and analyzed under a temporary name, then renamed, so readers never see partitions or
    statistics from different builds. Row counts come from the Parquet footers; ``column_statistics`` requires a
    full scan.
    """
    spark, temp_name = table.spark, f"{name}_draft"
    _drop_if_unmanaged(spark, temp_name)
    _create_table(table, temp_name, description)
    spark.sql(
        f"ANALYZE TABLE {temp_name} COMPUTE STATISTICS {'FOR ALL COLUMNS' if column_statistics else ''}"
    )
    _drop_if_unmanaged(spark, name)
    spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")


@contextmanager
def with_buckets(table: PartitionedTable) -> Iterator[DataFrame]:
    """Read a table through a temporary catalog entry, since Spark gets bucketing metadata only from the catalog."""
    temp_name = f"channelmart_{uuid.uuid4().hex}"
    try:
        _create_table(
            table,
            temp_name,
            TableDescription(f"A running job's name for {table.location}", {}),
        )
        yield table.spark.table(temp_name)
    finally:
        _drop_if_unmanaged(table.spark, temp_name)


def data_dictionary(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Return catalog metadata for each column of ``tables``, a mapping of display names to catalog names.

    No data files are read. Counts that were not collected are null.
    """
    entries = []
    for display_name, name in tables.items():
        statistics = (
            spark.sql(f"DESCRIBE EXTENDED {name}")
            .filter("col_name = 'Statistics'")
            .first()
            .data_type
        )
        row_count = int(statistics.split()[-2])
        for column in spark.table(name).columns:
            metadata = dict(spark.sql(f"DESCRIBE EXTENDED {name} `{column}`").collect())
            counts = (
                int(metadata[key]) if metadata[key].isdigit() else None
                for key in ("num_nulls", "distinct_count")
            )
            entries.append(
                (
                    display_name,
                    column,
                    metadata["data_type"],
                    metadata["comment"],
                    row_count,
                    *counts,
                )
            )
    return create_local_df(spark, entries, DICTIONARY)


def quote_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_table(table: Table, name: str, description: TableDescription) -> None:
    spark, version = table.spark, table.version()

    def format_location(path: str) -> str:
        return f"LOCATION {quote_sql_literal(storage.qualify_path(spark, path))}"

    schema, clauses, partitions = (
        table.schema,
        [f"COMMENT {quote_sql_literal(description.table)}"],
        [],
    )
    if isinstance(table, PartitionedTable):
        layout = table.layout(version)
        bucket_cols = ", ".join(table.bucket_by)
        schema = table.as_stored(table.read_parts([]), layout).schema
        # Each partition has its own location. The table location stays empty so Spark has no files to list there.
        clauses += [
            f"PARTITIONED BY ({layout.folders_by})",
            format_location(f"{table.location}/catalog"),
        ]
        if layout.buckets:
            clauses.append(
                f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {layout.buckets} BUCKETS"
            )
        for value, part in table.folders(version).items():
            partitions.append(
                f"PARTITION ({layout.folders_by} = {value}) {format_location(table.part_path(part))}"
            )
    else:
        (part,) = version.parts
        clauses.append(format_location(table.part_path(part)))

    columns = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()} COMMENT {quote_sql_literal(description.columns.get(column.name, ''))}"
        for column in schema
    )
    # Disable globbing so that brackets and asterisks in a location are treated literally.
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (__globPaths__ false) {' '.join(clauses)}"
    )
    for batch in batched(partitions, PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(batch)}")


def _drop_if_unmanaged(spark: SparkSession, name: str) -> None:
    """Drop an external table or view if it exists.

    Raises FileExistsError for a managed table: the warehouse does not own it, and dropping it would delete its files.
    """
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise FileExistsError(
                f"{name} is a managed table, which the warehouse will not replace"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
