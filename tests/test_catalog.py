"""Test publishing marts as catalog tables: partitions, statistics, buckets and write-time quality checks."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from channelmart.descriptions import TableDescription
from channelmart.operators import quality
from channelmart.plans import builds
from channelmart.queries import inputs
from channelmart.queries import warehouse as queries
from channelmart.sources import catalog
from channelmart.sources.datasets import create_local_df
from channelmart.sources.tables import PartitionLayout, PartitionedTable
from tests.builders import NOW, Stopped, at, inject_failure, values, write_tables
from tests.comparison import connect, physical_plan, count_scans

FACT_SCHEMA = "id INT, date_key INT"
TABLE_DESCRIPTION = TableDescription(
    "Rows with a quote ' and a backslash \\", {"id": "A number"}
)


@pytest.fixture
def name():
    return f"facts_{uuid.uuid4().hex}"


@pytest.fixture
def facts(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path), FACT_SCHEMA, PartitionLayout("date_key")
    )


def partitions(spark, table_name):
    return values(spark.sql(f"SHOW PARTITIONS {table_name}"), "partition")


def test_fact_table_is_read_in_one_scan_after_fifty_updates(spark, facts, name):
    for day in range(50):
        facts.replace_folders(
            facts.version(), create_local_df(spark, [(day, day)], FACT_SCHEMA), [day]
        )
    catalog.publish_table(facts, name, TABLE_DESCRIPTION)
    assert (
        len(partitions(spark, name)) == 50
        and count_scans(facts.read()) == count_scans(spark.table(name)) == 1
    )
    assert (
        values(spark.table(name))
        == values(facts.read())
        == [(day, day) for day in range(50)]
    )
    assert spark.catalog.getTable(name).description == TABLE_DESCRIPTION.table


def test_interrupted_publish_leaves_previous_table_intact(
    spark, facts, name, monkeypatch
):
    facts.replace(create_local_df(spark, [(1, 1), (2, 2)], FACT_SCHEMA))
    catalog.publish_table(facts, name, TABLE_DESCRIPTION)
    facts.replace(create_local_df(spark, [(3, 2), (4, 3), (5, 3)], FACT_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(catalog, "PARTITIONS_PER_STATEMENT", 1)
        patch.setattr(
            spark,
            "sql",
            inject_failure(spark.sql, lambda statement: "date_key = 3" in statement),
        )
        catalog.publish_table(facts, name, TABLE_DESCRIPTION)
    assert values(spark.table(name), "id") == [1, 2]

    catalog.publish_table(facts, name, TABLE_DESCRIPTION)
    assert values(spark.table(name), "id") == [3, 4, 5] and partitions(spark, name) == [
        "date_key=2",
        "date_key=3",
    ]
    assert (
        values(
            catalog.data_dictionary(spark, {"facts": name}), "row_count", "null_count"
        )
        == [(3, None)] * 2
    )


def test_existing_managed_table_is_not_overwritten(spark, facts, name):
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(FileExistsError, match="managed"):
        catalog.publish_table(facts, name, TABLE_DESCRIPTION)
    assert spark.table(name).count() == 3


@pytest.mark.parametrize("is_empty", [False, True])
def test_data_dictionary_statistics_match_reference(
    spark, sample_dir, tmp_path, is_empty
):
    data_dir = write_tables(tmp_path) if is_empty else sample_dir
    dictionary = queries.publish_mart_catalog(spark, data_dir).collect()
    conn = connect(data_dir)
    mart_sql = {
        "dim_channels": queries.DIM_CHANNELS_SQL,
        "dim_dates": queries.DIM_DATES_SQL,
        "fct_messages": queries.MESSAGE_FACT_SQL,
        "fct_image_detections": queries.IMAGE_FACT_SQL,
    }
    assert len({entry[:2] for entry in dictionary}) == len(dictionary) == 37
    assert {"decimal(5,4)", "timestamp_ntz"} < {entry.data_type for entry in dictionary}
    for (
        table,
        column,
        _,
        description,
        row_count,
        null_count,
        approx_distinct,
    ) in dictionary:
        counts_sql = (
            f'count(*), count(*) - count("{column}"), count(DISTINCT "{column}")'
        )
        *expected, exact_distinct = conn.sql(
            f"SELECT {counts_sql} FROM ({mart_sql[table]})"
        ).fetchall()[0]
        assert (
            description
            and [row_count, null_count] == expected
            and abs(approx_distinct - exact_distinct) <= max(exact_distinct / 5, 2)
        )


def test_row_level_violations_are_counted_during_write(spark, facts):
    checks = [
        quality.Check("facts", "not_null", ("id",), F.isnull("id")),
        quality.Check("facts", "unique", ("id",)),
    ]
    counter = quality.RowViolationCounter(checks)
    df = create_local_df(spark, [(None, 1), (None, 2), (7, 2), (7, 3)], FACT_SCHEMA)
    facts.write_parts(df, lambda output_df: counter.watch("facts", output_df))
    assert counter.failures() == {checks[0]: 2}
    assert values(
        quality.run_checks(checks, lambda _: df.dropna(), counter.failures()),
        "failures",
    ) == [1, 2]


def test_build_checks_match_standalone_checks_and_scan_only_fact_keys(
    spark, awkward_dir, monkeypatch
):
    warehouse = inputs.warehouse(
        spark, awkward_dir, None, "raw_messages", "raw_detections"
    )
    check_dfs = []
    count_failures = quality._count_failures
    monkeypatch.setattr(
        quality,
        "_count_failures",
        lambda *args: check_dfs.append(count_failures(*args)) or check_dfs[-1],
    )
    message_report = builds.build_message_marts(warehouse, now=NOW)
    image_report = builds.build_image_mart(warehouse, NOW, ignore_failed_checks=True)
    standalone_report = builds.check_warehouse(
        warehouse, now=NOW, raise_on_failure=False
    )
    assert (
        values(message_report.rows.union(image_report.rows))
        == values(standalone_report.rows)
        and standalone_report.checks == 27
    )
    assert [
        bool(re.search("ReadSchema.*forwards", physical_plan(df))) for df in check_dfs
    ] == [False, False, True]
