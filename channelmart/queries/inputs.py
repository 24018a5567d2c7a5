"""Default parameters and shared query inputs."""

import zlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelmart.operators import marts
from channelmart.sources.datasets import read_table, table_path
from channelmart.sources.scratch import resolve_output_folder
from channelmart.sources.warehouse import Warehouse
from channelmart.vision.colour_model import build_colour_model
from channelmart.vision.inference import Model

RUN_TIME = datetime(2025, 7, 19, 2)
TODAY = date(2025, 6, 30)
CHANNEL = "ZorvellaPharma"
KEYWORD = "Zelvarin"


def read_staged_messages(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return marts.stage_messages(read_table(spark, data_dir, "raw_messages", spread))


def posts(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return marts.calendar_posts(read_staged_messages(spark, data_dir, spread))


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.analysed_images(
        read_table(spark, data_dir, "raw_detections"), posts(spark, data_dir)
    )


def model(spark: SparkSession, data_dir: str) -> Model:
    return build_colour_model(read_table(spark, data_dir, "object_classes"))


def warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *raw_tables: str,
    **layout: str | int | None,
) -> Warehouse:
    """Create a warehouse seeded with ``raw_tables``, without copying their data. See ``Warehouse`` for ``layout``."""
    location = resolve_output_folder(spark, output_dir)
    # The prefix avoids name collisions with other warehouses in the same catalog.
    adhoc_warehouse = Warehouse(
        spark, location, f"adhoc_{zlib.crc32(location.encode()):08x}_", **layout
    )
    tables = {
        "raw_messages": adhoc_warehouse.raw_messages,
        "raw_detections": adhoc_warehouse.raw_detections,
    }
    for name in raw_tables:
        tables[name].adopt(table_path(data_dir, name))
    return adhoc_warehouse
