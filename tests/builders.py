"""Builders for test rows, files and tables. All data is synthetic."""

import json
import struct
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmart import schemas
from channelmart.operators import marts
from channelmart.sources.datasets import table_path
from channelmart.vision.inference import Model

NOW = datetime(2025, 7, 19, 2)
PERSON, BOTTLE, CAR = 0xFF0000, 0x00FF00, 0x0000FF
CLASSES = [
    {"class_id": 0, "class_name": "person", "rgb": PERSON},
    {"class_id": 2, "class_name": "car", "rgb": CAR},
    {"class_id": 39, "class_name": "bottle", "rgb": BOTTLE},
]

Record = dict[str, Any]


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def message(
    message_id: int,
    channel: str = "alpha",
    date: str | None = "2025-06-01",
    **fields: Any,
) -> Record:
    return {
        "message_id": message_id,
        "channel_name": channel,
        "message_date": at(date),
        **fields,
    }


def fetch(
    fetch_id: int,
    message_id: int,
    channel: str = "alpha",
    posted: str | None = "2025-07-01T12:00",
    fetched: str = "2025-07-09T02:00",
    **fields: Any,
) -> Record:
    timestamps = {"posted_at": at(posted), "fetched_at": at(fetched)}
    return {
        "fetch_id": fetch_id,
        "message_id": message_id,
        "channel_name": channel,
        **timestamps,
        **fields,
    }


def record(
    message_id: Any,
    channel: Any = "alpha",
    date: Any = "2025-07-01T12:00:00+00:00",
    **fields: Any,
) -> Record:
    return {
        "message_id": message_id,
        "channel_name": channel,
        "message_date": date,
        **fields,
    }


def make_lake_file(path: str, content: Any, modified_at: str = "2025-07-08") -> Record:
    text = (
        content
        if isinstance(content, str)
        else json.dumps(content, indent=2, ensure_ascii=False)
    )
    return {"file_path": path, "modified_at": at(modified_at), "content": text}


def make_image_file(
    path: str, content: bytes, modified_at: str = "2025-07-13"
) -> Record:
    return {
        "file_path": path,
        "modified_at": at(modified_at),
        "byte_count": len(content),
        "content": content,
    }


def box(
    class_id: int | None,
    confidence: float | None,
    bbox: Iterable[float] | None = (0, 0, 10, 10),
) -> Record:
    corners = None if bbox is None else list(bbox)
    return {
        "class_id": class_id,
        "class_name": f"class {class_id}",
        "confidence": confidence,
        "bbox": corners,
    }


def make_bitmap(
    width: int,
    height: int,
    *shapes: tuple[int, int, int, int, int],
    top_down: bool = False,
) -> bytes:
    """Build a grey BMP image with (colour, x1, y1, x2, y2) rectangles, drawing later ones on top."""

    def get_pixel_colour(x: int, y: int) -> int:
        return next(
            (
                rgb
                for rgb, x1, y1, x2, y2 in reversed(shapes)
                if x1 <= x < x2 and y1 <= y < y2
            ),
            0x808080,
        )

    row_order = range(height) if top_down else reversed(range(height))
    rows = [
        b"".join(get_pixel_colour(x, y).to_bytes(3, "little") for x in range(width))
        + bytes(width % 4)
        for y in row_order
    ]
    pixels = b"".join(rows)
    stored_height = -height if top_down else height
    return (
        struct.pack(
            "<2sI4xIIiiHH24x",
            b"BM",
            54 + len(pixels),
            54,
            40,
            width,
            stored_height,
            1,
            24,
        )
        + pixels
    )


def make_arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.INPUT_TABLES[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(schemas.INPUT_TABLES[name])
    )


def posts(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return marts.calendar_posts(
        marts.stage_messages(make_df(spark, "raw_messages", rows))
    )


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_file_tree(root: Path, contents: Mapping[str, Any]) -> str:
    """Write files under ``root``. Content that is neither bytes nor text is serialized as JSON."""
    for name, content in contents.items():
        text = (
            content
            if isinstance(content, str | bytes)
            else json.dumps(content, ensure_ascii=False)
        )
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode() if isinstance(text, str) else text)
    return str(root)


def read_file_tree(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as a sorted list: scalars if one is named, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def with_call_counter(spark: SparkSession, model: Model) -> tuple[Model, Accumulator]:
    """Return an instrumented copy of the model and an accumulator that counts its detector calls, one per image."""
    calls = spark.sparkContext.accumulator(0)

    def load() -> Callable:
        detector = model.load()
        return lambda *args: calls.add(1) or detector(*args)

    return model._replace(load=load), calls


class Stopped(Exception):
    """Simulates a job being killed."""


def inject_failure(function: Callable, should_fail: Callable[..., bool]) -> Callable:
    """Wrap ``function`` to raise ``Stopped`` when ``should_fail`` returns true for the call's arguments."""

    def wrapper(*args: Any, **kwargs: Any) -> Any:
        if should_fail(*args, **kwargs):
            raise Stopped
        return function(*args, **kwargs)

    return wrapper
