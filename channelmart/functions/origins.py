"""Origin metadata used to resolve conflicts between records for the same post; see ``schemas.ORIGIN``."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions.dates import timestamp_literal
from channelmart.schemas import ORIGIN


def file_origin(
    seen_at_col: str | None = None, position_col: str | None = None
) -> Column:
    """Build the origin of a record in ``file_path``. Precedence goes to the greatest time, then path, then position."""
    seen_at, position = (
        F.col(name) if name else F.lit(None) for name in (seen_at_col, position_col)
    )
    return F.struct(
        F.lit(False), seen_at, F.lit(None), "file_path", position, F.lit(None)
    ).cast(ORIGIN)


def fetch_origin(overrides_files_until: datetime | None = None) -> Column:
    """Build the origin of a fetched record. It overrides files written up to the given time, and none by default."""
    cutoff = (
        timestamp_literal(overrides_files_until)
        if overrides_files_until
        else F.lit(None)
    )
    return F.struct(
        F.lit(True), "fetched_at", "fetch_id", F.lit(None), F.lit(None), cutoff
    ).cast(ORIGIN)


def file_takes_precedence(origin: Column, other_origin: Column) -> Column:
    """Check whether a file record with ``origin`` supersedes a record with ``other_origin``, which may be null."""
    overrides_fetch = F.coalesce(
        origin["seen_at"] > other_origin["beats_files_until"], F.lit(True)
    )
    return origin.isNotNull() & F.when(
        other_origin["is_fetch"], overrides_fetch
    ).otherwise(other_origin.isNull() | (origin > other_origin))
