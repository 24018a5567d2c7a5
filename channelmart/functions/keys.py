"""Hash-based surrogate keys and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined with ``|``. Nulls are treated as empty strings."""
    if not columns:
        raise ValueError("a surrogate key needs at least one column")
    return F.md5(
        F.concat_ws(
            "|",
            *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
        )
    )


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the full text."""
    return F.unhex(F.sha2(text, 256))
