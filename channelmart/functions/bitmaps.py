"""Parse uncompressed 24-bit BMP headers in the JVM, without decoding pixel data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 54


def bitmap_header(content: Column) -> Column:
    """Parse a bitmap's ``width``, ``height`` and ``pixel_offset``. Return null for unsupported content."""
    width = _read_signed_int(content, 18)
    height = _read_signed_int(content, 22)
    is_bitmap = (
        (F.length(content) >= HEADER_BYTES)
        & (F.substring(content, 1, 2) == F.lit(b"BM"))
        & (_read_unsigned_int(content, 28, 2) == 24)
        & (_read_unsigned_int(content, 30, 4) == 0)
        & (width > 0)
        & (height != 0)
    )
    header = F.struct(
        width.alias("width"),
        F.abs(height).alias("height"),
        _read_unsigned_int(content, 10, 4).alias("pixel_offset"),
    )
    return F.when(is_bitmap, header)


def expected_size_bytes(header: Column) -> Column:
    """Return the minimum file size implied by the header, with each row padded to a multiple of four bytes."""
    row_bytes = F.shiftright(header["width"] * 3 + 3, 2) * 4
    return header["pixel_offset"] + row_bytes.cast("decimal(11,0)") * header["height"]


def _read_unsigned_int(content: Column, offset: int, size: int) -> Column:
    big_endian_bytes = [
        F.substring(content, offset + position, 1) for position in range(size, 0, -1)
    ]
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).try_cast("bigint")


def _read_signed_int(content: Column, offset: int) -> Column:
    return F.shiftright(F.shiftleft(_read_unsigned_int(content, offset, 4), 32), 32)
