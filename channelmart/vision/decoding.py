"""Decode image bytes into RGB arrays of shape ``(height, width, 3)``, top row first."""

import io
import struct

import numpy as np

from channelmart.functions.bitmaps import HEADER_BYTES

# Signature, pixel offset, width, height, bits per pixel and compression.
_BMP_HEADER_FORMAT = "<2s8xI4xii2xHI"


def decode_bitmap(content: bytes) -> np.ndarray:
    """Decode a complete, uncompressed 24-bit BMP. Raise ``ValueError`` for any other input."""
    if len(content) < HEADER_BYTES:
        raise ValueError("too short for a bitmap")
    signature, offset, width, height, bit_depth, compression = struct.unpack_from(
        _BMP_HEADER_FORMAT, content
    )
    if (
        (signature, bit_depth, compression) != (b"BM", 24, 0)
        or width <= 0
        or height == 0
    ):
        raise ValueError("not an uncompressed 24-bit bitmap")
    row_bytes = (width * 3 + 3) // 4 * 4
    if len(content) < offset + row_bytes * abs(height):
        raise ValueError("the bitmap is cut off")
    rows = np.frombuffer(content, np.uint8, row_bytes * abs(height), offset).reshape(
        -1, row_bytes
    )
    pixels = rows[:, : width * 3].reshape(-1, width, 3)[:, :, ::-1]
    return pixels[::-1] if height > 0 else pixels


def get_pillow_decoder():
    """Return a decoder for JPEG, PNG, GIF, WebP and BMP. Requires Pillow on the driver and executors."""
    try:
        from PIL import Image
    except ImportError as error:
        raise ImportError("decoding compressed pictures needs Pillow") from error

    def decode(content: bytes) -> np.ndarray:
        with Image.open(io.BytesIO(content)) as image:
            return np.asarray(image.convert("RGB"))

    return decode
