"""Range asymmetric numeral systems (Duda, 2013) with a static table and interleaved states (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. All lanes advance in one vectorized NumPy operation and
share one stream of 32-bit words. A checkpoint stores the lane states and the stream offset, so decoding
can start at any checkpoint.

A block is stored little-endian as:

- four 32-bit integers: symbol count, lane count, steps between checkpoints, and the frequency table checksum;
- per checkpoint: its word offset and the CRC-32 of its symbols, 32 bits each, and a 64-bit state per lane;
- the word stream.
"""

import struct
import zlib
from functools import cached_property
from typing import Self

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512
_MIN_STATE = 1 << 31
_HEADER, _HEADER_BYTES = "<4I", 16


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Per-symbol frequencies that sum to ``2 ** PRECISION_BITS``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 1 << PRECISION_BITS:
            raise ValueError(f"frequencies must add up to {1 << PRECISION_BITS}")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = _checksum(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Normalize counts into a table in which every observed symbol has a frequency of at least 1."""
        free_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"at most {1 << PRECISION_BITS} different symbols can be coded"
            )
        frequencies = (counts > 0) + np.floor(
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(
    symbols: np.ndarray, table: FrequencyTable, steps: int = STEPS_PER_CHECKPOINT
) -> bytes:
    """Encode symbols into a block that needs only the frequency table to decode."""
    lanes = min(max(len(symbols) // (2 * steps), 1), MAX_LANES)
    steps = min(steps, max(len(symbols), 1))
    spans = _checkpoint_slices(len(symbols), lanes * steps)
    checkpoints = np.zeros(len(spans), _checkpoint_dtype(lanes))
    states = np.full(lanes, _MIN_STATE, np.uint64)
    words = [np.empty(0, "<u4")] * (len(spans) + 1)
    # rANS is last-in, first-out, so symbols are encoded in reverse order.
    for i, span in reversed(list(enumerate(spans))):
        words[i + 1] = _encode_symbols(symbols[span], states, table)
        checkpoints[i] = 0, _checksum(symbols[span]), states
    checkpoints["word"] = np.cumsum([len(chunk) for chunk in words[:-1]])
    header = struct.pack(_HEADER, len(symbols), lanes, steps, table.checksum)
    return header + checkpoints.tobytes() + np.concatenate(words).tobytes()


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the symbols in ``[start, stop)``, reading only the checkpoint spans that overlap that range."""
    try:
        size, lanes, steps, table_checksum = struct.unpack_from(_HEADER, block)
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(lanes),
            max(size // (lanes * steps), 1),
            _HEADER_BYTES,
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
    except (struct.error, ValueError, ZeroDivisionError) as error:
        raise CorruptBlockError("the block's header does not fit its length") from error
    if table_checksum != table.checksum:
        raise CorruptBlockError("the block was written with another frequency table")

    stop = size if stop is None else stop
    chunks = [np.empty(0, "<u4")]
    for checkpoint, span in zip(
        checkpoints, _checkpoint_slices(size, lanes * steps), strict=True
    ):
        if span.start < stop and start < span.stop:
            symbols = _decode_symbols(
                span.stop - span.start,
                checkpoint["states"].copy(),
                words[checkpoint["word"] :],
                table,
            )
            if _checksum(symbols) != checkpoint["checksum"]:
                raise CorruptBlockError(
                    f"symbols {span.start} to {span.stop} fail their checksum"
                )
            chunks.append(symbols[max(start - span.start, 0) : stop - span.start])
    return np.concatenate(chunks)


def _encode_symbols(
    symbols: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode symbols into ``states`` in place and return the words emitted by renormalization, in decoding order."""
    frequencies = table.frequencies.take(symbols)
    starts = table.starts.take(symbols)
    if not frequencies.all():
        raise ValueError("a symbol has no frequency in the table")
    words = [np.empty(0, np.uint64)]
    for offset in reversed(range(0, len(symbols), len(states))):
        frequency = frequencies[offset : offset + len(states)]
        active = states[: len(frequency)]
        (overflow_lanes,) = (active >> (63 - PRECISION_BITS) >= frequency).nonzero()
        words.append(active[overflow_lanes])
        active[overflow_lanes] = words[-1] >> 32
        quotient, remainder = np.divmod(active, frequency)
        active[:] = (
            (quotient << PRECISION_BITS)
            + remainder
            + starts[offset : offset + len(states)]
        )
    return np.concatenate(words[::-1]).astype("<u4")


def _decode_symbols(
    count: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` symbols from ``states``, renormalizing from ``words`` when a state underflows."""
    symbols = np.empty(count, "<u4")
    for offset in range(0, count, len(states)):
        active = states[: count - offset]
        slots = active & ((1 << PRECISION_BITS) - 1)
        symbols[offset : offset + len(active)] = decoded = table.symbol_at.take(
            slots.view(np.int64)
        ).astype(np.intp)
        active[:] = (
            table.frequencies.take(decoded) * (active >> PRECISION_BITS)
            + slots
            - table.starts.take(decoded)
        )
        (underflow_lanes,) = (active < _MIN_STATE).nonzero()
        if len(underflow_lanes) > len(words):
            raise CorruptBlockError("the block ends too early")
        active[underflow_lanes] = (
            active[underflow_lanes] << 32 | words[: len(underflow_lanes)]
        )
        words = words[len(underflow_lanes) :]
    return symbols


def _checkpoint_slices(size: int, span_size: int) -> list[slice]:
    """Return the slice of symbols covered by each checkpoint. The last slice includes any remainder."""
    starts = range(0, max(size // span_size, 1) * span_size, span_size)
    return [
        slice(start, stop)
        for start, stop in zip(starts, [*starts[1:], size], strict=True)
    ]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))
