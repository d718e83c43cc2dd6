"""Elias-Fano encoding of sorted integers, with random access and about 2 + log2(mean gap) bits per value.

Each value is split into high and low bits. The low bits are bit-packed. The high part of value i sets
bit `high + i` of a second bit vector and is recovered by *select*, which finds the i-th set bit.
To speed up select, the position of every 256th set bit is stored, adding 1/8 bit per value.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: first value (subtracted from all values), count, low bits per value, high vector size in bytes.
_HEADER_FORMAT = "<qIBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of 64-bit integers."""
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must ascend")
    offsets = (values - values[0]).view(np.uint64)
    low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
    bit_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
        len(values)
    )
    high = np.zeros(bit_positions[-1] + 1, bool)
    high[bit_positions] = True
    low = np.unpackbits(
        offsets.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_width]
    high, low = (np.packbits(bits, bitorder="little").tobytes() for bits in (high, low))
    samples = bit_positions[::_SAMPLE_INTERVAL].astype("<u4").tobytes()
    return (
        struct.pack(_HEADER_FORMAT, values[0], len(values), low_width, len(high))
        + samples
        + high
        + low
    )


class EliasFano:
    """A read-only sequence backed by the output of `encode`."""

    def __init__(self, encoded: bytes) -> None:
        self._first, self._count, self._width, high_bytes = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_INTERVAL), _HEADER_BYTES
        )
        bit_vectors = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._high = bit_vectors[:high_bytes]
        self._low = bit_vectors[high_bytes:]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values in the non-empty index range [start, end) without decoding the rest."""
        if not 0 <= start < end <= self._count:
            raise IndexError(f"no numbers from {start} to {end} among {self._count}")
        first_bit = self._select(start)
        bit_positions = first_bit + np.flatnonzero(
            _unpack_bits(self._high, first_bit, self._select(end - 1) + 1)
        )
        low = _unpack_bits(self._low, start * self._width, end * self._width).reshape(
            end - start, self._width
        )
        return (
            (bit_positions - np.arange(start, end)) << self._width
            | low @ (1 << np.arange(self._width))
        ) + self._first

    def _select(self, index: int) -> int:
        block, rank_in_block = divmod(index, _SAMPLE_INTERVAL)
        start = int(self._samples[block])
        end = (
            int(self._samples[block + 1])
            if block + 1 < len(self._samples)
            else 8 * len(self._high)
        )
        return start + int(
            np.flatnonzero(_unpack_bits(self._high, start, end))[rank_in_block]
        )


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (end + 7) // 8], bitorder="little")[
        start % 8 :
    ][: end - start]
