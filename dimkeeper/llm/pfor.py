"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of ``BLOCK_SIZE``. Each block stores offsets from its minimum, bit-packed
at the width required by a chosen percentile of them. Offsets that need more bits are exceptions: their
upper bits are stored separately and patched in during decoding. Segment layout (little-endian):

==========  ==========================================================================================
header      ``PFOR``, value count (u32), bytes per exception (u8)
index       per block, plus a sentinel entry: minimum, bit plane offset, exception offset (u32 each)
bit planes  per block, least significant bit first: one bit of each value, in ``BLOCK_SIZE / 8`` bytes
slots       per exception, its position within the block (u8)
upper bits  per exception, the bits that exceed the block's bit width
==========  ==========================================================================================
"""

from __future__ import annotations

import math
import struct

import numpy as np

from dimkeeper.llm.arrays import counts_to_offsets, list_parent_indices

BLOCK_SIZE = 256

_MAGIC = b"PFOR"
_HEADER = struct.Struct("<4sIB")
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    rank = min(max(math.ceil(BLOCK_SIZE * percentile / 100), 1), BLOCK_SIZE) - 1
    bit_widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1].astype(
        np.uint32
    )

    planes = np.empty((len(blocks), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(blocks & (1 << bit) != 0).reshape(-1, _PLANE_BYTES)
    upper_bits = blocks >> bit_widths[:, None]
    exceptions = np.flatnonzero(upper_bits != 0)
    upper_dtype = np.min_scalar_type(upper_bits.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minima
    index["plane"] = counts_to_offsets(bit_widths)
    index["exception"] = np.searchsorted(exceptions, BLOCK_SIZE * np.arange(len(index)))
    sections = (
        index,
        planes[np.arange(planes.shape[1]) < bit_widths[:, None]],
        (exceptions % BLOCK_SIZE).astype(np.uint8),
        upper_bits.ravel()[exceptions].astype(upper_dtype),
    )
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(values), upper_dtype.itemsize),
            *(section.tobytes() for section in sections),
        ]
    )


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start:stop]``, using the index to decode only the blocks that contain them."""
    magic, count, bytes_per_exception = _HEADER.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError("not a packed segment")
    index = np.frombuffer(
        segment, _INDEX_DTYPE, math.ceil(count / BLOCK_SIZE) + 1, _HEADER.size
    )
    _, plane_count, exception_count = index[-1].item()
    body = np.frombuffer(segment, np.uint8, offset=_HEADER.size + index.nbytes)
    packed_planes, slots, upper_bits = np.split(
        body, np.cumsum([plane_count * _PLANE_BYTES, exception_count])
    )
    if (
        len(upper_bits) != exception_count * bytes_per_exception
        or len(packed_planes) != plane_count * _PLANE_BYTES
    ):
        raise ValueError("the segment is not as long as its index says")

    requested_range = range(count)[start:stop]
    first_block, start_offset = divmod(requested_range.start, BLOCK_SIZE)
    index = index[
        first_block : math.ceil(
            (requested_range.start + len(requested_range)) / BLOCK_SIZE
        )
        + 1
    ]
    bit_widths = np.diff(index["plane"])
    planes = np.zeros(
        (len(bit_widths), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8
    )
    packed_planes = packed_planes.reshape(-1, _PLANE_BYTES)[
        _offsets_to_slice(index["plane"])
    ]
    planes[np.arange(planes.shape[1]) < bit_widths[:, None]] = packed_planes
    blocks = np.zeros((len(bit_widths), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        blocks += blocks
        blocks |= np.unpackbits(planes[:, bit], axis=1)

    block_idx = list_parent_indices(np.diff(index["exception"]))
    exception_slice = _offsets_to_slice(index["exception"])
    upper_bits = upper_bits.view(f"<u{bytes_per_exception}")[exception_slice].astype(
        np.uint32
    )
    blocks[block_idx, slots[exception_slice]] |= upper_bits << bit_widths[block_idx]
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start_offset : start_offset + len(requested_range)]


def _offsets_to_slice(offsets: np.ndarray) -> slice:
    return slice(offsets[0], offsets[-1])
