"""Serialize integer arrays into one compressed binary value (a parcel) instead of a row each.

A corpus has about as many distinct n-grams as words. Shuffled as rows, they would take several
times the size of the text; packed into parcels, they are smaller than the text.
"""

import struct
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import zstandard

# Column encodings: plain, delta encoding for sorted values, and dictionary encoding for hashes
# (the distinct values, followed by indices into them).
_PLAIN, _DIFFERENCES, _PLACES = range(3)

# Column header: encoding, length and bytes per value.
_HEADER = struct.Struct("<BIB")


def pack(*columns: np.ndarray) -> bytes:
    """Serialize columns of non-negative integers, which may differ in length, into one parcel."""
    compressor = _get_zstd_codecs()[0].compressobj()
    chunks = []
    for encoding, values in chain.from_iterable(map(_candidate_encodings, columns)):
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(_HEADER.pack(encoding, len(values), byte_width))
        )
        for byte_index in range(byte_width):
            byte_plane = values.view(np.uint8)[byte_index :: values.itemsize].tobytes()
            chunks += [
                compressor.compress(byte_plane),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialize a parcel into columns of 64-bit integers."""
    payload = _get_zstd_codecs()[1].decompressobj().decompress(parcel)
    columns, offset = [], 0
    while offset < len(payload):
        encoding, length, byte_width = _HEADER.unpack_from(payload, offset)
        offset += _HEADER.size
        values = np.zeros(length, np.int64)
        for byte_index in range(byte_width):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                payload, np.uint8, length, offset
            )
            offset += length
        if encoding == _DIFFERENCES:
            np.cumsum(values, out=values)
        columns.append(columns.pop()[values] if encoding == _PLACES else values)
    return columns


def _candidate_encodings(column: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    if (column[1:] >= column[:-1]).all():
        deltas = column.copy()
        deltas[1:] -= column[:-1]
        yield _DIFFERENCES, deltas
    elif int(column.max()) >> 56:
        dictionary, indices = np.unique(column, return_inverse=True)
        yield from (*_candidate_encodings(dictionary), (_PLACES, indices))
    else:
        yield _PLAIN, np.ascontiguousarray(column)


@cache
def _get_zstd_codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """Return cached codecs, since creating them takes longer than processing a small parcel.

    Sharing them is safe because each worker is single-threaded.
    """
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
