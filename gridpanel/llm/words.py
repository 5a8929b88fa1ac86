"""Split batches of texts into words, and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd constants of the SplitMix64 generator.
MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorized in 8-byte chunks. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64


class Words:
    """A flat array of a batch's words; text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        splits = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = pc.binary_length(splits.values).to_numpy() > 0
        offsets = splits.offsets.to_numpy()
        self.values = splits.values if is_word.all() else splits.values.filter(is_word)
        self.bounds = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        if not len(self.values):
            return np.empty(0, np.uint64)
        _, offsets, data = self.values.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(self.values) + 1).astype(
            np.int64
        )
        starts, lengths = offsets[:-1], np.diff(offsets)
        padded = data.to_pybytes() + bytes(8)
        uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

        def read_chunks(indices: np.ndarray | slice, byte_offset: int) -> np.ndarray:
            chunk_lengths = np.minimum(lengths[indices] - byte_offset, 8)
            return (
                uint64_view[starts[indices] + byte_offset]
                & _PREFIX_BYTE_MASKS[chunk_lengths]
            )

        hashes = mix64(
            lengths.view(np.uint64) * MULTIPLIERS[0] ^ read_chunks(slice(None), 0)
        )
        pending = np.flatnonzero(lengths > 8)
        for bytes_hashed in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending] ^ read_chunks(pending, bytes_hashed)
            )
            pending = pending[lengths[pending] > bytes_hashed + 8]
        for index in pending:
            digest = blake2b(
                padded[offsets[index] : offsets[index + 1]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest, "little")
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * MULTIPLIERS[1]
    values = (values ^ values >> 27) * MULTIPLIERS[2]
    return values ^ values >> 31


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, family: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` words at each start. Hash families 0 to 2 are independent."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes *= MULTIPLIERS[family]
        hashes += word_hashes[offset:][starts]
    return mix64(hashes)
