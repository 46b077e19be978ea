"""Vectorized XXH64 for many short strings. A library call per string costs several times the hashing itself."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5

# Inputs of at least this length are hashed in stripes, so they fall back to the xxhash library.
_STRIPE_BYTES = 32


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte range."""
    padded = data.tobytes() + bytes(8)
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + (seed + PRIME_5) % 2**64
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        lane = (
            _rotate_left(words[np.minimum(starts + offset, ends)] * PRIME_2, 31)
            * PRIME_1
        )
        hashes = np.where(
            lengths >= offset + 8,
            _rotate_left(hashes ^ lane, 27) * PRIME_1 + PRIME_4,
            hashes,
        )

    tail = words[ends - (lengths & 7)]
    has_half_word = lengths & 4 > 0
    hashes = np.where(
        has_half_word,
        _rotate_left(hashes ^ (tail & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2 + PRIME_3,
        hashes,
    )
    tail = np.where(has_half_word, tail >> 32, tail)
    for byte_index in range(3):
        mixed = (
            _rotate_left(hashes ^ (tail >> 8 * byte_index & 0xFF) * PRIME_5, 11)
            * PRIME_1
        )
        hashes = np.where(lengths & 3 > byte_index, mixed, hashes)

    hashes = (hashes ^ hashes >> 33) * PRIME_2
    hashes = (hashes ^ hashes >> 29) * PRIME_3
    hashes ^= hashes >> 32
    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    long_ranges = zip(
        starts[long_indices].tolist(), ends[long_indices].tolist(), strict=True
    )
    hashes[long_indices] = [
        xxh64_intdigest(padded[start:end], seed) for start, end in long_ranges
    ]
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
