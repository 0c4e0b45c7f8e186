"""Vectorised base-62 encoding of SHA-256 digests.

A digest is read as one unsigned, big-endian 256-bit integer and written in
base 62, most significant digit first, without leading zeros.  The work is done
on whole Arrow batches with NumPy: each digest is split into eight 32-bit words
and long-divided by 62**5 nine times in ``uint64``, so no Python integer is
built per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Digit symbols for the values 0 to 61, in order: 0-9, then a-z, then A-Z.
BASE62_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

DIGEST_BYTES = 32
# 62**5 < 2**32, so a remainder shifted left by 32 bits still fits in uint64.
_CHUNK_DIGITS = 5
_CHUNK_BASE = np.uint64(62**_CHUNK_DIGITS)
# 62**45 > 2**256: nine chunks of five digits hold any digest.
_CHUNKS = 9
_MAX_DIGITS = _CHUNKS * _CHUNK_DIGITS
_SYMBOLS = np.frombuffer(BASE62_ALPHABET.encode("ascii"), dtype=np.uint8)


def _digest_words(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the digests as an (n, 8) uint64 array of big-endian words, plus a validity mask."""
    n = len(digests)
    valid = np.ones(n, dtype=bool)
    if digests.null_count:
        valid = ~np.asarray(digests.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        digests = digests.fill_null(b"\0" * DIGEST_BYTES)
    if not pa.types.is_binary(digests.type):
        digests = digests.cast(pa.binary())
    offsets = np.frombuffer(digests.buffers()[1], dtype=np.int32, count=n + 1, offset=digests.offset * 4)
    if n and not np.all(np.diff(offsets) == DIGEST_BYTES):
        raise ValueError("every digest must be exactly 32 bytes")
    data = np.frombuffer(digests.buffers()[2], dtype=np.uint8) if n else np.empty(0, dtype=np.uint8)
    raw = data[offsets[0] : offsets[-1]].reshape(n, DIGEST_BYTES)
    return raw.view(">u4").astype(np.uint64), valid


def encode_digests(digests: pa.Array, length: int | None = None) -> pa.Array:
    """Encode 32-byte digests in base 62 and keep the leftmost ``length`` characters.

    ``length=None`` keeps the full encoding (at most 43 characters).  A zero
    digest encodes to the empty string.  NULL inputs give NULL outputs.
    """
    if isinstance(digests, pa.ChunkedArray):
        digests = digests.combine_chunks()
    if length is not None and length < 1:
        raise ValueError("length must be positive or None")
    words, valid = _digest_words(digests)
    n = words.shape[0]

    chunks = np.empty((n, _CHUNKS), dtype=np.uint64)
    for position in range(_CHUNKS - 1, -1, -1):
        remainder = np.zeros(n, dtype=np.uint64)
        for j in range(words.shape[1]):
            current = (remainder << np.uint64(32)) | words[:, j]
            quotient = current // _CHUNK_BASE
            remainder = current - quotient * _CHUNK_BASE
            words[:, j] = quotient
        chunks[:, position] = remainder

    digits = np.empty((n, _MAX_DIGITS), dtype=np.uint8)
    for k in range(_CHUNK_DIGITS - 1, -1, -1):
        digits[:, k::_CHUNK_DIGITS] = (chunks % np.uint64(62)).astype(np.uint8)
        chunks //= np.uint64(62)

    nonzero = digits != 0
    first = np.where(nonzero.any(axis=1), nonzero.argmax(axis=1), _MAX_DIGITS)
    lengths = _MAX_DIGITS - first
    if length is not None:
        lengths = np.minimum(lengths, length)
    lengths = np.where(valid, lengths, 0)

    position = np.arange(_MAX_DIGITS)
    keep = (position >= first[:, None]) & (position < (first + lengths)[:, None])
    data = _SYMBOLS[digits][keep]
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    validity = None if valid.all() else pa.array(valid).buffers()[1]
    return pa.StringArray.from_buffers(
        n, pa.py_buffer(offsets), pa.py_buffer(data.tobytes()), validity, int((~valid).sum())
    )
