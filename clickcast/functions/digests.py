"""Vectorised MD5 (RFC 1321) over arrays of tokens, for use on executors.

The per-call overhead of `hashlib` far exceeds the cost of hashing a short token, so tokens that
fit in a single block are batched through the 64 MD5 steps with NumPy.
"""

from __future__ import annotations

import math
from hashlib import md5

import numpy as np
import pyarrow as pa

MAX_SINGLE_BLOCK_BYTES = 55
# Sized so that the MD5 state of a batch fits in the CPU cache.
TOKEN_BATCH_SIZE = 1 << 15

_INITIAL_STATE = np.array(
    [[0x67452301], [0xEFCDAB89], [0x98BADCFE], [0x10325476]], np.uint32
)
_SHIFTS = (
    [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
)
_SINE_CONSTANTS = [int(abs(math.sin(k + 1)) * 2**32) for k in range(64)]
_WORD_INDICES = [(k, 5 * k + 1, 3 * k + 5, 7 * k)[k // 16] % 16 for k in range(64)]
# Both tables are indexed by the number of token bytes in an 8-byte chunk, or -1 past the token end.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)] + [0], np.uint64)
_PADDING_MARKERS = np.array([0x80 << 8 * n for n in range(8)] + [0, 0], np.uint64)


def _md5_single_block(
    u64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's digest as four words. `u64_view[i]` holds the 8 bytes at offset i."""
    words = {14: (8 * lengths).astype(np.uint32)}
    for k in range(lengths.max() // 8 + 1):
        n_bytes = np.clip(lengths - 8 * k, -1, 8)
        chunk = u64_view[starts + 8 * k] & _MASKS.take(n_bytes) | _PADDING_MARKERS.take(
            n_bytes
        )
        words[2 * k], words[2 * k + 1] = chunk.astype(np.uint32), (chunk >> 32).astype(
            np.uint32
        )

    state = _INITIAL_STATE.repeat(len(starts), axis=1)
    (a, b, c, d), scratch = state, np.empty(len(starts), np.uint32)
    for step, (shift, sine, word_idx) in enumerate(
        zip(_SHIFTS, _SINE_CONSTANTS, _WORD_INDICES)
    ):
        if step < 32:
            selector, if_set, if_clear = (b, c, d) if step < 16 else (d, b, c)
            np.bitwise_xor(if_set, if_clear, out=scratch)
            scratch &= selector
            scratch ^= if_clear
        elif step < 48:
            np.bitwise_xor(b, c, out=scratch)
            scratch ^= d
        else:
            np.invert(d, out=scratch)
            scratch |= b
            scratch ^= c
        a += scratch
        a += sine
        if word_idx in words:
            a += words[word_idx]
        np.left_shift(a, shift, out=scratch)
        a >>= 32 - shift
        a |= scratch
        a += b
        a, b, c, d = d, a, b, c
    return np.stack(state + _INITIAL_STATE, axis=1, dtype="<u4")


def md5_digests(tokens: pa.LargeBinaryArray) -> np.ndarray:
    """Return a (2, n) array with the high and low 64 bits of each token's MD5 digest."""
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(tokens) + 1, 8 * tokens.offset)
    padded = np.concatenate(
        [np.frombuffer(data, np.uint8, offsets[-1]), np.zeros(64, np.uint8)]
    )
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    digests = np.empty(len(tokens), "V16")

    short_idx = np.flatnonzero(lengths <= MAX_SINGLE_BLOCK_BYTES)
    for start in range(0, len(short_idx), TOKEN_BATCH_SIZE):
        idx = short_idx[start : start + TOKEN_BATCH_SIZE]
        digests[idx] = (
            _md5_single_block(u64_view, offsets[idx], lengths[idx]).view("V16").ravel()
        )
    long_idx = np.flatnonzero(lengths > MAX_SINGLE_BLOCK_BYTES)
    long_tokens = tokens.take(long_idx).to_numpy(zero_copy_only=False)
    digests[long_idx] = np.frombuffer(
        b"".join([md5(t).digest() for t in long_tokens]), "V16"
    )
    return digests.view(">u8").reshape(-1, 2).T.astype(np.uint64, order="C")


def digest_buckets(digests: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each digest from `md5_digests`, read as a 128-bit integer, modulo `n_buckets`."""
    high, low = digests
    if 2**64 % n_buckets == 0:
        return low & (n_buckets - 1)
    return (high % n_buckets * (2**64 % n_buckets) + low % n_buckets) % n_buckets
