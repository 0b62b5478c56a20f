"""Words and word hashes of whole texts, shared by the document operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. ``bytes.split`` cuts at exactly
these, and UTF-8 keeps every other character free of their bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MULTIPLIERS = np.array([int.from_bytes(hashlib.sha256(b"%d" % i).digest()[:8], "little") | 1
                        for i in range(16)], dtype=np.uint64)


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def lower(text: str | None) -> bytes:
    """UTF-8 text with A-Z in lower case."""
    return encode(text).translate(LOWER_ASCII)


SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_VALUES = np.array([int.from_bytes(hashlib.sha256(b"byte %d" % i).digest()[:8], "little")
                        for i in range(256)], dtype=np.uint64)
# Powers of an odd base and of its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
POWERS = {"base": np.ones(1, dtype=np.uint64), "inverse": np.ones(1, dtype=np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    if len(POWERS[kind]) < n:
        step = BASE if kind == "base" else pow(BASE, -1, 1 << 64)
        steps = np.full(max(n, 2 * len(POWERS[kind])), step, dtype=np.uint64)
        steps[0] = 1
        POWERS[kind] = np.cumprod(steps)
    return POWERS[kind][:n]


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash per word of a UTF-8 text, the same in every process.

    A running polynomial sum over the bytes gives each word's hash as the
    difference of two of its values.
    """
    data = np.frombuffer(raw, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers("base", len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers("inverse", len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` neighbouring words; shorter input gives one for the whole."""
    width = min(width, len(hashes))
    if not width:
        return hashes[:0]
    n = len(hashes) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * MULTIPLIERS[i]
    return mix(total)
