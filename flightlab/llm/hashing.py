"""Hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: One random odd-sized value per byte; the seed is fixed so that all processes agree.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLD_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xFF51AFD7ED558CCD],
                  dtype=np.uint64)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``data[start:end]``: random byte values times powers of an odd number."""
    total = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(len(data))))
    mixed = (total[ends] - total[starts]) * inverse_powers(len(data))[starts]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + (ends - starts).astype(np.uint64)
    return mixed ^ (mixed >> np.uint64(29))


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = np.cumprod(np.append(np.uint64(1), np.full(1 << max(19, n.bit_length()), base, dtype=np.uint64)))
    return _POWERS[base][:n]


def inverse_powers(n: int) -> np.ndarray:
    """The inverses of ``powers(n)``."""
    return powers(n, pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(texts: pa.Array, most_bytes: int = 1_500_000):
    """Lists of consecutive UTF-8 texts of bounded total size (null: empty); a longer text makes a list of its own."""
    out, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        if out and size + len(text) > most_bytes:
            yield out
            out, size = [], 0
        out.append(text)
        size += len(text)
    if out:
        yield out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int = 3) -> list[np.ndarray]:
    """The distinct hashes of each text's word sequences of ``size`` (at most five), in ascending order.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A shorter text has
    one hash for all its words, and a text without words has none.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(FOLD_CASE), dtype=np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    bounds = np.searchsorted(starts, np.append(0, np.cumsum(sizes + 1)) + 1).tolist()
    words = stretch_hashes(data, starts, ends)
    runs = sum((words[i:len(words) - size + 1 + i] * PLACES[i] for i in range(1, size)), words[:max(0, len(words) - size + 1)] * PLACES[0])
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            sets.append(mix((words[a:b] * PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0])
    return sets
