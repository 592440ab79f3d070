"""Word hashes of whole text columns, computed on the bytes of Arrow arrays.

Words are maximal runs of word bytes of the lower-cased UTF-8 text, so a word
definition is a set of bytes.  Each word gets a 64-bit hash, and texts are
described by the hashes of their words in order.  Everything here works on one
Arrow batch inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(int(_BASE), -1, 2**64))
_MIX_1, _MIX_2 = U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)

# Lower-cases A-Z and leaves every other byte alone.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]

# Bytes of words parted by ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Bytes of text hashed at once; one text may be longer.
CHUNK_BYTES = 1_000_000

_powers = {"up": np.ones(1, dtype=U64), "down": np.ones(1, dtype=U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> U64(30))) * _MIX_1
    x = (x ^ (x >> U64(27))) * _MIX_2
    return x ^ (x >> U64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, for n positions at least."""
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each begins
    (with the end of the last); null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces (Chinese, Japanese, Thai and others) begin and end."""
    lead = np.flatnonzero(data >= 0xE0)
    a, b = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    alone = ((a >= 0xE3) & (a <= 0xE9) | (a == 0xE0) & (b >= 0xB8) | (a == 0xE1) & np.isin(b, [0x80, 0x81, 0x9E, 0x9F])
             | (a == 0xEF) & (b >= 0xBC) & (b <= 0xBE) | (a == 0xF0) & (b >= 0xA0) & (b <= 0xB2))
    at = lead[alone]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[at] = breaks[at + 3 + (data[at] == 0xF0)] = True
    return breaks[:-1]


def hash_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray = SPACED, breaks: np.ndarray | None = None,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first byte and end byte of each word, and the index of each
    text's first word (with the end of the last text).  Words also part at ``breaks``."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, U64), none, none, np.zeros(len(bounds), np.int64)
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if breaks is not None:
        first |= breaks & inside
        last[:-1] |= breaks[1:] & inside[:-1]
    begin = bounds[:-1][bounds[:-1] < bounds[1:]]  # of the texts that aren't empty
    first[begin] = inside[begin]
    last[begin[1:] - 1] = inside[begin[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = power_tables(n + 1)
    total = np.zeros(n + 1, dtype=U64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES: first text, end, bytes and bounds."""
    data, bounds = text_bytes(texts)
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        end = min(end, n)
        yield at, end, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end
    pa.default_memory_pool().release_unused()  # idle workers would keep it


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words in each text, and where
    each text's begin.  A text of fewer words, but not none, has one run: all
    its words."""
    n_words = np.diff(firsts)
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(n_runs)])
    if bounds[-1] == 0:
        return np.zeros(0, U64), bounds
    # A run's k-th word is missing where a short text ends.
    text = np.repeat(np.arange(len(n_runs)), n_runs)
    at = np.arange(bounds[-1]) - bounds[text] + firsts[text]
    short = n_words[text] < size
    out = np.full(len(at), U64(size), dtype=U64)
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(short & (at + k >= firsts[text + 1]), U64(0), word)
        out = out * _BASE + word
    return mix(out), bounds
