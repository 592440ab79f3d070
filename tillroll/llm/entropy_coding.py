"""Range asymmetric numeral systems with static frequencies, in numpy.

A block of symbols is dealt over interleaved lanes, each with a 64-bit state, and
every step codes one symbol of each lane.  At checkpoints the coder notes all
states and the place in the output, so decoding can start there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

U64 = np.uint64
SCALE_BITS = 20
LANES = 2048
# Steps between checkpoints: about half a million symbols.
CHECKPOINT_STEPS = 256
_LOWEST_BITS, _WORD_BITS = 31, 32


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies that add up to 2**SCALE_BITS, none zero where a count isn't."""
    counts = np.asarray(counts, dtype=np.float64)
    scale, occurs = 1 << SCALE_BITS, counts > 0
    if not occurs.any():
        return np.zeros(len(counts), dtype=np.int64)
    if occurs.sum() > scale:
        raise ValueError(f"more than {scale} different symbols")
    out = np.where(occurs, np.maximum(1, np.floor(counts * (scale / counts.sum()))), 0).astype(np.int64)
    # What rounding took from or gave to the sum goes to or comes from the frequent ones.
    order = np.argsort(-out, kind="stable")
    rest = scale - int(out.sum())
    if rest > 0:
        out[order[0]] += rest
    for k in order:
        if rest >= 0:
            break
        take = min(-rest, int(out[k]) - 1)
        out[k] -= take
        rest += take
    return out


@dataclass
class Model:
    """Frequencies with the tables that coding needs."""

    frequencies: np.ndarray

    def __post_init__(self) -> None:
        self.size = self.frequencies.astype(U64)
        self.first = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(U64)
        self.symbol = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies)


def encode(symbols: np.ndarray, model: Model) -> tuple[bytes, bytes]:
    """A block's output words, and its checkpoints: for each its place in the
    words followed by the lanes' states."""
    state = np.full(LANES, 1 << _LOWEST_BITS, dtype=U64)
    steps = -(-len(symbols) // LANES)
    words: list[np.ndarray] = []
    states: dict[int, np.ndarray] = {}
    bits, word_bits = U64(SCALE_BITS), U64(_WORD_BITS)
    top = U64(_LOWEST_BITS + _WORD_BITS - SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        now = symbols[step * LANES:(step + 1) * LANES]
        x, size = state[:len(now)], model.size[now]
        over = x >= size << top
        words.append(x[over].astype("<u4"))
        x = np.where(over, x >> word_bits, x)
        quotient = x // size
        state[:len(now)] = (quotient << bits) + (x - quotient * size) + model.first[now]
        if step % CHECKPOINT_STEPS == 0:
            states[step] = state.copy()
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    checkpoints = b"".join(np.concatenate([[U64(places[s])], states[s]]).astype("<u8").tobytes()
                           for s in sorted(states))
    return b"".join(w.tobytes() for w in words), checkpoints


def decode_from(words: bytes, checkpoints: bytes, n_symbols: int, model: Model, checkpoint: int) -> np.ndarray:
    """The symbols from one checkpoint up to the next."""
    marks = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
    at, state = int(marks[checkpoint][0]), marks[checkpoint][1:].astype(U64)
    source = np.frombuffer(words, "<u4")
    first = checkpoint * CHECKPOINT_STEPS * LANES
    out = np.empty(min(n_symbols - first, CHECKPOINT_STEPS * LANES), dtype=np.uint32)
    bits, low = U64(SCALE_BITS), U64((1 << SCALE_BITS) - 1)
    for k in range(0, len(out), LANES):
        x = state[:len(out) - k]
        slot = x & low
        symbol = model.symbol[slot]
        x = model.size[symbol] * (x >> bits) + slot - model.first[symbol]
        under = np.flatnonzero(x < U64(1 << _LOWEST_BITS))
        x[under] = x[under] << U64(_WORD_BITS) | source[at:at + len(under)]
        at += len(under)
        state[:len(x)] = x
        out[k:k + len(x)] = symbol
    return out


def decode(words: bytes, checkpoints: bytes, n_symbols: int, model: Model) -> np.ndarray:
    """A whole block's symbols."""
    n = -(-n_symbols // (CHECKPOINT_STEPS * LANES))
    parts = [decode_from(words, checkpoints, n_symbols, model, k) for k in range(n)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
