"""Byte-pair merges of many pre-tokens at once, by the merge list of a tokenizer file.

Pre-tokens lie one after another in one array of symbols, each a sequence of its own
length.  In every step each sequence merges its pair of the lowest rank, wherever it
occurs, all at once, until no sequence has a pair left.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

from tillroll.llm import words

_NEVER = np.int32(2**31 - 1)
_BYTE_VALUES = np.random.default_rng(20_261_101).integers(1, 2**63, 256, dtype=np.uint64)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible
    ones stand for themselves, the others follow in order from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def distinct_pieces(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pieces among those from ``first`` to ``end``: their bytes, where each
    begins (with the end of the last), and which of them each piece is.  Equal hashes tell them."""
    up, down = words.power_tables(len(data) + 1)
    total = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[:len(data)]))
    _, example, same = np.unique(words.mix((total[end] - total[first]) * down[first]), return_index=True, return_inverse=True)
    first, sizes = first[example], (end - first)[example]
    starts = np.append(0, np.cumsum(sizes))
    return data[np.arange(starts[-1]) + np.repeat(first - starts[:-1], sizes)], starts, same


class PairMerger:
    """The merges of a byte-level BPE tokenizer file as arrays.

    Symbols are bytes, bytes that end a pre-token (from 256 on, if the file marks
    those), and merged pairs (from 512 on, by rank).
    """

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        if model["type"] != "BPE" or model["ignore_merges"] or model["continuing_subword_prefix"] or model["byte_fallback"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in file["added_tokens"]) or r"(?!)")
        self.suffix = model["end_of_word_suffix"] or ""
        written = byte_alphabet()
        number = dict(written)
        if self.suffix:
            number |= {c + self.suffix: 256 + b for c, b in written.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.empty(len(merges), dtype=np.uint64)
        self._neighbours = np.zeros((256, 256), dtype=bool)  # bytes that are next to each other in some token
        for rank, (left, right) in enumerate(merges):
            if left + right in number:
                raise ValueError("a token that two merges make doesn't keep to the order of ranks")
            number[left + right] = 512 + rank
            keys[rank] = number[left] << 32 | number[right]
            self._neighbours[written[left[-1]], written[right[0]]] = True
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        unmerged = np.arange(512)
        self._rank_of_bytes = self._find(np.repeat(unmerged, 512), np.tile(unmerged, 512)).reshape(512, 512)
        #: The vocabulary's id of each symbol.
        self.ids = np.zeros(512 + len(merges), dtype=np.uint32)
        for token, symbol in number.items():
            self.ids[symbol] = model["vocab"][token]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NEVER)

    def merge(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The symbols that are left of pre-tokens, given the bytes of all and where each begins
        (with the end of the last).  A symbol stands at its first byte, -1 at the others."""
        symbols = data.astype(np.int32)
        if not len(data):
            return symbols
        # No token reaches over bytes that are never neighbours, so sequences part there too.
        parts = np.ones(len(data), dtype=bool)
        parts[1:] = ~self._neighbours[data[:-1], data[1:]]
        parts[starts[:-1]] = True
        if self.suffix:
            symbols[starts[1:] - 1] += 256
        place, sequence = np.arange(len(data)), np.cumsum(parts)
        ranks = np.append(np.where(parts[1:], _NEVER, self._rank_of_bytes[symbols[:-1], symbols[1:]]), _NEVER)  # with the next symbol
        while True:
            first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(ranks))))
            going = lowest < _NEVER
            if not going.any():
                return symbols
            place, sequence, ranks, lowest = place[going], sequence[going], ranks[going], lowest[going]
            at = np.flatnonzero(ranks == lowest)
            # Of pairs that overlap, as in "aaa", every second one merges, from the left.
            run = np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[place[at]] = 512 + ranks[at]
            symbols[place[at + 1]] = -1
            changed = np.zeros(len(place), dtype=bool)
            changed[at] = changed[at[at > 0] - 1] = True
            stays = np.ones(len(place), dtype=bool)
            stays[at + 1] = False
            place, sequence, ranks, changed = place[stays], sequence[stays], ranks[stays], np.flatnonzero(changed[stays])
            after = np.minimum(changed + 1, len(place) - 1)
            joined = (after > changed) & (sequence[after] == sequence[changed])
            ranks[changed] = np.where(joined, self._find(symbols[place[changed]], symbols[place[after]]), _NEVER)


@lru_cache(maxsize=2)
def merger_of(content: str) -> PairMerger:
    """A worker reads a tokenizer file once."""
    return PairMerger(content)
