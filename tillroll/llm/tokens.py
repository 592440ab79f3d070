"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

White space parts texts into pieces that are tokenized independently, so the distinct
pieces of many texts are merged together.  That holds for BPE tokenizers which drop
white space and lower-case.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.pair_merges import distinct_pieces, merger_of
from tillroll.llm.pre_tokens import SPACE, character_kinds, word_spans

# Spark runs a task on every core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

TOKENIZER_FILE = "word_bpe_49k.json"
# Ends each document.
END_ID = 2
# Characters encoded at once; one text may be longer.
CHUNK_CHARS = 1_000_000


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """A tokenizer file's content for the executors, which need not see the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> Tokenizer:
    """A worker reads the tokenizer once; that takes longer than a small task."""
    return Tokenizer.from_str(content)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, content: str):
        self._content = content
        self._merger = merger_of(content)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of whole texts in their order; none for a null or blank one."""
        at = 0
        while at < len(texts):
            end, held = at, 0
            while end < len(texts) and (end == at or held + len(texts[end] or "") <= CHUNK_CHARS):
                held += len(texts[end] or "")
                end += 1
            yield from self._encode(texts[at:end])
            at = end

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        # The tokenizer itself places special tokens; few texts have their strings.
        special = {k: t for k, t in enumerate(texts) if t and self._merger.special.search(t)}
        texts = ["" if k in special else t or "" for k, t in enumerate(texts)]
        joined = "".join(texts)
        ids, bounds = self._ids(joined, np.append(0, np.cumsum([len(t) for t in texts]))) if joined else (b"", [0] * (len(texts) + 1))
        found = [ids[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:])]
        for k, text in special.items():
            found[k] = np.array(_tokenizer(self._content).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return found

    def _ids(self, joined: str, bounds: np.ndarray) -> tuple[bytes, list[int]]:
        """The ids of texts written one after another, and where each text's begin."""
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        data = np.frombuffer(joined.encode(), np.uint8)
        space = character_kinds()[codes] == SPACE
        opens, closes = ~space, ~space
        opens[1:] &= space[:-1]
        closes[:-1] &= space[1:]
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(codes))]
        opens[inner], closes[inner - 1] = ~space[inner], ~space[inner - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        if not len(first):
            return b"", [0] * len(bounds)
        byte_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        pieces, starts, same = distinct_pieces(data, byte_at[first], byte_at[last + 1])
        ids, begins, tokens = self._ids_of_pieces(pieces, starts)
        sizes = tokens[same]
        ends = np.append(0, np.cumsum(sizes))
        every = ids[np.arange(ends[-1]) + np.repeat(begins[same] - ends[:-1], sizes)]
        return every.astype("<u4").tobytes(), ends[np.searchsorted(first, bounds)].tolist()

    def _ids_of_pieces(self, pieces: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct pieces, where each piece's begin, and how many it has."""
        ascii_only = np.maximum.reduceat(pieces, starts[:-1]) < 128
        order = np.argsort(~ascii_only, kind="stable")
        sizes = np.diff(starts)[order]
        ends = np.cumsum(sizes + 1)
        spaced = np.full(ends[-1], 32, np.uint8)  # a space behind each piece
        at = np.arange(len(pieces)) + np.repeat(np.arange(len(order)), sizes)
        spaced[at] = pieces[at + np.repeat(starts[order] - ends + sizes + 1, sizes)]
        text, plain = spaced.tobytes(), int(ends[ascii_only.sum() - 1]) if ascii_only.any() else 0
        text = text[:plain].decode().lower() + _tokenizer(self._content).normalizer.normalize_str(text[plain:].decode())
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        data = np.frombuffer(text.encode(), np.uint8)
        first, end = word_spans(codes)
        byte_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        sizes = byte_at[end] - byte_at[first]
        bounds = np.append(0, np.cumsum(sizes))
        symbols = self._merger.merge(data[np.arange(bounds[-1]) + np.repeat(byte_at[first] - bounds[:-1], sizes)], bounds)
        own = np.bincount(np.cumsum(codes == 32)[first], np.add.reduceat(symbols >= 0, bounds[:-1], dtype=np.int64), len(order))
        begins, tokens = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        tokens[order], begins[order] = own, np.cumsum(own) - own
        return self._merger.ids[symbols[symbols >= 0]], begins, tokens
