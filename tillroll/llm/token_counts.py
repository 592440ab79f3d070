"""Counting a byte-level BPE tokenizer's tokens.

Texts are cut into pre-tokens (see ``pre_tokens``).  A batch's distinct pre-tokens are
merged together (see ``pair_merges``), and the symbols that survive are counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.pair_merges import PairMerger, distinct_pieces, merger_of
from tillroll.llm.pre_tokens import spaced_starts
from tillroll.llm.tables import corpus_table
from tillroll.llm.tokens import share_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Characters handled at once; one text may be longer.
CHUNK_CHARS = 1_000_000


def default_byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def count_tokens(texts: list[str | None], merger: PairMerger) -> np.ndarray:
    """Tokens of each text; a special token's string counts as that token."""
    found = np.zeros(len(texts), dtype=np.int64)
    parts, owner = [], []
    for k, text in enumerate(texts):
        split = merger.special.split(text or "")
        found[k] = len(split) - 1
        parts += split
        owner += [k] * len(split)
    joined = "".join(parts)
    if not joined:
        return found
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    data = np.frombuffer(joined.encode(), np.uint8)
    bounds = np.append(0, np.cumsum([len(p) for p in parts]))
    opens = spaced_starts(codes, bounds)
    byte_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first, end = byte_at[opens], byte_at[np.append(opens[1:], len(codes))]
    pieces, starts, same = distinct_pieces(data, first, end)
    own = np.add.reduceat(merger.merge(pieces, starts) >= 0, starts[:-1], dtype=np.int64)
    text = np.array(owner)[np.searchsorted(bounds, opens, "right") - 1]
    return found + np.bincount(text, weights=own[same], minlength=len(texts)).astype(np.int64)


def with_token_counts(documents: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Every document's doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is a byte-level BPE file of the tokenizers library.  Texts (doc_id, text) are
    counted whole, without tokens added around them.  A null text has none.  Each row is counted
    by itself, so repeated rows and null ids stay; other columns are ignored.
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer or default_byte_tokenizer())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(shared.value)
        for batch in rows:
            texts = batch.column(1).to_pylist()
            tokens, at = np.zeros(len(texts), dtype=np.int64), 0
            ends = np.cumsum([len(t or "") for t in texts])
            while at < len(texts):
                before = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, "right")))
                tokens[at:end] = count_tokens(texts[at:end], merger)
                at = end
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(batches, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of all documents, and which have more than 512 tokens."""
    return with_token_counts(corpus_table(spark, root, "documents"))
