"""Removing passages that repeat across documents or within one.

A passage is a run of consecutive sentences that has enough words.  From every
sentence, the shortest such run forwards and the shortest backwards are hashed,
so a repeated passage is covered up to both of its ends.  Each hash's first
document keeps the run; sentences that any later occurrence covers are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import corpus_table, unused_name
from tillroll.workspace import materialise, scratch_dir

# Largest share of all repeated runs that one task takes, so at most 1000 runs are dealt over several.
TASK_SHARE = 1e-3


def _codes(marks: str) -> dict[int, list[int]]:
    """Marks as numbers made of their UTF-8 bytes, by their length."""
    found = [m.encode() for m in marks]
    return {n: [int.from_bytes(m) for m in found if len(m) == n] for n in (1, 2, 3)}


_STOPS = _codes(".!?。！？．｡।॥؟۔።")
_CLOSERS = _codes("\"')]}»”’›」』）］】》〉｣“‘«")  # some languages close with the last three


def _mark_size(data: np.ndarray, ends: np.ndarray, marks: dict[int, list[int]]) -> np.ndarray:
    """Bytes of the mark that ends at each place, or 0."""
    size = np.zeros(len(ends), dtype=np.int64)
    for n, codes in marks.items():
        code = np.zeros(len(ends), dtype=np.int64)
        for k in range(n):
            code = code << 8 | data[np.maximum(ends - n + k, 0)]
        size[np.isin(code, codes)] = n
    return size


def _closes(data: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether a stop ends at each place, or before the quotation marks and brackets there."""
    at, left = ends.copy(), np.arange(len(ends))
    while len(left):
        size = _mark_size(data, at[left], _CLOSERS)
        more = (size > 0) & (at[left] - size > begins[left])
        left = left[more]
        at[left] -= size[more]
    size = _mark_size(data, at, _STOPS)
    return (size > 0) & (at - size >= begins)


def sentence_runs(data: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of sentences as text, hash, first byte and end byte in the text.

    A sentence ends at a word that closes with a stop, also within quotation marks or brackets,
    and at a line's end; the white space behind it belongs to it.  In scripts without spaces
    each character counts as a word.
    """
    hashes, starts, ends, firsts = words.hash_words(data, bounds, breaks=words.unspaced(data))
    n = len(hashes)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(n, dtype=bool)
    begins = bounds[np.searchsorted(bounds, starts, "right") - 1]
    # Without spaces, a mark right behind a stop still belongs to the sentence.
    size = ends[1:] - starts[1:]
    goes_on = (starts[1:] == ends[:-1]) & ((_mark_size(data, ends[1:], _CLOSERS) == size) | (_mark_size(data, ends[1:], _STOPS) == size))
    opens[1:] = _closes(data, ends[:-1], begins[:-1]) & ~goes_on | (lines[starts[1:]] > lines[ends[:-1]])
    opens[firsts[:-1][firsts[:-1] < n]] = True
    first = np.append(np.flatnonzero(opens), n)  # each sentence's first word, and the end
    text = np.searchsorted(firsts, first[:-1], "right") - 1
    low, high = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    each = np.arange(len(text))
    until = np.searchsorted(first, first[:-1] + min_words)  # end sentence of the run forwards
    since = np.searchsorted(first, first[1:] - min_words, "right") - 1  # first one of the run backwards
    forward, backward = until <= high, (since >= low) & (first[1:] >= min_words)
    spans = np.unique(np.concatenate([np.stack([each[forward], until[forward]], axis=1),
                                      np.stack([since[backward], each[backward] + 1], axis=1)]), axis=0)
    up, down = words.power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:n], out=total[1:])
    a, b = first[spans[:, 0]], first[spans[:, 1]]
    owner = text[spans[:, 0]]
    end_byte = np.where(spans[:, 1] < high[spans[:, 0]], np.append(starts, len(data))[b], bounds[owner + 1])
    return owner, words.mix((total[b] - total[a]) * down[a]), starts[a] - bounds[owner], end_byte - bounds[owner]


def repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """doc_id, text_hash, first_byte and end_byte of each run that an earlier document, or an
    earlier place in the same text, has too."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for a, _, data, bounds in words.chunks(batch.column(1)):
                text, run, first, end = sentence_runs(data, bounds, min_words)
                order = np.lexsort((first, run, text))
                text, run, first, end = text[order], run[order], first[order], end[order]
                again = np.zeros(len(run), dtype=bool)
                again[1:] = (run[1:] == run[:-1]) & (text[1:] == text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + a)), batch.column(2).take(pa.array(text + a)), pa.array(run.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(again)],
                    ["doc_id", "text_hash", "run", "first_byte", "end_byte", "again"])

    runs = (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text"))
            .mapInArrow(batches, "doc_id long, text_hash long, run long, first_byte int, end_byte int, again boolean"))
    owners = (runs.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.max("again").alias("twice"),
                                       F.count("run").alias("n"))
              .where("owner < last or twice").select("run", "owner", "n"))
    owners = materialise(owners, f"{scratch_dir(documents.sparkSession)}/owners")
    total = owners.agg(F.sum("n")).first()[0] or 0
    owners = owners.withColumn("parts", F.ceil(F.col("n") / max(1.0, TASK_SHARE * total)).cast("long"))
    # A run that very many documents share is dealt over several tasks.
    dealt = runs.join(F.broadcast(owners.where("parts > 1").select("run", "parts")), "run", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id", "first_byte"), "parts"), F.lit(0).cast("long")))
    owners = owners.select("run", "owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return dealt.join(owners, ["run", "part"]).where("doc_id > owner or again").select("doc_id", "text_hash", "first_byte", "end_byte")


def _cut(text: str | None, spans: np.ndarray | None) -> str | None:
    if text is None or spans is None:
        return text
    data, kept, at = text.encode(), [], 0
    for span in sorted((s["first_byte"], s["end_byte"]) for s in spans):
        kept.append(data[at:max(at, span[0])])
        at = max(at, span[1])
    return b"".join([*kept, data[at:]]).decode().rstrip()


def remove_repeated_passages(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """Cut repeated passages of ``min_words`` words or more out of documents (doc_id, text).

    Returns every row and column, with the text that is left, and n_removed: the runs that an
    earlier occurrence covers.  The document with the smallest doc_id keeps a passage, once.
    White space and the case of A-Z don't matter.  A text that repeats elsewhere as a
    whole becomes empty; null texts stay null.  Rows of one doc_id count as one document: they
    keep what they share, and each text loses its own passages.  Rows without an id are
    left alone.  An existing n_removed column is replaced.
    """
    doc, key, found = (unused_name(documents, name) for name in ("doc", "key", "spans"))
    spans = (repeated_spans(documents, min_words).distinct().groupBy(F.col("doc_id").alias(doc), F.col("text_hash").alias(key))
             .agg(F.collect_list(F.struct("first_byte", "end_byte")).alias(found)))

    @F.pandas_udf("string")
    def left(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, cuts)], dtype=object)

    joined = documents.join(spans, (F.col("doc_id").cast("long") == F.col(doc)) & (F.xxhash64("text") == F.col(key)), "left")
    columns = [F.when(F.col(found).isNull(), F.col("text")).otherwise(left("text", found)).alias(c) if c == "text"
               else F.col(f"`{c}`") for c in documents.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size(found), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 25 words or more that an earlier document has."""
    found = remove_repeated_passages(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "text", "n_removed")
