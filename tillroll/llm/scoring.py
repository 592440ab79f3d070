"""Language-model scores from a log-frequency Bloom filter.

The filter holds word pairs together with a level of their count: a pair of level
n is in it n times, as (pair, 1) to (pair, n).  Asking for one level after
another until one is missing gives the count back, on a logarithmic scale.

Words count exactly, by a join.  Every pair is stored.  The filter is cut into slices by
the pairs' hashes, whose number grows with the corpus.  As many slices as fit a fixed
size are broadcast at a time; all texts ask them about their pairs, and the scores of
the rounds add up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import corpus_table
from tillroll.workspace import materialise, scratch_dir

# Words of the corpus for each slice of the filter, and so its most pairs.
SLICE_WORDS = 4_000_000
# Slices that are broadcast at a time, together; a single slice takes less.
BROADCAST_BYTES = 128_000_000
# How many words' worth of single-word probability is mixed into what follows a word.
PRIOR = 300.0
# The counts that levels stand for, up to 10**13: each a quarter above the one before, in whole numbers.
LEVELS = np.unique(np.ceil(1.25 ** np.arange(135))).astype(np.int64)
# For each stored level; with three probes about one in 150 answers is wrong.
BITS_PER_ENTRY = 12
PROBES = 3
SEGMENT_BYTES = 8_000_000
_END = np.uint64(0x5851F42D4C957F2D)
_SEGMENT = "segment long, doc_ids array<long>, ends array<long>, learned array<boolean>, vocabulary binary, codes binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def is_held_out(doc_id: int | None, parts: int = 7, part: int = 2) -> bool:
    """Whether a document is kept from learning, by the checksum of its id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == part


def _segments(documents: DataFrame) -> DataFrame:
    """Runs of documents as codes of their own vocabulary; each ends with the end word."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, held = 0, 0
        ids: list[int | None] = []
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def full() -> pa.RecordBatch:
            vocabulary, codes, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            # Frequent words have small codes, whose upper bytes take next to nothing.
            order = np.argsort(-n, kind="stable")
            code = np.empty(len(order), dtype="<u4")
            code[order] = np.arange(len(order))
            packed = pa.compress(code[codes].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
            columns = [[segment], [ids], [np.cumsum(np.concatenate(sizes))], [[not is_held_out(i) for i in ids]],
                       [vocabulary[order].tobytes()], [packed]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [c.split()[0] for c in _SEGMENT.split(", ")])

        for batch in rows:
            for a, b, data, bounds in words.chunks(batch.column(1)):
                hashes, _, _, firsts = words.hash_words(data, bounds)
                parts.append(np.insert(hashes, firsts[1:], _END))
                sizes.append(np.diff(firsts) + 1)
                ids += batch.column(0)[a:b].to_pylist()
                held += len(data)
                if held >= SEGMENT_BYTES:
                    yield full()
                    segment, held, ids, parts, sizes = segment + 1, 0, [], [], []
        if ids:
            yield full()

    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, _SEGMENT)
            .withColumn("segment", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("segment")))


def _arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A segment's vocabulary, codes, document ends, and which words are learned from."""
    ends = np.array(row["ends"], dtype=np.int64)
    learned = np.repeat(np.array(row["learned"], dtype=bool), np.diff(ends, prepend=0))
    size = 4 * int(ends[-1])
    codes = np.frombuffer(pa.decompress(row["codes"], size, "zstd"), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]
    return np.frombuffer(row["vocabulary"], "<u8"), codes, ends, learned


def _slices_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each hash; slices are ranges of hashes, so sorted ones stay together."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _pairs(vocabulary: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that follow another in their document, and the hash of each such pair."""
    follows = np.ones(len(codes), dtype=bool)
    follows[np.concatenate([[0], ends[:-1]])] = False
    at = np.flatnonzero(follows)
    return at, words.mix((vocabulary * np.uint64(3))[codes[at - 1]] + words.mix(vocabulary)[codes[at]])


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of runs of values, one binary for each run."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of binaries, and the bounds of each one's."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _by_slice(segment: int, hashes: np.ndarray, n: np.ndarray, slices: int, kind: str) -> pa.RecordBatch:
    """Sorted hashes and their counts as one row for each slice."""
    part = _slices_of(hashes, slices)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = np.append(starts, len(hashes))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(starts), segment)), pa.array(part[starts]), _packed(hashes.astype(kind), bounds), _packed(n.astype("<u4"), bounds)],
        ["segment", "slice", "hashes", "n"])


_ASKED = "segment long, slice long, hashes binary, n binary"


def _word_counts(segments: DataFrame, slices: int) -> DataFrame:
    """How often the words of each segment and slice occur in all documents learned from, in
    the order of their hashes, and on one row of each slice how many of its words occur there."""
    def asked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                vocabulary, codes, _, learned = _arrays(row)
                order = np.argsort(vocabulary)
                yield _by_slice(row["segment"], vocabulary[order], np.bincount(codes[learned], minlength=len(order))[order], slices, "<u8")

    def answered(rows: pa.Table) -> pa.Table:
        hashes, bounds = _unpacked(rows["hashes"], "<u8")
        hashes, back = np.unique(hashes, return_inverse=True)
        counts = np.bincount(back, _unpacked(rows["n"], "<u4")[0]).astype("<u8")
        known = np.zeros(rows.num_rows, dtype=np.int64)
        known[0] = (counts > 0).sum()
        return pa.table({"segment": rows["segment"], "slice": rows["slice"], "counts": _packed(counts[back], bounds), "known": pa.array(known)})

    return (segments.select("segment", "ends", "learned", "vocabulary", "codes").mapInArrow(asked, _ASKED)
            .groupBy("slice").applyInArrow(answered, "segment long, slice long, counts binary, known long"))


def _pair_filter(segments: DataFrame, slices: int) -> DataFrame:
    """The filter's slices: slice, its number of bits, and the bits."""
    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                vocabulary, codes, ends, learned = _arrays(row)
                at, pairs = _pairs(vocabulary, codes, ends)
                # Within a slice, the lower half of the hash tells pairs apart better than the filter does.
                yield _by_slice(row["segment"], *np.unique(pairs[learned[at]], return_counts=True), slices, "<u4")

    def stored(rows: pa.Table) -> pa.Table:
        pairs, back = np.unique(_unpacked(rows["hashes"], "<u4")[0], return_inverse=True)
        n = np.bincount(back, _unpacked(rows["n"], "<u4")[0])
        levels = np.searchsorted(LEVELS, n, "right")
        own = CountFilter(int(levels.sum()) * BITS_PER_ENTRY)
        own.add(pairs.astype(np.uint64), levels)
        return pa.table({"slice": rows["slice"][:1], "size": [own.size], "bits": pa.array([own.bits.tobytes()], pa.binary())})

    return (segments.select("segment", "ends", "learned", "vocabulary", "codes").mapInArrow(counted, _ASKED)
            .groupBy("slice").applyInArrow(stored, "slice long, size long, bits binary"))


class CountFilter:
    """A Bloom filter of (key, level) entries."""

    def __init__(self, size: int, bits: bytes | None = None):
        self.size = max(64, size)
        self.bits = np.zeros(self.size // 8 + 1, dtype=np.uint8) if bits is None else np.frombuffer(bits, np.uint8)

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        key = words.mix(keys + words.mix(np.array([level], dtype=np.uint64)))
        step = words.mix(key) | np.uint64(1)
        for k in range(PROBES):
            yield (key + np.uint64(k) * step) % np.uint64(self.size)

    def add(self, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(keys[levels >= level], level):
                np.bitwise_or.at(self.bits, place >> np.uint64(3), (1 << (place & np.uint64(7))).astype(np.uint8))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Each key's highest level without a gap below it; 0 if it isn't there."""
        out, left, level = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 1
        while len(left):
            there = np.ones(len(left), dtype=bool)
            for place in self._places(keys[left], level):
                there &= self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
            left = left[there]
            out[left] = level
            level += 1
        return out


def _rounds(filter_: DataFrame, slices: int) -> Iterator[tuple[int, int]]:
    """Ranges of slices that are broadcast together."""
    sizes = {r["slice"]: r["size"] // 8 for r in filter_.select("slice", "size").collect()}
    first, held = 0, 0
    for k in range(slices):
        if held and held + sizes.get(k, 0) > BROADCAST_BYTES:
            yield first, k
            first, held = k, 0
        held += sizes.get(k, 0)
    yield first, slices


def _partial_scores(ready: DataFrame, filter_: DataFrame, slices: int, first: int, end: int, total: int, distinct: int) -> DataFrame:
    """What the pairs in a range of slices, and in the first one also all single words, add to each document's scores."""
    # One partition after another, so that the driver's JVM never holds all of them.
    rows = filter_.where(F.col("slice").between(first, end - 1)).toLocalIterator()
    shared = filter_.sparkSession.sparkContext.broadcast({r["slice"]: CountFilter(r["size"], r["bits"]) for r in rows})

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                vocabulary, codes, ends, _ = _arrays(row)
                c = np.empty(len(vocabulary), dtype=np.int64)
                c[np.argsort(vocabulary)] = np.concatenate([np.frombuffer(x["counts"], "<u8") for x in sorted(row["counts"], key=lambda x: x["slice"])])
                single = np.log10((c + 1) / (total + distinct + 1))
                starts = np.concatenate([[0], ends[:-1]])
                score = np.zeros(len(codes))
                if first == 0:
                    score[starts] = single[codes[starts]]
                at, pairs = _pairs(vocabulary, codes, ends)
                part = _slices_of(pairs, slices)
                for k in np.unique(part[(part >= first) & (part < end)]).tolist():
                    here = np.flatnonzero(part == k)
                    asked, back = np.unique(pairs[here] & np.uint64(0xFFFFFFFF), return_inverse=True)
                    level = shared.value[k].levels(asked) if k in shared.value else np.zeros(len(asked), dtype=np.int64)
                    often = np.append(0, LEVELS)[np.minimum(level, len(LEVELS))][back]
                    here = at[here]
                    before = c[codes[here - 1]]
                    score[here] = np.log10((often + PRIOR * 10 ** single[codes[here]]) / (before + PRIOR))
                base = single[codes] if first == 0 else np.zeros(len(codes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["segment"])), pa.array(np.arange(len(ends))), pa.array(row["doc_ids"], pa.int64()),
                     pa.array([not x for x in row["learned"]]), pa.array(ends - starts), pa.array(np.add.reduceat((c > 0)[codes].astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
                    ["segment", "place", *(c.split()[0] for c in _SCORES.split(", "))])
            pa.default_memory_pool().release_unused()

    return ready.mapInArrow(batches, f"segment long, place long, {_SCORES}")


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text (doc_id, text), learned from the
    documents that ``is_held_out`` leaves.

    Words are parted by ASCII white space, A-Z lower-cased, and each text ends with an end word.
    Returns doc_id, held_out, n_tokens, n_known (words seen in learning), train_tokens (all
    words learned from), base_score (by single words, add-one smoothed) and score
    (by word pairs).  A null or empty text has just the end word.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark)
    _segments(documents).write.option("compression", "zstd").parquet(f"{folder}/segments")
    segments = spark.read.schema(_SEGMENT).parquet(f"{folder}/segments")
    sizes = F.transform("ends", lambda end, k: end - F.when(k > 0, F.get("ends", k - 1)).otherwise(0))
    learned = F.aggregate(F.zip_with(sizes, "learned", lambda n, yes: F.when(yes, n).otherwise(0)), F.lit(0).cast("long"), lambda a, n: a + n)
    size, total = segments.agg(F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0)), F.coalesce(F.sum(learned), F.lit(0))).first()
    slices = -(-size // SLICE_WORDS) or 1
    counts = materialise(_word_counts(segments, slices), f"{folder}/words")
    distinct = counts.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    filter_ = materialise(_pair_filter(segments, slices), f"{folder}/filter")
    ready = segments.join(counts.groupBy("segment").agg(F.collect_list(F.struct("slice", "counts")).alias("counts")), "segment")
    rounds = list(_rounds(filter_, slices))
    if len(rounds) > 1:
        ready = materialise(ready, f"{folder}/ready")
    found = reduce(DataFrame.unionByName, [_partial_scores(ready, filter_, slices, a, b, total, distinct) for a, b in rounds])
    if len(rounds) > 1:
        same = [F.first(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")]
        found = found.groupBy("segment", "place").agg(*same, F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(corpus_table(spark, root, "documents"))
