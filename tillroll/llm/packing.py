"""Packing documents into training sequences by minimum bin slack.

Each document's ids are cut into full windows and a remainder.  The remainders
of a shard of documents are packed by their lengths alone: for each window, the longest
remaining length is taken, a bitset dynamic programme finds which totals the
others can reach, and the multiset that comes closest to the capacity is read
back from it.  A multiset is used as often as the counts of its lengths allow.

A shard is a run of documents inside one task, so packing needs no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import corpus_table
from tillroll.llm.tokens import END_ID, TextEncoder, default_tokenizer, share_tokenizer

CAPACITY = 4096
# Ids packed together: 32 MB in a task's memory.
SHARD_IDS = 8_000_000
# A window with more free places than this is cut into sequences whose lengths
# are powers of two, which need no padding.
MAX_SLACK = 16
_ID_BYTES = 4

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def fullest_window(lengths: list[int], counts: Counter[int], capacity: int) -> Counter[int]:
    """The multiset of lengths that fills a window best, given the lengths left
    in ascending order and how many there are of each; it holds the longest."""
    longest = lengths[-1]
    left = capacity - longest
    reached = [(0, 0, 1)]  # length, copies, and the bitset of totals up to here
    full = (1 << (left + 1)) - 1
    for k in range(bisect_right(lengths, left) - 1, -1, -1):
        if reached[-1][2] >> left:
            break
        length = lengths[k]
        copies = min(counts[length] - (length == longest), left // length)
        step = 1
        while copies > 0:  # 1, 2, 4 ... copies at once reach every number of them
            take = min(step, copies)
            sums = reached[-1][2]
            reached.append((length, take, (sums | sums << (length * take)) & full))
            copies -= take
            step *= 2
    total = reached[-1][2].bit_length() - 1
    window = Counter([longest])
    for (length, take, _), (_, _, before) in zip(reached[:0:-1], reached[-2::-1]):
        if not before >> total & 1:
            window[length] += take
            total -= length * take
    return window


def plan_windows(counts: Counter[int], capacity: int) -> Iterator[tuple[Counter[int], int]]:
    """Multisets of lengths that use up all of them, and how often each is used."""
    left = counts.copy()
    lengths = sorted(left)
    while lengths:
        window = fullest_window(lengths, left, capacity)
        times = min(left[k] // n for k, n in window.items())
        for k, n in window.items():
            left[k] -= n * times
            if not left[k]:
                del lengths[bisect_left(lengths, k)]
        yield window, times


def _without_padding(window: list[tuple[int, int, int]], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Cut one window's pieces (document, start, length) into sequences of powers of two."""
    used = sum(length for _, _, length in window)
    if capacity - used <= MAX_SLACK:
        yield window
        return
    pieces = iter(window)
    doc, start, length = next(pieces)
    for bit in range(used.bit_length() - 1, -1, -1):
        room, sequence = used & 1 << bit, []
        while room:
            take = min(room, length)
            if take:
                sequence.append((doc, start, take))
            room, start, length = room - take, start + take, length - take
            if not length and room:
                doc, start, length = next(pieces)
        if sequence:
            yield sequence


def pack_shard(sizes: list[int], capacity: int = CAPACITY) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces (document's place in ``sizes``, start, length) that hold every id once."""
    rests: dict[int, list[int]] = defaultdict(list)
    for doc, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            yield [(doc, start, capacity)]
        if size % capacity:
            rests[size % capacity].append(doc)
    for window, times in plan_windows(Counter({k: len(v) for k, v in rests.items()}), capacity):
        for _ in range(times):
            docs = [(rests[k].pop(), k) for k, n in window.items() for _ in range(n)]
            yield from _without_padding([(doc, sizes[doc] - k, k) for doc, k in docs], capacity)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (its document's ids before it), length,
    doc_tokens (the document's ids with the end id), sequence_id, offset in the
    sequence, and ids as little-endian unsigned 32-bit integers.  Every id lies
    in exactly one piece.  A null or blank text has only its end id.  Rows are
    packed one by one, so repeated rows and null ids need no care.  Other columns are ignored.
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer or default_tokenizer())
    end = END_ID.to_bytes(_ID_BYTES, "little")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        sequence = 0

        def packed(docs: list[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[tuple] = []
            for pieces in pack_shard([len(ids) // _ID_BYTES for _, ids in docs], capacity):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = docs[doc]
                    out.append((doc_id, start, length, len(ids) // _ID_BYTES, sequence, offset,
                                ids[start * _ID_BYTES:(start + length) * _ID_BYTES]))
                    offset += length
                sequence += 1
                if len(out) >= 2000:
                    yield as_batch(out)
                    out = []
            if out:
                yield as_batch(out)

        shard, held = [], 0
        for batch in rows:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                shard.append((doc_id, ids + end))
                held += len(shard[-1][1])
                if held >= SHARD_IDS * _ID_BYTES:
                    yield from packed(shard)
                    shard, held = [], 0
        yield from packed(shard)

    def as_batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                          [c.split()[0] for c in PIECES.split(", ")])

    # A task numbers its own sequences; its partition makes the numbers unique.
    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, PIECES)
            .withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("sequence_id")))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with its ids' checksum."""
    packed = pack_documents(corpus_table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
