"""Near-duplicate documents by min-max hashing.

A document's set holds the hashes of its distinct word shingles.  Each of the
permutations keeps the set's smallest and largest value, so one hash evaluation gives
two signature values.  Bands of five values put similar documents into common
buckets, and every link found there is confirmed on the full sets.

Large buckets never turn into all of their pairs:

1. documents with equal sets are one from here on;
2. each document is compared with its buckets' smallest document (their hub);
3. only where documents that share a bucket have found different hubs, their
   compact signatures are compared block by block.  The full sets of those with a close
   partner then meet in one task, which links what isn't linked yet: fewer links than documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.graph import connected_components
from tillroll.llm.tables import corpus_table
from tillroll.workspace import materialise, scratch_dir

PERMUTATIONS = 200
# Two documents whose similarity is 0.8 miss each other in all 40 bands of
# five values with a probability of (1 - 0.8 ** 5) ** 40, about 1e-7.
BAND_VALUES = 5
BANDS = 40
# Every signature value gives four bits, sixteen of them to a long.
SKETCH_LONGS = 2 * PERMUTATIONS // 16

_DRAW = np.random.default_rng(8_191)
_XOR = _DRAW.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_FACTOR = _DRAW.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = 0x1111111111111111
# Bytes of shingle hashes that are compared at once, and the fewest that a document counts for.
BLOCK_BYTES = 32_000_000
LEAST_BYTES = 4_000
# Sets that one set is compared with at a time.
_SETS_AT_ONCE = 64


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin."""
    hashes, _, _, firsts = words.hash_words(data, bounds)
    runs, at = words.shingles(hashes, firsts, size)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), dtype=bool)
    new[1:] = runs[1:] != runs[:-1]
    new[at[:-1][at[:-1] < len(runs)]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[at]


def _signature_rows(ids: pa.Array, sets: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """One row for each text; texts without a set have no buckets."""
    some = np.flatnonzero(np.diff(at))
    starts = at[some]
    values = np.empty((2 * PERMUTATIONS, len(some)), dtype=np.uint64)
    keys = np.zeros((2, len(at) - 1), dtype=np.uint64)
    if len(some):
        for k in range(PERMUTATIONS):
            permuted = (sets ^ _XOR[k]) * _FACTOR[k]
            np.minimum.reduceat(permuted, starts, out=values[k])
            np.maximum.reduceat(permuted, starts, out=values[PERMUTATIONS + k])
        keys[0, some] = np.add.reduceat(words.mix(sets ^ _XOR[0]), starts)
        keys[1, some] = np.add.reduceat(words.mix(sets ^ _XOR[1]), starts)
    # The first permutations' minima and maxima make the bands.
    per_half = BANDS // 2 * BAND_VALUES
    banded = np.concatenate([values[:per_half], values[PERMUTATIONS:PERMUTATIONS + per_half]])
    bands = np.empty((len(some), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(some), band, dtype=np.uint64)
        for value in banded[band * BAND_VALUES:(band + 1) * BAND_VALUES]:
            key = words.mix(key + value)
        bands[:, band] = key
    nibbles = words.mix(values) & np.uint64(15)
    shifts = (np.arange(16, dtype=np.uint64) * np.uint64(4))[:, None]
    sketch = np.empty((SKETCH_LONGS, len(some)), dtype=np.uint64)
    for k in range(SKETCH_LONGS):
        sketch[k] = np.bitwise_or.reduce(nibbles[16 * k:16 * (k + 1)] << shifts, axis=0)
    sizes = np.zeros(len(at), dtype=np.int32)
    sizes[some + 1] = BANDS
    columns = {
        "doc_id": ids, "n_shingles": pa.array(np.diff(at)),
        "set_1": pa.array(keys[0].view(np.int64)), "set_2": pa.array(keys[1].view(np.int64)),
        "bands": pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), bands.ravel().view(np.int64)),
        "sketch": pa.ListArray.from_arrays(np.cumsum(sizes // BANDS * SKETCH_LONGS, dtype=np.int32),
                                           sketch.T.ravel().view(np.int64)),
    }
    return pa.RecordBatch.from_pydict(columns)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, set hash, bucket keys and compact signature of every document."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for a, b, data, bounds in words.chunks(batch.column(1)):
                yield _signature_rows(batch.column(0)[a:b], *shingle_sets(data, bounds, shingle_words))

    schema = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, sketch array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema)


def confirmed(pairs: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are at least ``percent`` % similar."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            keep = np.zeros(batch.num_rows, dtype=bool)
            both = pa.chunked_array([batch.column(2), batch.column(3)])
            # Texts of both sides in turn, so that a pair's sets lie in one chunk's reach.
            order = np.arange(2 * batch.num_rows).reshape(2, -1).T.ravel()
            sets: dict[int, np.ndarray] = {}
            for a, b, data, bounds in words.chunks(both.take(pa.array(order))):
                values, at = shingle_sets(data, bounds, shingle_words)
                for i in range(a, b):
                    own = values[at[i - a]:at[i - a + 1]]
                    if i % 2 == 0:
                        sets[i] = own
                        continue
                    other = sets.pop(i - 1)
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    keep[i // 2] = 100 * common >= percent * (len(own) + len(other) - common) > 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(keep))

    texts = documents.select("doc_id", "text")
    return (pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
            .select("u", "v", "text_u", "text_v").mapInArrow(batches, "u long, v long"))


def _allowed_differences(percent: int) -> int:
    """Signature values that may differ between two documents at the threshold:
    their mean number and 4.5 standard deviations."""
    n, p = 2 * PERMUTATIONS, (1 - percent / 100) * 15 / 16
    return int(n * p + 4.5 * (n * p * (1 - p)) ** 0.5) + 1


_BLOCK = ["band", "one", "other"]
_MEMBER = "band long, one int, other int, block int, doc_id long, group long, bands array<long>, sketch array<long>"


def _close_to(run: pa.Table, allowed: int) -> Iterator[np.ndarray]:
    """For each document of two blocks of one bucket, those with smaller ids and another hub whose
    signatures are close; each pair only in its first common bucket."""
    ids, groups, blocks = (run.column(c).to_numpy() for c in ("doc_id", "group", "block"))
    sketch, bands = (run.column(c).combine_chunks().values.to_numpy().reshape(len(ids), -1) for c in ("sketch", "bands"))
    band, one_block = run.column("band")[0].as_py(), run.column("one")[0] == run.column("other")[0]
    for k in range(len(ids)):
        other = (ids < ids[k]) & (groups != groups[k])
        if not one_block:
            other &= blocks != blocks[k]
        rows = np.flatnonzero(other)
        x = sketch[rows] ^ sketch[k]
        x |= x >> 1
        x |= x >> 2
        rows = rows[np.bitwise_count((x & _LOW_BITS).view(np.uint64)).sum(axis=1) <= allowed]
        same = bands[rows] == bands[k]
        yield rows[bands[k][same.argmax(axis=1)] == band]


def _members_with_close_ones(run: pa.Table, allowed: int) -> pa.Table:
    found = np.zeros(run.num_rows, dtype=bool)
    for k, rows in enumerate(_close_to(run, allowed)):
        found[rows] = True
        found[k] |= len(rows) > 0
    return run.filter(pa.array(found))


def _new_links(run: pa.Table, allowed: int, shingle_words: int, percent: int) -> pa.Table:
    """Links (u, v) between documents of two blocks whose full sets are similar enough; none between
    documents that hubs or other links of this task join already."""
    ids = run.column("doc_id").to_numpy()
    parts = [shingle_sets(data, bounds, shingle_words) for _, _, data, bounds in words.chunks(run.column("text"))]
    values = np.concatenate([v for v, _ in parts])
    sizes = np.concatenate([np.diff(at) for _, at in parts])
    ends = np.cumsum(sizes)
    joined = np.unique(run.column("group").to_numpy(), return_inverse=True)[1]
    us, vs = [], []
    for k, rows in enumerate(_close_to(run, allowed)):
        own = values[ends[k] - sizes[k]:ends[k]]
        while len(rows := rows[joined[rows] != joined[k]]):
            some, rows = rows[:_SETS_AT_ONCE], rows[_SETS_AT_ONCE:]
            theirs = np.concatenate([values[ends[i] - sizes[i]:ends[i]] for i in some])
            found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(found, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            for i in some[100 * common >= percent * (len(own) + sizes[some] - common)]:
                if joined[i] != joined[k]:
                    us.append(ids[k])
                    vs.append(ids[i])
                    joined[joined == joined[i]] = joined[k]
    return pa.table({"u": pa.array(us, pa.int64()), "v": pa.array(vs, pa.int64())})


def _map_blocks(rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each pair of blocks, held in memory one at a time."""
    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            key = np.stack([table.column(k).to_numpy() for k in _BLOCK])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts[:-1]], cuts):
                yield from work(table.slice(a, b - a)).to_batches(10_000)
            rest = table.slice(cuts[-1]) if len(cuts) else table
        if rest is not None and rest.num_rows:
            yield from work(rest).to_batches(10_000)

    return rows.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK).mapInArrow(batches, schema)


def remaining_links(entries: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (u, v) that join documents of common buckets with different hubs, as far as they are similar enough.

    A bucket is compared in pairs of blocks, so that the work on a large one spreads over tasks.
    """
    allowed = _allowed_differences(percent)
    weight = F.greatest(8 * F.col("n_shingles"), F.lit(LEAST_BYTES))
    sizes = entries.groupBy("band").agg(F.ceil(F.sum(weight) / BLOCK_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (entries.join(sizes, "band").withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"),
                     "block", "doc_id", "group", "bands", "sketch"))
    close = _map_blocks(dealt, lambda run: _members_with_close_ones(run, allowed), _MEMBER)
    return _map_blocks(close.join(texts, "doc_id").select(*[c.split()[0] for c in _MEMBER.split(", ")], "text"),
                       lambda run: _new_links(run, allowed, shingle_words, percent), "u long, v long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose word shingles are at least ``percent`` % similar.

    Words are parted by ASCII white space, with A-Z lower-cased.  Returns per row
    doc_id, n_shingles (its set's size), component_id (the smallest doc_id it is
    linked with over any number of steps, itself included) and kept (whether that is itself).

    A text of fewer words than a shingle has one shingle, all its words.
    Documents without words, or without an id, are linked with nothing and kept.
    Rows of the same doc_id are one document with several texts and get one
    component.  Other columns are ignored.
    """
    folder = scratch_dir(documents.sparkSession)
    signed = materialise(signatures(documents, shingle_words), f"{folder}/signed")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    unique = materialise(usable.groupBy("set_1", "set_2")
                         .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "sketch"), "doc_id").alias("r")).select("r.*"),
                         f"{folder}/unique")
    copies = (usable.select("set_1", "set_2", F.col("doc_id").alias("u"))
              .join(usable.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("v")), ["set_1", "set_2"])
              .select("u", "v").where("u != v"))

    entries = unique.select("doc_id", F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last")
    shared = materialise(entries.join(hubs.select("band", "hub"), "band"), f"{folder}/shared")
    # Only documents that share a bucket are ever compared, so only their texts travel again.
    texts = materialise(documents.select(F.col("doc_id").cast("long"), "text")
                        .join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), f"{folder}/texts")
    stars = shared.select(F.col("doc_id").alias("u"), F.col("hub").alias("v")).where("u != v").distinct()
    star_links = materialise(confirmed(stars, texts, shingle_words, percent).distinct(), f"{folder}/star_links")

    # Documents that already hang on one hub need no comparing with each other.
    found = star_links.groupBy(F.col("u").alias("doc_id")).agg(F.min("v").alias("group"))
    grouped = (shared.join(found, "doc_id", "left")
               .select("band", "doc_id", F.coalesce("group", "doc_id").alias("group")))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    rest = grouped.join(mixed.select("band"), "band").join(unique, "doc_id")
    links = star_links.unionByName(remaining_links(rest, texts, shingle_words, percent)).unionByName(copies)
    components = connected_components(links)
    return (signed.select("doc_id", "n_shingles")
            .join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    (F.col("component").isNull() | (F.col("component") == F.col("doc_id"))).alias("kept")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 80 % similar or more."""
    return near_duplicates(corpus_table(spark, root, "documents"), shingle_words=4, percent=80)
