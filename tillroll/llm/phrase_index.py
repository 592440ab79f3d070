"""A positional inverted index of a corpus, and phrase search in it.

The index is dealt by documents: each row is a segment of whole documents with its own
postings, so building it needs no shuffle and a search reads every segment once, where it
lies.  In a segment, a phrase's rarest word gives the places where it could
begin, and the other words' postings, moved by their offsets, thin them out from the
rarest on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import corpus_table
from tillroll.workspace import scratch_dir

SEGMENT = ("segment long, doc_ids array<long>, doc_ends array<long>, terms binary, term_ends binary, positions binary")
# Words of phrases sent to the executors at once: 16 MB.
BLOCK_WORDS = 2_000_000


def write_index(documents: DataFrame, path: str) -> None:
    """Index every word of all documents (doc_id, text) at ``path``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased.
    ``terms`` holds the segment's distinct word hashes in ascending order, ``positions``
    each term's word numbers as differences, up to the term's place in ``term_ends``.
    Null and empty texts are documents without words; other columns are ignored.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = 0
        for batch in rows:
            for a, b, data, bounds in words.chunks(batch.column(1)):
                hashes, _, _, firsts = words.hash_words(data, bounds, words.ALPHANUMERIC)
                order = np.argsort(hashes, kind="stable")
                ordered = hashes[order]
                new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(order)])
                steps = np.diff(order, prepend=0)
                steps[new] = order[new]
                ends = np.append(new[1:], len(order))[:len(new)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]), pa.array([batch.column(0)[a:b].to_pylist()], pa.list_(pa.int64())),
                     pa.array([firsts[1:].tolist()], pa.list_(pa.int64())), pa.array([ordered[new].tobytes()]),
                     pa.array([ends.astype("<u4").tobytes()]), pa.array([steps.astype("<u4").tobytes()])],
                    [c.split()[0] for c in SEGMENT.split(", ")])
                segment += 1

    (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, SEGMENT)
     .withColumn("segment", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("segment"))
     .write.option("compression", "zstd").parquet(path))


class Phrases:
    """Windows of words to look for: each of ``size`` consecutive words of an
    item, or all of a shorter item's words."""

    def __init__(self, item_ids: list[str], texts: list[str | None], size: int):
        data, bounds = words.text_bytes(pa.array(texts, pa.string()))
        self.hashes, _, _, firsts = words.hash_words(data, bounds, words.ALPHANUMERIC)
        n = np.diff(firsts)
        runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        self.item = np.repeat(np.arange(len(n)), runs)
        before = np.concatenate([[0], np.cumsum(runs)])
        self.start = np.arange(before[-1]) - before[self.item] + firsts[self.item]
        self.length = np.minimum(n, size)[self.item]
        self.item_ids = item_ids


class Segment:
    """One row of the index, ready for searching."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], "<u8")
        self.ends = np.frombuffer(row["term_ends"], "<u4").astype(np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)[:len(self.ends)]
        self.steps = np.frombuffer(row["positions"], "<u4")
        self.doc_ends = np.array(row["doc_ends"], dtype=np.int64)
        self._postings: dict[int, np.ndarray] = {}

    def postings(self, term: int) -> np.ndarray:
        if term not in self._postings:
            self._postings[term] = np.cumsum(self.steps[self.begins[term]:self.ends[term]], dtype=np.int64)
        return self._postings[term]

    def find(self, terms: np.ndarray, slop: int) -> np.ndarray:
        """Where a phrase begins, given its words' places in ``terms``: each word at
        most ``slop`` words away from its place in the phrase, in one document."""
        order = np.argsort(self.ends[terms] - self.begins[terms], kind="stable")
        begin = self.postings(terms[order[0]]) - order[0]
        anchor = begin + order[0]
        doc = np.searchsorted(self.doc_ends, anchor, "right")
        low, high = np.concatenate([[0], self.doc_ends])[doc], self.doc_ends[doc]
        for offset in order[1:]:
            if not len(begin):
                break
            places = self.postings(terms[offset])
            at = np.searchsorted(places, np.maximum(begin + offset - slop, low))
            found = places[np.minimum(at, len(places) - 1)]
            ok = (at < len(places)) & (found <= begin + offset + slop) & (found < high)
            begin, low, high = begin[ok], low[ok], high[ok]
        return np.maximum(begin, low)

    def search(self, phrases: Phrases, slop: int) -> Iterator[tuple[int, int, int, int]]:
        """Matches as document, item, first word and end word; windows of an item that
        overlap or touch are one match."""
        if not len(self.terms) or not len(phrases.item):
            return
        place = np.minimum(np.searchsorted(self.terms, phrases.hashes), len(self.terms) - 1)
        missing = np.concatenate([[0], np.cumsum(self.terms[place] != phrases.hashes)])
        possible = np.flatnonzero(missing[phrases.start + phrases.length] == missing[phrases.start])
        hits: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k in possible:
            start, length = phrases.start[k], int(phrases.length[k])
            begins = self.find(place[start:start + length], slop)
            docs = np.searchsorted(self.doc_ends, begins, "right")
            for doc, begin in zip(docs.tolist(), begins.tolist()):
                first = int(self.doc_ends[doc - 1]) if doc else 0
                hits.setdefault((doc, int(phrases.item[k])), []).append((begin - first, begin - first + length))
        for (doc, item), spans in hits.items():
            spans.sort()
            start, end = spans[0]
            for a, b in spans[1:]:
                if a > end:
                    yield doc, item, start, end
                    start = a
                end = max(end, b)
            yield doc, item, start, end


def _phrase_blocks(items: DataFrame, size: int) -> Iterator[Phrases]:
    """The items in blocks that hold a bounded number of words each, or one item."""
    ids: list[str] = []
    texts: list[str | None] = []
    held = 0
    for item_id, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        held += len(text or "") // 2
        if held >= BLOCK_WORDS:
            yield Phrases(ids, texts, size)
            ids, texts, held = [], [], 0
    yield Phrases(ids, texts, size)


def find_phrases(spark: SparkSession, path: str, items: DataFrame, size: int = 13, slop: int = 0) -> DataFrame:
    """Search an index for every window of ``size`` consecutive words of the items
    (item_id, text); an item of fewer words is one window.

    With ``slop`` 0 a match is the exact phrase; otherwise each word may stand up to so
    many words from its place.  Returns one row per match: segment, doc (the
    document's place in the segment), item_id as text, and the match's first word
    and end word in the document.  Items without words match nothing.
    """
    index = spark.read.schema(SEGMENT).parquet(path)
    schema = "segment long, doc long, item_id string, first_word long, end_word long"
    found = None
    for phrases in _phrase_blocks(items, size):
        shared = spark.sparkContext.broadcast(phrases)

        def batches(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted = shared.value
            for batch in rows:
                for row in batch.to_pylist():
                    matches = [(row["segment"], doc, wanted.item_ids[item], a, b)
                               for doc, item, a, b in Segment(row).search(wanted, slop)]
                    if matches:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*matches)],
                                                         [c.split()[0] for c in schema.split(", ")])

        block = index.select("segment", "doc_ends", "terms", "term_ends", "positions").mapInArrow(batches, schema)
        found = block if found is None else found.unionByName(block)
    return found


def contamination(documents: DataFrame, items: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """How far documents (doc_id, text) repeat passages of test items (item_id, text).

    Returns per document doc_id, n_words, n_hit (words inside an occurrence of any window of
    ``size`` item words), item_ids (the items with such windows, as text in text order)
    and contaminated (``percent`` % of its words or more are hit, and one at least).
    Documents without words are clean; every input row gives one row.
    """
    spark = documents.sparkSession
    path = f"{scratch_dir(spark)}/index"
    write_index(documents, path)
    # Spans of different items may overlap; in order, each adds what lies beyond those before.
    spans = F.array_sort(F.collect_set(F.struct("first_word", "end_word")))
    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    covered = F.aggregate(
        spans, nothing,
        lambda seen, s: F.struct((seen.hit + F.greatest(F.lit(0), s.end_word - F.greatest(seen.upto, s.first_word))).alias("hit"),
                                 F.greatest(seen.upto, s.end_word).alias("upto")),
        lambda seen: seen.hit)
    hits = (find_phrases(spark, path, items, size).groupBy("segment", "doc")
            .agg(covered.alias("hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    ends = F.transform("doc_ends", lambda end, k: end - F.when(k > 0, F.get("doc_ends", k - 1)).otherwise(0))
    docs = (spark.read.schema(SEGMENT).parquet(path)
            .select("segment", F.posexplode(F.arrays_zip("doc_ids", ends.alias("n_words"))).alias("doc", "d"))
            .select("segment", F.col("doc").cast("long").alias("doc"), "d.*"))
    n_hit = F.coalesce("hit", F.lit(0))
    return (docs.join(hits, ["segment", "doc"], "left")
            .select(F.col("doc_ids").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's overlap with the benchmark: windows of 13 words, 5 % to be contaminated."""
    found = contamination(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
