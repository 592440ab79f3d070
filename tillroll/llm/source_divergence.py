"""How far the sources of each language use words differently.

Terms are counted by sorting pointers to where they begin in the bytes of an Arrow
column.  All pointers are compared by one slice of eight bytes at a time; runs that are
still equal go on with the next slice.  Documents lie in the order of their source, so
within a run of equal terms each source's occurrences, and each document's, stand together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import corpus_table
from tillroll.llm.words import text_bytes
from tillroll.workspace import materialise, scratch_dir

# Text sorted at once; one document may be longer.
SHARD_BYTES = 8_000_000
# Shares are whole numbers of billionths.
SCALE = 1_000_000_000
# Shares compared at once in a task; small blocks spread a large language over many tasks.
_BLOCK_SHARES = 100_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SLICE = 8

_COUNTS = "lang string, source string, term string, n long, documents long"


def term_pointers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of every run of letters, and the text that holds it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    edge = inside[1:] != inside[:-1]
    begin = bounds[:-1][bounds[:-1] < bounds[1:]]
    touching = begin[inside[begin] & inside[begin + 1]]  # texts that begin right behind another's letter
    starts = np.union1d(np.flatnonzero(edge & inside[1:]), touching)
    ends = np.union1d(np.flatnonzero(edge & inside[:-1]), touching)
    return starts, ends - starts, np.searchsorted(bounds, starts, "right") - 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by their terms, equal terms as they came, and whether a new term begins at each place."""
    slices = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(_SLICE, np.uint8)]), _SLICE)
    order = np.arange(len(starts))
    opens = order == 0
    at, depth = order.copy(), 0  # places in runs that may still hold several terms
    while len(at):
        own = order[at]
        left = sizes[own] - depth
        # What lies behind a term's end counts as zero, which no letter is.
        keys = slices[np.minimum(starts[own] + depth, len(data))].view(">u8")[:, 0].astype(np.uint64)
        spare = np.uint64(8) * np.clip(_SLICE - left, 0, _SLICE - 1).astype(np.uint64)
        keys = np.where(left > 0, keys >> spare << spare, np.uint64(0))
        by = np.lexsort((keys, np.cumsum(opens[at]))) if depth else np.argsort(keys, kind="stable")
        order[at], keys, left = own[by], keys[by], left[by]
        opens[at[1:]] |= keys[1:] != keys[:-1]
        alone = opens[at] & np.append(opens[at[1:]], True)
        at = at[~alone & (left >= _SLICE)]
        depth += _SLICE
    return order, opens


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes at these places as an Arrow array of strings."""
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data[places])])


def _count_shard(groups: pa.RecordBatch | pa.Table, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch | None:
    """Occurrences of each term, and the documents that hold it, by language and source.

    ``groups`` has the language and source of each text; equal ones are neighbours.
    """
    data = _LOWER[data]
    starts, sizes, text = term_pointers(data, bounds)
    if not len(starts):
        return None
    order, opens = sort_pointers(data, starts, sizes)
    changes = np.ones(len(text), dtype=bool)
    for column in groups.columns[:2]:
        codes = column.dictionary_encode()
        codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
        own = codes.indices.to_numpy()[text[order]]
        opens = opens | np.append(True, own[1:] != own[:-1])
    text = text[order]
    changes[1:] = opens[1:] | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    term = order[first]
    return pa.RecordBatch.from_arrays(
        [*(c.take(pa.array(text[first])) for c in groups.columns[:2]), _strings(data, starts[term], sizes[term]).cast(pa.string()),
         pa.array(np.diff(np.append(first, len(order)))), pa.array(np.add.reduceat(changes.astype(np.int64), first))],
        [c.split()[0] for c in _COUNTS.split(", ")])


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, n and documents: how often each source's documents (lang, source,
    text) use a term, and how many of them do.  Nulls count as empty strings.

    A term is a run of letters; every character beyond ASCII counts as one, and only A-Z are lower-cased.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")]))
            data, bounds = text_bytes(batch.column(2))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SHARD_BYTES, "right")) - 1)
                found = _count_shard(batch.slice(at, end - at), data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
                if found:
                    yield found
                at = end

    return (documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
            .mapInArrow(batches, _COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths."""
    return 1 + F.call_function("div", SCALE * (count + 2).cast("decimal(20,0)"), total + 2 * terms)


def _distances(_: tuple, found: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed distances between all sources of a language over one block of its terms."""
    terms = found["term"].combine_chunks().dictionary_encode()
    shares = np.tile(sources["unused"].to_numpy(), (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), pc.index_in(found["source"], value_set=sources["source"]).to_numpy()] = found["share"].to_numpy()
    sums = [_distance(own[:, None], shares).sum(axis=0) for own in shares.T]
    names, n = sources["source"].to_pylist(), sources.num_rows
    return pa.table({"lang": pa.repeat(sources["lang"][0], n * n), "source": pa.array([a for a in names for _ in names]),
                     "item": pa.array(names * n), "value": pa.array(np.concatenate(sums), pa.int64())})


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language in documents (lang, source, text) by their terms.

    A language keeps the terms that at least ``min_documents`` of its documents hold.  A term's
    share p of a source is smoothed and a whole number of billionths, and the distance of two
    shares is (p - q)**2 / (p + q), rounded down.  Returns lang, source, part, item, value and rank:

    - part ``pair``: item is each other source of the language, value the distances summed over all kept terms;
    - part ``term``: item is each of the ``top`` terms that the source uses most above its language's
      share, value the distance from that share.

    Ranks fall with the value; ties go by item.  Nulls count as empty strings, each row as a document.
    A language without kept terms has pairs of distance 0; one source alone has no pairs.
    The pairs are the result of one task per block of terms, so a language's sources must be
    few enough for their pairs to fit there (thousands).
    """
    folder = scratch_dir(documents.sparkSession)
    terms = (count_terms(documents).groupBy("lang", "term")
             .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("found"))
             .where(F.col("documents") >= min_documents))
    terms = materialise(terms, f"{folder}/terms")
    languages = terms.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("term").alias("terms"))
    used = terms.select("lang", "term", "total", F.inline("found"))
    sources = (documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
               .join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
               .join(languages, "lang", "left").fillna(0, ["source_total", "lang_total", "terms"]))
    sources = materialise(sources, f"{folder}/sources")
    shares = used.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("source_total"), F.col("terms")))

    blocks = sources.groupBy("lang").agg(F.ceil(F.count("source") * F.max("terms") / _BLOCK_SHARES).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.greatest("blocks", F.lit(1)))
    in_blocks = (sources.where("terms > 0").join(blocks, "lang")
                 .select("lang", "source", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("source_total"), F.col("terms"))).alias("unused"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block")))
    pairs = (shares.join(blocks, "lang").withColumn("block", F.pmod(F.hash("term"), F.col("blocks")).cast("int"))
             .select("lang", "block", "term", "source", "share").groupBy("lang", "block")
             .cogroup(in_blocks.groupBy("lang", "block"))
             .applyInArrow(_distances, "lang string, source string, item string, value long"))
    names = sources.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
             .fillna(0, ["value"]))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overall = _share(F.col("total"), F.col("lang_total"), F.col("terms"))
    typical = (shares.withColumn("overall", overall).where("share > overall")
               .select("lang", "source", F.col("term").alias("item"),
                       F.expr("(share - overall) * (share - overall) DIV (share + overall)").alias("value"))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    found = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(
        typical.withColumn("part", F.lit("term")))
    return found.select("lang", "source", "part", "item", "value", "rank")


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far each source of all documents lies from its language's others, and the terms that set it apart."""
    return source_divergence(corpus_table(spark, root, "documents"))
