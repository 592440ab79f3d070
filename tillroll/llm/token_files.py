"""Token ids of a corpus in compressed, block-wise files.

A token store is a folder with two Parquet tables:

``frequencies``
    symbol, frequency: one static coding table for all blocks.
``blocks``
    one row per block: part (their order is that of doc_id), inside (the ids before the
    block in its part), doc_ids and doc_tokens (the documents in it), words and
    checkpoints (see ``entropy_coding``), ids_crc32 of the ids as little-endian
    unsigned 32-bit integers, and start (the ids before the block in all).

Blocks hold whole documents and are decoded independently of each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.entropy_coding import Model, decode, encode, scaled_frequencies
from tillroll.llm.tables import corpus_table
from tillroll.llm.tokens import END_ID, TextEncoder, default_tokenizer, share_tokenizer
from tillroll.workspace import scratch_dir

BLOCK_IDS = 2_000_000
_PLAIN = "part int, inside long, doc_ids array<long>, doc_tokens array<long>, ids binary"
_CODED = "part int, inside long, doc_ids array<long>, doc_tokens array<long>, words binary, checkpoints binary, ids_crc32 long"


def _plain_blocks(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Blocks of token ids in ascending doc_id order, not yet compressed."""
    shared = share_tokenizer(documents.sparkSession, tokenizer)
    end = END_ID.to_bytes(4, "little")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, inside = TextEncoder(shared.value), 0
        docs: list[int | None] = []
        parts: list[bytes] = []
        held, part = 0, 0

        def full() -> pa.RecordBatch:
            columns = [[part], [inside], [docs], [[len(p) // 4 for p in parts]], [b"".join(parts)]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["part", "inside", "doc_ids", "doc_tokens", "ids"])

        for batch in rows:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                docs.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield full()
                    docs, parts, held, inside = [], [], 0, inside + held
        if docs:
            yield full()

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(batches, _PLAIN)


def _counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in rows:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                own[:len(total)] += total
                total = own
        occurs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(occurs), pa.array(total[occurs])], ["id", "n"])

    found = (blocks.select("ids").mapInArrow(batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))).toPandas()
    counts = np.zeros(int(found.id.max()) + 1 if len(found) else 0, dtype=np.int64)
    counts[found.id.to_numpy(dtype=np.int64)] = found.n.to_numpy(dtype=np.int64)
    return counts


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenize every document (doc_id, text) and write a token store at ``path``.

    Each document ends with the end id, so a null or blank text has just that.
    Documents follow one another by doc_id, null ids first; rows with the same id by
    their text.  Other columns are ignored.  An empty table gives an empty store.
    """
    spark = documents.sparkSession
    plain = f"{scratch_dir(spark)}/plain"
    _plain_blocks(documents, tokenizer or default_tokenizer()).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.schema(_PLAIN).parquet(plain)
    frequencies = scaled_frequencies(_counts(blocks))
    table = [(k, int(f)) for k, f in enumerate(frequencies)]
    spark.createDataFrame(table, "symbol int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(shared.value)
        for batch in rows:
            for k in range(batch.num_rows):
                ids = batch.column(4)[k].as_buffer()
                words, checkpoints = encode(np.frombuffer(ids, "<u4"), model)
                last = [pa.array([words]), pa.array([checkpoints]), pa.array([zlib.crc32(ids)], pa.int64())]
                yield pa.RecordBatch.from_arrays([*(c.slice(k, 1) for c in batch.columns[:4]), *last],
                                                 [c.split()[0] for c in _CODED.split(", ")])

    # Parts are partitions of one shuffle, so their totals are few.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    outside = (blocks.groupBy("part").agg(F.sum(tokens).alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("outside")))
    (blocks.mapInArrow(batches, _CODED).join(F.broadcast(outside), "part")
     .withColumn("start", F.col("inside") + F.col("outside")).drop("outside")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: doc_id, start (ids of all documents
    before it) and ids as little-endian unsigned 32-bit integers.

    Raises if a block's ids don't match their checksum.
    """
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("symbol").toPandas()
    shared: Broadcast[np.ndarray] = spark.sparkContext.broadcast(rows.frequency.to_numpy(dtype=np.int64))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(shared.value)
        for batch in rows:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], dtype=np.int64)
                ids = decode(row["words"], row["checkpoints"], int(sizes.sum()), model).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"the block {row['inside']} ids into part {row['part']} is damaged")
                ends = np.cumsum(sizes)
                texts = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(batches, "doc_id long, start long, ids binary")


def stored_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as a token store and read back: where each begins,
    its number of ids and their checksum."""
    path = f"{scratch_dir(spark)}/tokens"
    write_token_files(corpus_table(spark, root, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
