"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of
the corpus tables.  All but the last return the columns of the documents.

Documents are told apart by their ids.  Rows without an id pass every stage but the first, which judges
texts alone, since nothing could name them in a later decision.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.phrase_index import contamination
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.tables import corpus_table
from tillroll.workspace import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without letters or text go."""
    found = language.identify(docs, language.train(docs.where(~language.held_out())))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of nothing else goes."""
    cut = remove_repeated_passages(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which 5 % or more are benchmark passages."""
    found = contamination(docs, corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 ids."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
