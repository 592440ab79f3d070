"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import corpus_table, unused_name

UNDETERMINED = "und"
BUCKET_BITS = 15
LONGEST = 3
# Characters handled at once.
CHUNK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(texts):
        end, held = at, 0
        while end < len(texts) and (end == at or held + len(texts[end] or "") <= CHUNK_CHARS):
            held += len(texts[end] or "")
            end += 1
        yield at, end
        at = end


def hashed_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams that hold a letter, and the index of the text that each is from.

    Letters are lower-cased; everything else counts as a space.
    """
    lowered = [f" {(t or '').lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    buckets, owners = [], []
    key, some = codes, letter
    for n in range(1, LONGEST + 1):
        if n > 1:
            key = key[:-1] * np.uint32(0x01000193) + codes[n - 1:]
            some = some[:-1] | letter[n - 1:]
        mixed = (key ^ np.uint32(n)) * np.uint32(0x9E3779B1)
        inside = some & (owner[:len(some)] == owner[n - 1:])  # none reaches into the next text
        buckets.append((mixed[inside] >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
        owners.append(owner[:len(some)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Log-probabilities of the buckets in each language, and of the languages."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray  # a row per language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's most likely language and its probability; undetermined without letters."""
        names, scores = [], np.zeros(len(texts))
        for a, b in _chunks(texts):
            buckets, owners = hashed_ngrams(texts[a:b])
            if not self.languages:
                names += [UNDETERMINED] * (b - a)
                continue
            # The texts' sparse counts times the matrix, one language at a time.
            total = np.stack([np.bincount(owners, weights=row[buckets], minlength=b - a) for row in self.weights], axis=1)
            total = total + self.prior
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = np.bincount(owners, minlength=b - a) > 0
            names += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
            scores[a:b] = np.where(known, chance, 0.0)
        return names, scores


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to all rows of (text, lang) whose language is known.

    Only counts per language and bucket reach the driver.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for batch in rows:
            texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in _chunks(texts):
                buckets, owners = hashed_ngrams(texts[a:b])
                own = sorted(set(languages[a:b]))
                place = np.array([own.index(x) for x in languages[a:b]])
                found = np.bincount((place[owners] << BUCKET_BITS) + buckets, minlength=len(own) << BUCKET_BITS)
                for k, language in enumerate(own):
                    counts[language] = counts.get(language, 0) + found[k << BUCKET_BITS:(k + 1) << BUCKET_BITS]
                    texts_of[language] = texts_of.get(language, 0) + int((place == k).sum())
        for language, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(used) + 1), pa.string()), pa.array([-1, *used.tolist()], pa.int32()),
                 pa.array([texts_of[language], *found[used].tolist()], pa.int64())], ["lang", "bucket", "n"])

    counted = (labelled.where("lang is not null").select("text", F.col("lang").cast("string"))
               .mapInArrow(batches, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted.lang.unique())
    table = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    place = {x: k for k, x in enumerate(languages)}
    table[counted.lang.map(place).to_numpy(dtype=int), counted.bucket.to_numpy(dtype=int) + 1] = counted.n
    grams = table[:, 1:] + smoothing
    prior = np.log(table[:, 0] / table[:, 0].sum()) if languages else np.zeros(0)
    return LanguageModel(languages, prior, np.log(grams / grams.sum(axis=1, keepdims=True)))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of documents with lang_pred and lang_score (0 to 1), read from the whole text.

    A null text or one without letters is ``und`` with score 0.  Columns of these
    two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predicted(texts):
        import pandas as pd

        names, scores = shared.value.predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang_pred": names, "lang_score": scores})

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "lang_score")]
    found = unused_name(documents, "found")
    return (documents.select(*kept, predicted("text").alias(found))
            .select(*kept, f"{found}.lang_pred", f"{found}.lang_score"))


def held_out(fifth: int = 5) -> Column:
    """Documents that no model learns from: one in ``fifth`` by the checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % fifth == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language by a model of four fifths of the labelled documents."""
    documents = corpus_table(spark, root, "documents")
    found = identify(documents.select("doc_id", "text"), train(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
