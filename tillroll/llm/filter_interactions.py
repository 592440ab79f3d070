"""How text filters interact: what each one removes, by the order in which they run.

Which filters a document fails is a bit mask, and only the counts of each mask matter.
A recursive query starts with no filter and extends every order by each filter that it
lacks.  It carries the bits applied so far, so a new step removes the documents whose
mask has the new filter's bit and none of the earlier ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import corpus_table
from tillroll.workspace import materialise, scratch_dir

_WORDS = r"[^\x20\x09-\x0D]+"


def _sum(count: str, where: str) -> str:
    """SQL that adds up one count of the part's masks ``m`` for which a condition holds."""
    return f"aggregate(c.masks, 0L, (total, m) -> total + IF({where}, m.{count}, 0L))"


_FAILS, _LEFT = "m.mask & f.bit != 0", "m.mask & o.applied = 0"
_STEP = {
    "kept": _sum("documents", f"{_LEFT} AND m.mask & f.bit = 0"),
    "removed": _sum("documents", f"{_LEFT} AND {_FAILS}"),
    "redundant": _sum("documents", f"{_FAILS} AND m.mask & o.applied != 0"),
    "unique_fails": _sum("documents", "m.mask = f.bit"),
    "good_lost": _sum("good", f"{_LEFT} AND {_FAILS}"),
    "toxic_lost": _sum("toxic", f"{_LEFT} AND {_FAILS}"),
}

# Each level adds one step to every order; LIMIT ALL lifts Spark's bound on a recursion's rows.
ORDERS_SQL = f"""
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS ARRAY<STRUCT<filter: STRING, {", ".join(f"{name}: BIGINT" for name in _STEP)}>>)
  FROM {{cells}}
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), o.applied | f.bit,
    array_append(o.steps, named_struct('filter', f.letter, {", ".join(f"'{name}', {value}" for name, value in _STEP.items())}))
  FROM orders o JOIN {{cells}} c ON o.part = c.part
  LATERAL VIEW inline(filter(c.filters, x -> x.bit & o.applied = 0)) f AS letter, bit
)
SELECT part, filter_order, posexplode(steps) AS (place, found) FROM orders WHERE length(filter_order) = :filters LIMIT ALL
"""


def filter_orders(rows: DataFrame, fails: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """The effect of each filter at each place of every order in which the filters can run.

    ``fails`` has a condition for each filter, named by one letter; null counts as not
    failing.  Returns for each part (null: empty), filter_order and step (from 1): kept,
    removed, redundant (failing, but removed before), unique_fails (failing no other
    filter), good_lost and toxic_lost of the removed, and shapley, the filter's removed
    rows added up over all orders.  Every row counts once, also repeated ones.  An empty
    table gives no rows.  Seven filters already have 5040 orders.
    """
    bits = {letter: 1 << k for k, letter in enumerate(fails)}
    mask = sum((F.when(fails[letter], bit).otherwise(0) for letter, bit in bits.items()), F.lit(0))

    def count(which: Column) -> Column:
        return F.count_if(F.coalesce(which, F.lit(False)))

    counted = (rows.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), good.alias("good"), toxic.alias("toxic"))
               .groupBy("part", "mask")
               .agg(F.count("mask").alias("documents"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic")))
    filters = F.array(*[F.struct(F.lit(letter).alias("letter"), F.lit(bit).alias("bit")) for letter, bit in bits.items()])
    cells = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))
    # Every level of the recursion reads the cells again.
    cells = materialise(cells.withColumn("filters", filters), f"{scratch_dir(rows.sparkSession)}/cells")
    steps = rows.sparkSession.sql(ORDERS_SQL, {"filters": len(bits)}, cells=cells)
    return steps.select(
        "part", "filter_order", (F.col("place") + 1).alias("step"), *[f"found.{name}" for name in _STEP],
        F.sum("found.removed").over(Window.partitionBy("part", "found.filter")).alias("shapley"))


def text_filter_orders(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` by language for five filters on documents (doc_id, text, lang).

    A: under 200 words.  B: fewer distinct words than half of all.  C: over 3 % capitals.
    D: one of ``#$%&*|``.  E: the same text as a document with a smaller doc_id; documents
    without an id neither repeat others nor are repeated.  A null text is empty.
    ``labels`` (doc_id, quality, toxic) mark good and toxic documents; repeated labels of a
    document count once, and documents without labels are neither.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    words = F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))
    judged = (documents.select("doc_id", "lang", digest, text.alias("text"), words.alias("words"))
              .select("doc_id", "lang", "digest",
                      (F.size("words") < 200).alias("A"),
                      (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
                      (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text")).alias("C"),
                      F.col("text").rlike(r"[#$%&*|]").alias("D")))
    first = (documents.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged.join(first, ["doc_id", "digest"], "left").join(labelled, "doc_id", "left")
    fails = {k: F.col(k) for k in "ABCD"} | {"E": F.col("doc_id").isNotNull() & F.col("first").isNull()}
    return filter_orders(rows, fails, F.col("lang"), F.col("good"), F.col("toxic"))


def filter_order_effects(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from all documents, per language, in each of their 120 orders."""
    return text_filter_orders(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
