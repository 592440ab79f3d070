"""Products that customers buy one after another over several baskets."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import identified
from tillroll.workspace import materialise

_SCHEMA = "country string, items array<string>, customers bigint, share double"


def purchase_histories(lines: DataFrame) -> DataFrame:
    """Each identified customer's purchases in order: an array of the SKU codes bought at each time.

    A basket counts at its earliest time.  Baskets of the same time are one entry, since neither follows the other.
    """
    customer = ["country", "client_id"]
    baskets = (identified(lines).groupBy(*customer, "transaction_id")
               .agg(F.min("transaction_temps").alias("time"), F.collect_set("prd_sku_code").alias("codes")))
    times = baskets.groupBy(*customer, "time").agg(F.array_distinct(F.flatten(F.collect_list("codes"))).alias("codes"))
    ordered = F.array_sort(F.collect_list(F.struct("time", "codes")))
    return (times.groupBy(*customer).agg(ordered.alias("baskets"))
            .select(*customer, F.filter(F.transform("baskets", lambda b: b["codes"]), lambda codes: F.size(codes) > 0).alias("history")))


def frequent_sequences(lines: DataFrame, countries: Iterable[str], work_path: str, min_share: float = 0.05,
                       min_customers: int = 5) -> DataFrame:
    """All sequences of two or more SKU codes that enough of a country's customers follow.

    A customer follows a sequence with one basket for each code, in strictly rising time; other baskets may
    lie between.  Spark's PrefixSpan grows frequent sequences by one code at a time over what follows them in each
    history, so no history is expanded into all of its sequences.  The histories are written to
    ``work_path`` once, and each country's model reads its own.
    """
    histories = materialise(purchase_histories(lines), work_path, partition_by=("country",))
    counts = {r.country: r.n for r in histories.groupBy("country").agg(F.count("client_id").alias("n")).collect()}
    found = [lines.sparkSession.createDataFrame([], _SCHEMA)]
    for code in countries:
        n = counts.get(code, 0)
        least = max(min_customers, min_share * n)
        if n < least:
            continue
        # A hair below the threshold, so that rounding never drops a sequence; the exact test follows.
        spans = PrefixSpan(minSupport=least / n * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="history")
        sequences = spans.findFrequentSequentialPatterns(histories.where(F.col("country") == code).select("history"))
        found.append(sequences.where((F.size("sequence") > 1) & F.forall("sequence", lambda codes: F.size(codes) == 1) & (F.col("freq") >= least))
                     .select(F.lit(code).alias("country"), F.flatten("sequence").alias("items"), F.col("freq").alias("customers"),
                             (F.col("freq") / n).alias("share")))
    return reduce(DataFrame.unionByName, found)
