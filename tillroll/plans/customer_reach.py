"""Distinct customers of any period and any stores, from stored summaries.

A summary is a HyperLogLog sketch of the customers of one store and day.  Sketches
merge without counting anybody twice, so one small table answers every question about
reach, and a new day only adds its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.basket_reports import identified

# 2**15 registers: estimates are within 0.6 % for two thirds of all questions, and
# 5 % is over eight times that.  A sketch of few customers takes a few bytes for each.
SKETCH_BITS = 15


def store_day_sketches(lines: DataFrame) -> DataFrame:
    """One sketch of the identified customers per country, store and day."""
    return (identified(lines).groupBy("country", "store_id", "transaction_date")
            .agg(F.hll_sketch_agg("client_id", F.lit(SKETCH_BITS)).alias("customers")))


def customer_reach(sketches: DataFrame, periods: Iterable[tuple[str, str]]) -> DataFrame:
    """Estimated distinct customers in each period (first and last day), per store and for
    all stores of a country together (``all_stores``, without a store).

    Filter the sketches first to ask about chosen stores.  Periods may overlap; one in
    which a store had no identified customer gives no row for it.
    """
    days = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day"))
                     for a, b in periods])
    asked = F.filter(days, lambda p: F.col("transaction_date").between(p["first_day"], p["last_day"]))
    keys = ["first_day", "last_day", "country"]
    stores = (sketches.select("country", "store_id", "customers", F.inline(asked))
              .groupBy(*keys, "store_id").agg(F.hll_union_agg("customers").alias("customers")))
    together = stores.groupBy(*keys).agg(F.hll_union_agg("customers").alias("customers"))
    both = (stores.withColumn("all_stores", F.lit(False))
            .unionByName(together.withColumns({"all_stores": F.lit(True), "store_id": F.lit(None).cast("string")})))
    return both.select(*keys, "all_stores", "store_id", F.hll_sketch_estimate("customers").alias("customers_estimate"))
