"""Reports per store and day: the store's state on that day, and days unlike the store's others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import not_true

STORE = ("country", "store_id")


def status_history(sites: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Each store's statuses in one row, as (first day, day it ends, code); deleted sites and statuses are left out."""
    live = (sites.where(not_true("site_del_flg"))
            .select(F.col("ctry_code").alias("country"), F.col("site_code").alias("store_id"), "site_unique_code").distinct())
    statuses = lifecycle.where(not_true("is_deleted")).select(
        "site_unique_code", F.to_date("site_status_start_date").alias("start"),
        F.to_date("site_status_end_date").alias("end"), F.col("site_status_code").alias("code")).distinct()
    return (live.join(statuses, "site_unique_code").groupBy(*STORE)
            .agg(F.collect_set(F.struct("start", "end", "code")).alias("history")))


def sales_with_status(lines: DataFrame, sites: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Baskets and turnover per store and day, with the lifecycle status that the store had then.

    A status holds from its first day to the day before it ends.  Of several, the one that started
    last counts, then the smallest code.  Sales are summed first and a store's history is one
    row, so the join never repeats sales.  Today's current flags don't matter.
    """
    per_basket = (lines.groupBy("country", "store_id", "transaction_date", "transaction_id")
                  .agg(F.sum("caht").alias("caht")))
    daily = (per_basket.groupBy("country", "store_id", "transaction_date")
             .agg(F.count("transaction_id").alias("baskets"), F.sum("caht").alias("caht")))
    day = F.col("transaction_date")
    held = F.filter("history", lambda s: (s["start"] <= day) & (s["end"].isNull() | (s["end"] > day)))
    latest = F.array_min(F.transform(held, lambda s: F.struct(F.datediff(day, s["start"]).alias("age"), s["code"].alias("code"))))
    return (daily.join(status_history(sites, lifecycle), list(STORE), "left")
            .select(*STORE, "transaction_date", latest["code"].alias("site_status_code"), "baskets", "caht"))


def _median(values: Column) -> Column:
    """The middle of an array's numbers, or the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, ((n + k) / 2).cast("int")) for k in (-1, 0))
    return F.when(n > 0, (low + high) / F.lit(2.0))


def unusual_days(counts: DataFrame, weeks: int = 4, least: int = 20, spreads: float = 5.0) -> DataFrame:
    """Store days whose number of till lines differs from the same weekdays around them.

    ``counts`` has country, site_code, basket_sales_date and lines.  A store's days run without
    gaps from its first to its last, so a missing load is a day of 0 lines.  A day is
    compared with up to ``weeks`` same weekdays before and as many after it.  It is
    unusual if it differs from their median by ``least`` lines or more, and by more than
    ``spreads`` times their median distance from that median.
    """
    store = ["country", "site_code"]
    counted = (counts.where("site_code is not null and basket_sales_date is not null")
               .groupBy(*store, F.col("basket_sales_date").alias("day")).agg(F.sum("lines").alias("lines")))
    days = counted.groupBy(*store).agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        *store, F.explode(F.sequence("first", "last")).alias("day"))
    # A null country is a store's country like any other.
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (*store, "day")]
    filled = (days.alias("d").join(counted.alias("c"), same[0] & same[1] & same[2], "left")
              .select("d.country", "d.site_code", "d.day", F.coalesce("c.lines", F.lit(0)).alias("lines")))
    weekday = Window.partitionBy(*store, F.dayofweek("day")).orderBy("day")
    around = F.array_compact(F.array(*[f("lines", k).over(weekday) for k in range(1, weeks + 1) for f in (F.lag, F.lead)]))
    judged = (filled.withColumn("around", around).withColumn("expected", _median(F.col("around")))
              .withColumn("spread", _median(F.transform("around", lambda n: F.abs(n - F.col("expected"))))))
    off = F.abs(F.col("lines") - F.col("expected"))
    return (judged.where((off >= least) & (off > spreads * F.col("spread")))
            .select(*store, "day", "lines", "expected", "spread",
                    F.when(F.col("lines") < F.col("expected"), "low").otherwise("high").alias("kind")))
