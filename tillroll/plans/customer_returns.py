"""How long customers take to buy again, counting those who haven't come back yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.basket_reports import identified, membership_periods


def purchase_waits(lines: DataFrame, as_of: str) -> DataFrame:
    """A customer's waits from each day with a purchase: first_day, days until the next one,
    and whether it came (``returned``) or the wait was still open on ``as_of``."""
    last = F.lit(as_of).cast("date")
    days = (identified(lines).where(F.col("transaction_date") <= last)
            .select("country", "client_id", F.col("transaction_date").alias("first_day")).distinct())
    following = F.lead("first_day").over(Window.partitionBy("country", "client_id").orderBy("first_day"))
    return (days.withColumn("next_day", following)
            .select("country", "client_id", "first_day", F.datediff(F.coalesce("next_day", last), "first_day").alias("days"),
                    F.col("next_day").isNotNull().alias("returned")))


def return_curves(lines: DataFrame, segments: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier curves of the days until a customer's next purchase, per segment.

    A wait belongs to the segments that hold on its first day.  At each number of days after
    which somebody returned: at_risk (waits at least that long, open ones included), returned,
    and not_returned, the share that is estimated to be still away after those days.
    """
    segment = ["country", "segmentation_desc", "segment_desc"]
    lengths = (purchase_waits(lines, as_of).join(membership_periods(segments), ["country", "client_id"])
               .where(F.col("first_day").between(F.col("start"), F.col("end")))
               .groupBy(*segment, "days").agg(F.count("days").alias("waits"), F.count_if("returned").alias("returned")))
    # One row per segment and number of days from here on.
    longest_first = Window.partitionBy(*segment).orderBy(F.desc("days"))
    shortest_first = Window.partitionBy(*segment).orderBy("days")
    # Where all return, nobody is left; the logarithm of 0 would be null.
    stay = F.when(F.col("returned") < F.col("at_risk"), F.log(1 - F.col("returned") / F.col("at_risk")))
    return (lengths.withColumn("at_risk", F.sum("waits").over(longest_first)).where("returned > 0")
            .withColumn("not_returned", F.when(stay.isNull(), 0.0).otherwise(F.exp(F.sum(stay).over(shortest_first))))
            .select(*segment, "days", "at_risk", "returned", "not_returned"))
