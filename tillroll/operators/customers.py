"""Customer segment memberships."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import pseudonymise
from tillroll.rules import DEFAULT_SINCE, SEGMENT_TYPES

SEGMENT_COLUMNS = (
    "client_id", "segmentation_id", "segmentation_desc", "segment_id", "segment_desc",
    "cust_segmentation_validity_start_date", "cust_segmentation_validity_end_date", "country",
)


def customer_segments(segmentation: DataFrame, since: str = DEFAULT_SINCE,
                      types: Iterable[str] = SEGMENT_TYPES) -> DataFrame:
    """Pseudonymised memberships of the chosen segment types that start on or
    after ``since``.

    A membership that began earlier is dropped even when still valid.  The
    customer hash equals the one of basket lines; a NULL customer stays NULL.
    """
    return (segmentation
            .where((F.col("cust_segmentation_validity_start_date") >= F.lit(since).cast("date"))
                   & F.col("cust_segmentation_type_sde").isin(list(types)))
            .select(pseudonymise("person_unique_code").alias("client_id"),
                    F.col("cust_segmentation_type_code").alias("segmentation_id"),
                    F.col("cust_segmentation_type_sde").alias("segmentation_desc"),
                    F.col("cust_segmentation_code").alias("segment_id"),
                    F.col("cust_segmentation_sde").alias("segment_desc"),
                    "cust_segmentation_validity_start_date",
                    "cust_segmentation_validity_end_date",
                    F.col("ctry_code").alias("country"))
            .distinct())


def segment_migration(segments: DataFrame, before: str, after: str) -> DataFrame:
    """How many customers were in one segment on the first date and in another, or the same, on the second.

    Of several memberships that hold on a date, the one that started last counts.  NULL means
    no segment on that date; customers without one on both dates aren't counted.
    """
    start, end = (F.col(f"cust_segmentation_validity_{x}_date") for x in ("start", "end"))

    def segment_on(date: str) -> Column:
        day = F.lit(date).cast("date")
        holds = (start <= day) & (end.isNull() | (end >= day))
        # The smallest number of days since the start is the latest start.
        return F.min(F.when(holds, F.struct(F.datediff(day, start).alias("days"), "segment_desc")))["segment_desc"]

    return (segments.where(F.col("client_id").isNotNull() & F.col("segment_desc").isNotNull())
            .groupBy("country", "segmentation_desc", "client_id")
            .agg(segment_on(before).alias("from_segment"), segment_on(after).alias("to_segment"))
            .where(F.col("from_segment").isNotNull() | F.col("to_segment").isNotNull())
            .groupBy("country", "segmentation_desc", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))
