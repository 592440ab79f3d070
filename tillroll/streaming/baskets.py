"""Basket results maintained from till feeds read as streams.

Both jobs process the feeds in micro-batches and write, per batch, partial
sums keyed by the result's grouping key into a folder named after the batch
id.  Sums are additive, so the result is the re-aggregation of all partial
sums; it counts every input row exactly once however late it arrives, and
nothing is dropped for lateness.  A replayed batch overwrites its own
folder, and the checkpoint records which input files were consumed, so a
restart neither loses nor double-counts rows.

The watermarked store-day stream instead keeps running sums in Spark's state, which
forgets a day once its lines are due, and writes per batch the sums that changed.

The basket-line stream joins lines and headers as two streams without a
watermark, because a line may arrive any time before or after its header;
Spark then keeps both sides in its state store, on the executors' disks.  The
statuses, a table as large as the headers, are joined when the lines are read,
not in each batch.  The scope is computed once for each run, because every batch
reads it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.predicates import timestamp_on_or_after
from tillroll.operators.baskets import (
    BASKET_KEY, LINE_COLUMNS, LINE_KEYS, aggregate_lines, detail_facts, header_facts,
    status_facts,
)
from tillroll.operators.joins import bounded_broadcast
from tillroll.plans.incremental import lines_schema
from tillroll.rules import DEFAULT_COUNTRIES, DEFAULT_SINCE, CountryRule
from tillroll.sources.sinks import FileSystem, join_path

STORE_DAY_KEYS = ("country", "site_code", "basket_sales_date")

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch then saves its changes instead of whole files of the store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the store's rows would look up each key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


# A batch's lines are summed before they are shuffled, which leaves a row per store and day.
# Each partition of the state costs every batch a few files, so few partitions serve any feed best.
STORE_DAY_PARTITIONS = 12


@contextmanager
def session_settings(spark: SparkSession, chosen: dict[str, str]) -> Iterator[None]:
    """Queries started inside run with the chosen settings; the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state on disk, unless the session names a state store itself."""
    return session_settings(spark, {} if spark.conf.get(STATE_PROVIDER, None) else STATE_ON_DISK)


def few_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside shuffle store-day sums to few partitions, or fewer if the session says so."""
    key = "spark.sql.shuffle.partitions"
    return session_settings(spark, {key: str(min(int(spark.conf.get(key)), STORE_DAY_PARTITIONS))})


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(sink).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _partials_writer(output: str, aggregate):
    def write(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(join_path(output, f"batch={batch_id}"))
    return write


def store_day_partials(lines: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    return (lines.where(timestamp_on_or_after("partition_time", since))
            .groupBy(*STORE_DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("final_amt_w_disc_wo_tax").alias("caht")))


def store_day_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current per store and sale day totals of the stream's output."""
    schema = "country string, site_code string, basket_sales_date date, lines bigint, caht double"
    if not FileSystem(spark, output).exists(output):
        return spark.createDataFrame([], schema)
    return (spark.read.parquet(output).groupBy(*STORE_DAY_KEYS)
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("caht").alias("caht")))


def store_day_sales_stream(spark: SparkSession, detail_source: str, detail_schema: StructType,
                           output: str, checkpoint: str, since: str = DEFAULT_SINCE,
                           files_per_trigger: int = 1) -> DataFrame:
    """Run the line feed's stream up to the input available now, then return
    running turnover and line counts per store and sale day."""
    # What a batch is given has been read in full, so the stream itself names the columns.
    stream = (spark.readStream.schema(detail_schema)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(detail_source)
              .select("partition_time", *STORE_DAY_KEYS, "final_amt_w_disc_wo_tax"))
    with few_partitions(spark):
        _run(stream, _partials_writer(output, lambda b: store_day_partials(b, since)), checkpoint)
    return store_day_totals(spark, output)


def watermarked_store_days(lines: DataFrame, bound_days: int, disorder_days: int = 1,
                           since: str = DEFAULT_SINCE) -> DataFrame:
    """Running turnover and line counts per store, sale day and lateness, as a stream with bounded state.

    ``clock`` is the day that Spark's watermark follows: the sale day of a line on time, the
    ingestion day of a late one.  It never lies ahead of the feed, whatever sale dates
    say, and at most ``bound_days`` behind it.  So no line comes behind the watermark if files lag at most
    ``disorder_days`` behind earlier ones, and a day's sums leave the state once no line on time can come.
    """
    ingested, sold = F.to_date("partition_time"), F.col("basket_sales_date")
    late = sold.isNull() | (F.datediff(ingested, sold) > bound_days)
    clock = F.when(late | (sold > ingested), ingested).otherwise(sold).cast("timestamp")
    return (lines.where(timestamp_on_or_after("partition_time", since))
            .withColumns({"late": late, "clock": clock}).withWatermark("clock", f"{bound_days + disorder_days} days")
            .groupBy("clock", *STORE_DAY_KEYS, "late")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("final_amt_w_disc_wo_tax").alias("caht")))


def watermarked_store_day_totals(spark: SparkSession, output: str) -> DataFrame:
    """Turnover per store and sale day so far, with the lines that came later than the bound apart."""
    schema = "clock timestamp, country string, site_code string, basket_sales_date date, late boolean, lines bigint, caht double, batch bigint"
    if not FileSystem(spark, output).exists(output):
        return spark.createDataFrame([], schema).drop("clock", "batch")
    # Each batch wrote the running sums that it changed, so the last one of a state row counts.
    latest = (spark.read.schema(schema).parquet(output).groupBy("clock", *STORE_DAY_KEYS, "late")
              .agg(F.max_by(F.struct("lines", "caht"), "batch").alias("last")))
    return (latest.groupBy(*STORE_DAY_KEYS, "late")
            .agg(F.sum("last.lines").alias("lines"), F.sum("last.caht").alias("caht")))


def store_day_sales_watermarked(spark: SparkSession, detail_source: str, detail_schema: StructType,
                                output: str, checkpoint: str, bound_days: int = 30, disorder_days: int = 1,
                                since: str = DEFAULT_SINCE, files_per_trigger: int = 1) -> DataFrame:
    """Run the line feed's stream with bounded state up to the input available now, then
    return turnover and line counts per store and sale day, late lines apart.

    A line is late if it was ingested more than ``bound_days`` after its sale day, or has none.
    Files must arrive in the order of their lines' ingestion days; ``disorder_days`` (1 or more) says how
    many days a file may lag behind those before it.  Lines that lag more would be lost.
    """
    stream = (spark.readStream.schema(detail_schema)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(detail_source))
    with few_partitions(spark):
        _run(watermarked_store_days(stream, bound_days, disorder_days, since), _partials_writer(output, lambda b: b), checkpoint, "update")
    return watermarked_store_day_totals(spark, output)


def basket_line_totals(spark: SparkSession, output: str, status: DataFrame,
                       countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Current basket lines: the re-aggregation of all batches' partial lines in valid baskets."""
    if not FileSystem(spark, output).exists(output):
        return spark.createDataFrame([], lines_schema(spark))
    valid = status_facts(status, countries).withColumnRenamed("basket_unique_code", "transaction_id")
    return (spark.read.parquet(output).join(valid, ["country", "transaction_id"]).groupBy(*LINE_KEYS)
            .agg(F.sum("caht").alias("caht"), F.sum("cattc").alias("cattc"),
                 F.sum("uvc").alias("uvc"), F.sum("reward").alias("reward"))
            .select(*LINE_COLUMNS))


def _partial_lines(joined: DataFrame, countries: Iterable[CountryRule]) -> DataFrame:
    """A batch's basket lines, still without their baskets' status."""
    unknown = F.lit(None).cast("string")
    return aggregate_lines(joined.withColumn("transaction_status", unknown), countries).drop("transaction_status")


def basket_lines_stream(spark: SparkSession, detail_source: str, header_source: str,
                        detail_schema: StructType, header_schema: StructType,
                        status: DataFrame, scope: DataFrame, output: str, checkpoint: str,
                        countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                        since: str = DEFAULT_SINCE, files_per_trigger: int = 1) -> DataFrame:
    """Maintain basket lines from the line and header feeds read as streams.

    Statuses and the scope are read as tables.  Runs the streams up to the
    input available now and returns the basket lines so far.
    """
    countries = tuple(countries)
    codes = [c.code for c in countries]

    def feed(source: str, schema: StructType) -> DataFrame:
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(source)
                .where(F.col("country").isin(codes))
                .where(timestamp_on_or_after("partition_time", since)))

    keys = scope.select("country", "prd_sku_unique_code").where(F.col("country").isin(codes))
    # Computed once, because a stream runs the plans of its tables again with every batch.
    keys = keys.checkpoint()
    # The scope comes first, so that the state holds no lines outside it.
    joined = (detail_facts(feed(detail_source, detail_schema))
              .join(bounded_broadcast(keys), ["country", "prd_sku_unique_code"])
              .join(header_facts(feed(header_source, header_schema)), list(BASKET_KEY)))
    with state_on_disk(spark):
        _run(joined, _partials_writer(output, lambda b: _partial_lines(b, countries)), checkpoint)
    return basket_line_totals(spark, output, status, countries)
