"""Incremental refresh of result tables, equal at every step to a full recompute.

* Basket lines are merged by basket: an ingestion increment touches some
  baskets; their lines are recomputed from everything loaded so far and
  replace the baskets' previous lines.  The table is partitioned by country
  and sale date, and the days come from the touched baskets' headers, so a
  daily increment reads and rewrites only the few days its baskets were
  sold on.
* The product margin is upserted by month: the months an increment of sales
  touches are recomputed from all loaded sales and replace those months'
  partitions; other months stay.

Both are idempotent: applying the same increment again writes the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.baskets import BASKET_KEY, LINE_COLUMNS, basket_lines
from tillroll.operators.joins import is_small
from tillroll.plans.purchasing import MARGIN_COLUMNS, margin_of_products
from tillroll.rules import DEFAULT_COUNTRIES, DEFAULT_SINCE, CountryRule
from tillroll.sources.sinks import (
    FileSystem, clear_partitions, join_path, publish_staged, replace_partitions, stage_rows,
)
from tillroll.workspace import materialise, scratch_dir

LINE_PARTITIONS = ["country", "transaction_date"]

# A broadcast passes through the driver with every load, so only a small product table is sent that way.
UPSERT_BROADCAST_BYTES = 4 * 1024 * 1024


def _exists(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark, path).exists(path)


def lines_schema(spark: SparkSession) -> StructType:
    """Schema of basket lines, so that a table with no rows yet still reads."""
    return StructType.fromDDL(
        "country string, product_id string, prd_item_unique_code string, prd_sku_code string, "
        "prd_sku_unique_code string, client_id string, store_id string, transaction_id string, "
        "transaction_date date, transaction_temps timestamp, transaction_status string, "
        "caht double, cattc double, uvc double, flag_promotion int, reward double")


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(lines_schema(spark)).parquet(path).select(*LINE_COLUMNS)


def touched_baskets(new_detail: DataFrame, new_header: DataFrame) -> DataFrame:
    return (new_detail.select(*BASKET_KEY).unionByName(new_header.select(*BASKET_KEY))
            .distinct())


def rows_of_baskets(rows: DataFrame, baskets: DataFrame) -> DataFrame:
    """The rows of the given baskets, found without shuffling all others if the baskets are few enough.

    ``baskets`` is a written table with a hash of each basket's key. The hashes go to every task and
    leave few rows for the exact join on the key."""
    hashes = baskets.select("_hash")
    if is_small(hashes):
        rows = (rows.withColumn("_hash", F.xxhash64(*BASKET_KEY))
                .join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash"))
    return rows.join(baskets, list(BASKET_KEY), "left_semi")


def _lines_of_days(lines: DataFrame, days: list[Row]) -> DataFrame:
    """The lines of the given (country, day) partitions; no other partition is read."""
    wanted = lines.sparkSession.createDataFrame(days, "country string, transaction_date date")
    return (lines.where(F.col("country").isin(sorted({r[0] for r in days}))
                        & F.col("transaction_date").isin(sorted({r[1] for r in days})))
            .join(wanted, LINE_PARTITIONS, "left_semi"))


def merge_basket_increment(table: str, loaded_detail: DataFrame, loaded_header: DataFrame,
                           new_detail: DataFrame, new_header: DataFrame, status: DataFrame,
                           scope: DataFrame, countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                           since: str = DEFAULT_SINCE) -> None:
    """Recompute the baskets an increment touches and replace their lines.

    ``loaded_*`` hold every row loaded so far, the increment included.
    """
    spark = loaded_detail.sparkSession
    # Several steps need the touched baskets and their headers, so they are written once.
    folder = scratch_dir(spark)
    keys = materialise(touched_baskets(new_detail, new_header).withColumn("_hash", F.xxhash64(*BASKET_KEY)),
                       join_path(folder, "touched"))
    touched = keys.drop("_hash")
    header = materialise(rows_of_baskets(loaded_header, keys), join_path(folder, "headers"))
    fresh = basket_lines(rows_of_baskets(loaded_detail, keys), header, status, scope, countries, since)
    if not _exists(spark, table):
        fresh.write.partitionBy(*LINE_PARTITIONS).parquet(table)
        return
    # The table holds a basket's lines under the sale dates of its loaded
    # headers, so only those (country, day) partitions are read: a handful
    # for a daily increment, found without scanning the table.
    day_rows = (header.select("country", F.col("basket_sales_date").alias("transaction_date"))
                .distinct().collect())
    if not day_rows:
        return
    current = _lines_of_days(read_lines_table(spark, table), day_rows)
    baskets = touched.withColumnRenamed("basket_unique_code", "transaction_id")
    kept = current.join(baskets, ["country", "transaction_id"], "left_anti")
    staging, merged = stage_rows(kept.unionByName(fresh), table)
    # Days left with no line at all (few: only days a touched basket left).  Only days that
    # get no rows now can be such days, so no other day is read again.
    filled = {tuple(r) for r in merged.select(*LINE_PARTITIONS).distinct().collect()}
    unfilled = [r for r in day_rows if tuple(r) not in filled]
    emptied = []
    if unfilled:
        emptied = [tuple(r) for r in _lines_of_days(current, unfilled).select(*LINE_PARTITIONS).distinct().collect()]
    publish_staged(merged, staging, table, LINE_PARTITIONS)
    clear_partitions(spark, table, current, LINE_PARTITIONS, emptied)


def upsert_margin_months(table: str, loaded_sales: DataFrame, months: Iterable[int],
                         products: DataFrame, since: str = DEFAULT_SINCE) -> None:
    """Recompute the given months from all loaded sales and replace them.

    ``products`` comes from :func:`~tillroll.plans.purchasing.margin_products`; a job that
    loads several months writes it once.
    """
    months = sorted(int(m) for m in months)
    if not months:
        return
    fresh = margin_of_products(loaded_sales.where(F.col("id_month_sld").isin(months)), products, since,
                               broadcast_limit=UPSERT_BROADCAST_BYTES)
    replace_partitions(fresh.select(*MARGIN_COLUMNS), table, "id_month_sld", months)


def read_margin_table(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromDDL("id_month_sld bigint, country string, prd_sku_code string, "
                                "ean string, marge_3net double")
    return spark.read.schema(schema).parquet(path).select(*MARGIN_COLUMNS)
