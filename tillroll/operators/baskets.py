"""Till baskets: detail lines, headers, statuses and the product scope.

Basket lines are pseudonymised sales per basket, item and promotion flag.
Lines, headers and statuses all meet on (country, basket code), so the three
inputs are shuffled once on that key and the final grouping (which contains
the basket code) reuses the same partitioning.  The SKU scope is joined
first: with a broadcast when its size is known to be small, otherwise through
a shuffle join whose hot-SKU partitions adaptive execution may split, since
the basket-key shuffle follows it anyway.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import client_id, key_token, product_id, promotion_flag
from tillroll.functions.predicates import timestamp_on_or_after, valid_status
from tillroll.operators.joins import is_small
from tillroll.rules import (
    ANONYMOUS_CLIENT, DEFAULT_COUNTRIES, DEFAULT_SINCE, CountryRule, warn_unruled,
)

BASKET_KEY = ("country", "basket_unique_code")

LINE_KEYS = (
    "country", "product_id", "prd_item_unique_code", "prd_sku_code", "prd_sku_unique_code",
    "client_id", "store_id", "transaction_id", "transaction_date", "transaction_temps",
    "transaction_status", "flag_promotion",
)
LINE_COLUMNS = (*LINE_KEYS[:-1], "caht", "cattc", "uvc", "flag_promotion", "reward")


def valid_baskets(status: DataFrame, countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Status rows whose code is valid in their country (exact text)."""
    return status.where(valid_status("country", "basket_status_code", countries))


def item_product_ids(detail: DataFrame,
                     countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Product id of each distinct (country, item key)."""
    return (detail.select("country", "prd_item_unique_code").distinct()
            .withColumn("product_id", product_id("prd_item_unique_code", "country", countries)))


def _cutoff(df: DataFrame, since: str, date_basis: str) -> DataFrame:
    if date_basis == "ingestion":
        return df.where(timestamp_on_or_after("partition_time", since))
    if date_basis == "sale":
        return df.where(F.col("basket_sales_date") >= F.lit(since).cast("date"))
    raise ValueError(f"unknown date basis {date_basis!r}")


def header_facts(header: DataFrame) -> DataFrame:
    """Per header row: basket key, pseudonymised customer, sale date and time."""
    return header.select(
        *BASKET_KEY,
        client_id("person_unique_code").alias("client_id"),
        F.col("basket_sales_date").alias("transaction_date"),
        F.col("basket_sales_dth").cast("timestamp").alias("transaction_temps"))


def status_facts(status: DataFrame, countries: Iterable[CountryRule]) -> DataFrame:
    return valid_baskets(status, countries).select(
        *BASKET_KEY, F.col("basket_status_sde").alias("transaction_status"))


def detail_facts(detail: DataFrame) -> DataFrame:
    return detail.select(
        *BASKET_KEY, "prd_item_unique_code", "prd_sku_unique_code", "site_code",
        "final_amt_w_disc_wo_tax", "final_amt_w_disc_w_tax", "nbr_products", "discount_amt")


def scoped_lines(detail: DataFrame, header: DataFrame, status: DataFrame, scope: DataFrame,
                 countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Detail lines joined to scope, header and valid status (every match repeats).

    ``scope`` holds the (country, prd_sku_unique_code) pairs in scope, one row
    per scope row; a SKU listed n times multiplies its lines by n.
    """
    countries = tuple(countries)
    d = detail_facts(detail)
    h = header_facts(header)
    s = status_facts(status, countries)
    keys = ["country", "prd_sku_unique_code"]
    # The scope is joined first.  When it is not known to be small this is a
    # shuffle join on (country, SKU), where a hot SKU makes one large
    # partition; the basket-key joins after it shuffle again, so adaptive
    # execution may split that partition without adding an exchange, and the
    # final grouping (keyed by basket) reuses the basket-key partitioning.
    scoped = d.join(F.broadcast(scope) if is_small(scope) else scope, keys)
    return scoped.join(h, list(BASKET_KEY)).join(s, list(BASKET_KEY))


def aggregate_lines(lines: DataFrame, countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Group joined lines into basket lines."""
    keyed = lines.select(
        "country",
        product_id("prd_item_unique_code", "country", countries).alias("product_id"),
        "prd_item_unique_code",
        key_token("prd_sku_unique_code", 3).alias("prd_sku_code"),
        "prd_sku_unique_code", "client_id",
        F.col("site_code").alias("store_id"),
        F.col("basket_unique_code").alias("transaction_id"),
        "transaction_date", "transaction_temps", "transaction_status",
        promotion_flag("discount_amt").alias("flag_promotion"),
        "final_amt_w_disc_wo_tax", "final_amt_w_disc_w_tax", "nbr_products", "discount_amt")
    return (keyed.groupBy(*LINE_KEYS)
            .agg(F.sum("final_amt_w_disc_wo_tax").alias("caht"),
                 F.sum("final_amt_w_disc_w_tax").alias("cattc"),
                 F.sum("nbr_products").alias("uvc"),
                 F.sum("discount_amt").alias("reward"))
            .select(*LINE_COLUMNS))


def basket_lines(detail: DataFrame, header: DataFrame, status: DataFrame, scope: DataFrame,
                 countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                 since: str = DEFAULT_SINCE, dedupe_scope: bool = False,
                 date_basis: str = "ingestion") -> DataFrame:
    """Pseudonymised sales per basket, item and promotion flag.

    Keeps lines of SKUs in ``scope`` (the FMCG scope table), in baskets whose
    status is valid for their country, where line and header were both
    ingested on or after ``since`` (``date_basis="sale"`` compares both sale
    dates instead).  With ``dedupe_scope`` a SKU listed on several scope rows
    counts once.
    """
    countries = tuple(countries)
    warn_unruled(countries, "valid_statuses", "basket lines")
    codes = [c.code for c in countries]
    keys = scope.select("country", "prd_sku_unique_code").where(F.col("country").isin(codes))
    if dedupe_scope:
        keys = keys.distinct()
    d = _cutoff(detail.where(F.col("country").isin(codes)), since, date_basis)
    h = _cutoff(header.where(F.col("country").isin(codes)), since, date_basis)
    return aggregate_lines(scoped_lines(d, h, status, keys, countries), countries)


def item_scoped_lines(detail: DataFrame, header: DataFrame, status: DataFrame,
                      item_scope: DataFrame, countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                      since: str = DEFAULT_SINCE, item_country: str = "HU") -> DataFrame:
    """Basket lines scoped by item instead of SKU.

    In ``item_country`` a line matches scope rows with its product id and SKU
    key; elsewhere it matches on the item key.  Every matching scope row
    repeats the line.
    """
    countries = tuple(countries)
    codes = [c.code for c in countries]
    d = (detail.where(F.col("country").isin(codes))
         .where(timestamp_on_or_after("partition_time", since)))
    h = header.where(F.col("country").isin(codes)).where(timestamp_on_or_after("partition_time", since))
    hu = (item_scope.where(F.col("country") == item_country)
          .select("country", F.col("product_id").alias("_pid"), "prd_sku_unique_code"))
    other = (item_scope.where(F.col("country") != item_country)
             .select("country", "prd_item_unique_code"))
    d_hu = (d.where(F.col("country") == item_country)
            .withColumn("_pid", product_id("prd_item_unique_code", "country", countries))
            .join(hu, ["country", "_pid", "prd_sku_unique_code"]).drop("_pid"))
    d_other = (d.where(F.col("country") != item_country)
               .join(other, ["country", "prd_item_unique_code"]))
    lines = d_hu.unionByName(d_other)
    joined = (detail_facts(lines).join(header_facts(h), list(BASKET_KEY))
              .join(status_facts(status, countries), list(BASKET_KEY)))
    return aggregate_lines(joined, countries)


def orphan_lines(detail: DataFrame, header: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Lines ingested since ``since`` whose basket has no header at all."""
    d = detail.where(timestamp_on_or_after("partition_time", since))
    h = header.select(*BASKET_KEY).distinct()
    return (d.join(h, list(BASKET_KEY), "left_anti")
            .groupBy(*BASKET_KEY)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("final_amt_w_disc_wo_tax").alias("caht")))


def ingestion_lag(detail: DataFrame) -> DataFrame:
    """Lines per country and days between sale and ingestion."""
    lag = F.datediff(F.to_date("partition_time"), F.col("basket_sales_date")).cast("int")
    return (detail.select("country", lag.alias("lag_days"))
            .groupBy("country", "lag_days").agg(F.count(F.lit(1)).alias("lines")))


def identified(lines: DataFrame) -> DataFrame:
    """Basket lines of customers with a loyalty card."""
    return lines.where(F.col("client_id") != F.lit(ANONYMOUS_CLIENT))
