"""Purchasing report and product margin of the monthly sales mart.

Both reports aggregate in two stages.  Stage 1 sums each market, month, SKU,
barcode and site; stage 2 re-aggregates to the product grain and extends the
margin rate on eligible sales to all sales.  The stages are kept apart
because they differ: a stage-1 group whose sales are all NULL has a NULL
margin that stage 2 then skips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.columns import barcode, first_of_month, market_country
from tillroll.functions.predicates import in_categories, is_true, months_since
from tillroll.operators.joins import BROADCAST_LIMIT_BYTES, HOT_KEY_ROWS, bounded_broadcast, dimension_join
from tillroll.operators.margins import (
    LADDER, eligible_sum, extrapolated, ladder_sums, with_rates,
)
from tillroll.operators.products import conform_products, supplier_lists
from tillroll.rules import (
    DEFAULT_COUNTRIES, DEFAULT_SINCE, MARGIN_SECTOR_CODE, PURCHASING_CATEGORIES, all_markets,
)

REPORT_KEYS = (
    "id_month_sld", "country", "holding_id", "holding", "ds_supplier_brand",
    "fournisseurs_achats", "sku_id", "ean", "description",
    "ds_nom_lv1", "ds_nom_lv2", "ds_nom_lv3", "ds_nom_lv4",
    *(f"ds_nom_lv{i}_intl" for i in range(1, 7)),
)
REPORT_MEASURES = (
    "turnover", "to_eur", "cattc", "cattc_eur",
    *LADDER, *(f"{m}_eur" for m in LADDER), "qty_sold",
)
MARGIN_COLUMNS = ("id_month_sld", "country", "prd_sku_code", "ean", "marge_3net")

_CTY = (*(f"id_nom_lv{i}_cty" for i in range(1, 5)), *(f"ds_nom_lv{i}_cty" for i in range(1, 5)))
_INTL = (*(f"id_nom_lv{i}_intl" for i in range(1, 5)), *(f"ds_nom_lv{i}_intl" for i in range(1, 7)))


def kept_products(products: DataFrame, sku_lookup: DataFrame, markets: Iterable[str]) -> DataFrame:
    """Conformed products flagged to keep, with the product's market renamed so
    that it cannot be confused with the sale's market."""
    return (conform_products(products, sku_lookup, markets)
            .where(is_true("to_keep"))
            .withColumnRenamed("sid_country", "product_market"))


def product_dimension(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Products with their hierarchy node (product market and node), one row per match."""
    nodes = hierarchy.withColumnRenamed("sid_country", "product_market")
    return products.join(bounded_broadcast(nodes), ["product_market", "sid_nom_cty"])


def site_month_margins(sales: DataFrame, products: DataFrame, sku_lookup: DataFrame, rates: DataFrame,
                       hierarchy: DataFrame, markets: Iterable[str] | None = None, since: str = DEFAULT_SINCE,
                       categories: Iterable[int] = PURCHASING_CATEGORIES,
                       hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Stage 1 of the purchasing report: sums per market, month, product, barcode and site,
    with the month's euro rate (1 if there is none).

    The category test rejects NULLs, so products and hierarchy act as inner
    joins and both are joined to each other before meeting the sales fact.
    When the product dimension is not known to be small, SKUs with at least
    ``hot_rows`` sales rows are salted in the product join.
    """
    markets = all_markets(DEFAULT_COUNTRIES) if markets is None else tuple(markets)
    nodes = hierarchy.where(in_categories("id_nom_lv4_intl", categories)).select(
        "sid_country", "sid_nom_cty", *_CTY, *_INTL)
    dim = product_dimension(kept_products(products, sku_lookup, markets), nodes).select(
        "sid_sku", F.col("id_sku").alias("prd_sku_code"),
        "id_supplier_holding", "ds_supplier_holding", "ds_supplier_brand",
        barcode("id_code_ean", "id_key_ean").alias("ean"), "ds_ean", *_CTY, *_INTL)
    fact = dimension_join(sales.where(months_since("id_month_sld", since)), dim, ["sid_sku"],
                          hot_rows=hot_rows)
    fact = with_rates(fact, rates)

    stage1_keys = ("sid_country", "prd_sku_code", "id_month_sld", "sid_sku", "sid_ean", "sid_site",
                   "id_supplier_holding", "ds_supplier_holding", "ds_supplier_brand", "ean",
                   "ds_ean", *_CTY, *_INTL)
    return (fact.groupBy(*stage1_keys)
            .agg(F.sum("f_sal_amt").alias("cattc"),
                 F.sum("f_sal_amt_wo_tax").alias("turnover"),
                 F.coalesce(F.min("f_exchange_rat_eur"), F.lit(1.0)).alias("rate"),
                 *[v.alias(k) for k, v in ladder_sums().items()],
                 eligible_sum().alias("eligible"),
                 F.sum("f_qty_sld").alias("qty_sld")))


def purchasing_report(sales: DataFrame, products: DataFrame, sku_lookup: DataFrame,
                      suppliers: DataFrame, rates: DataFrame, hierarchy: DataFrame,
                      markets: Iterable[str] | None = None, since: str = DEFAULT_SINCE,
                      categories: Iterable[int] = PURCHASING_CATEGORIES,
                      hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Monthly turnover, quantity and 2- to 5-net margins per product, in local
    currency and euros, for the chosen group level-4 categories.

    The supplier list depends only on (SKU, barcode), both stage-1 keys, so
    it is attached to the stage-1 result instead of to every sales row.
    """
    stage1 = site_month_margins(sales, products, sku_lookup, rates, hierarchy, markets, since, categories, hot_rows)
    lists = supplier_lists(sales, suppliers).select(
        "sid_sku", "sid_ean", F.col("ds_activity_department").alias("fournisseurs_achats"))
    stage1 = stage1.join(lists, ["sid_sku", "sid_ean"], "left")

    r = F.col("rate")

    def eur(c: str) -> Column:
        return F.col(c) * r

    margins = {m: extrapolated(F.sum(m), F.sum("eligible"), F.sum("turnover")) for m in LADDER}
    margins_eur = {f"{m}_eur": extrapolated(F.sum(eur(m)), F.sum(eur("eligible")),
                                            F.sum(eur("turnover"))) for m in LADDER}
    return (stage1.groupBy(
                "id_month_sld", market_country("sid_country").alias("country"),
                F.col("id_supplier_holding").alias("holding_id"),
                F.col("ds_supplier_holding").alias("holding"), "ds_supplier_brand",
                "fournisseurs_achats", F.col("prd_sku_code").alias("sku_id"), "ean",
                F.col("ds_ean").alias("description"),
                *(F.col(f"ds_nom_lv{i}_cty").alias(f"ds_nom_lv{i}") for i in range(1, 5)),
                *(f"ds_nom_lv{i}_intl" for i in range(1, 7)))
            .agg(F.sum("turnover").alias("turnover"),
                 F.sum(eur("turnover")).alias("to_eur"),
                 F.sum("cattc").alias("cattc"),
                 F.sum(eur("cattc")).alias("cattc_eur"),
                 *[v.alias(k) for k, v in margins.items()],
                 *[v.alias(k) for k, v in margins_eur.items()],
                 F.sum("qty_sld").alias("qty_sold"))
            .select(*REPORT_KEYS, *REPORT_MEASURES))


def margin_products(products: DataFrame, sku_lookup: DataFrame, hierarchy: DataFrame, markets: Iterable[str] | None = None,
                    sector_code: str = MARGIN_SECTOR_CODE) -> DataFrame:
    """Products of one group level-6 code that the product margin reads: SKU, authoritative code and barcode."""
    markets = all_markets(DEFAULT_COUNTRIES) if markets is None else tuple(markets)
    nodes = (hierarchy.where(F.col("id_nom_lv6_intl") == F.lit(sector_code))
             .select("sid_country", "sid_nom_cty"))
    return product_dimension(kept_products(products, sku_lookup, markets), nodes).select(
        "sid_sku", "id_sku", barcode("id_code_ean", "id_key_ean").alias("ean"), "ds_ean")


def product_margin(sales: DataFrame, products: DataFrame, sku_lookup: DataFrame,
                   hierarchy: DataFrame, markets: Iterable[str] | None = None,
                   since: str = DEFAULT_SINCE, sector_code: str = MARGIN_SECTOR_CODE,
                   known_sku: bool = False, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Monthly 3-net margin per country, SKU code and barcode for one group
    level-6 code, extrapolated from margin-eligible to all sales.

    ``known_sku`` drops products without an authoritative SKU code.  SKUs
    with at least ``hot_rows`` sales rows are salted in the product join when
    the dimension is not known to be small.
    """
    dim = margin_products(products, sku_lookup, hierarchy, markets, sector_code)
    if known_sku:
        dim = dim.where(F.col("id_sku").isNotNull())
    return margin_of_products(sales, dim, since, hot_rows)


def margin_of_products(sales: DataFrame, dim: DataFrame, since: str = DEFAULT_SINCE, hot_rows: int = HOT_KEY_ROWS,
                       broadcast_limit: int = BROADCAST_LIMIT_BYTES, apart: Iterable[str] = ()) -> DataFrame:
    """The product margin of the products that :func:`margin_products` gave.

    Stage 1 groups by market, SKU code, month, SKU, barcode, site, barcode
    text and label; stage 2 by month, country, SKU code and barcode text.
    Products that differ in the columns ``apart`` are never summed together.
    """
    apart = tuple(apart)
    fact = dimension_join(sales.where(months_since("id_month_sld", since)), dim, ["sid_sku"],
                          hot_rows=hot_rows, limit=broadcast_limit)
    stage1 = (fact.groupBy("sid_country", "id_sku", "id_month_sld", "sid_sku", "sid_ean",
                           "sid_site", "ean", "ds_ean", *apart)
              .agg(F.sum("f_sal_amt_wo_tax").alias("turnover"),
                   ladder_sums(3)["marge_3net"].alias("marge_3net"),
                   eligible_sum().alias("eligible")))
    return (stage1.groupBy("id_month_sld", market_country("sid_country").alias("country"),
                           F.col("id_sku").alias("prd_sku_code"), "ean", *apart)
            .agg(extrapolated(F.sum("marge_3net"), F.sum("eligible"), F.sum("turnover"))
                 .alias("marge_3net"))
            .select(*MARGIN_COLUMNS, *apart))


def with_calendar(report: DataFrame, month: str = "id_month_sld") -> DataFrame:
    """Adds year, first day of the month and the English month name."""
    period = first_of_month(month)
    return report.select(
        "*",
        (F.col(month) / 100).cast("int").alias("year"),
        period.alias("period"),
        F.date_format(period, "MMMM").alias("month_name"))


def with_margin(report: DataFrame) -> DataFrame:
    """Report rows whose 2-net margin could be computed."""
    return report.where(F.col("marge_2net").isNotNull())


def by_brand(report: DataFrame) -> DataFrame:
    """Report rows in brand order, NULL brands first."""
    return report.orderBy(F.col("ds_supplier_brand").asc_nulls_first())


def country_month_totals(report: DataFrame) -> DataFrame:
    """Report measures summed per month and country (margins as reported)."""
    return (report.groupBy("id_month_sld", "country")
            .agg(*[F.sum(m).alias(m) for m in REPORT_MEASURES]))


def category_margin_rates(report: DataFrame) -> DataFrame:
    """Turnover, 3-net margin and their ratio per month, country and group
    level-4 category (the rate is NULL for a zero or NULL turnover)."""
    return (report.groupBy("id_month_sld", "country", "ds_nom_lv4_intl")
            .agg(F.sum("turnover").alias("turnover"), F.sum("marge_3net").alias("marge_3net"))
            .withColumn("margin_rate", F.try_divide(F.col("marge_3net"), F.col("turnover"))))


def holding_summary(report: DataFrame) -> DataFrame:
    """Yearly euro turnover and 3- and 5-net euro margins per holding and country."""
    return (report.groupBy((F.col("id_month_sld") / 100).cast("int").alias("year"),
                           "country", "holding_id", "holding")
            .agg(F.sum("to_eur").alias("to_eur"),
                 F.sum("marge_3net_eur").alias("marge_3net_eur"),
                 F.sum("marge_5net_eur").alias("marge_5net_eur"),
                 F.count(F.lit(1)).alias("report_rows")))


def top_brands(report: DataFrame, n: int = 10, measure: str = "marge_3net_eur") -> DataFrame:
    """The ``n`` brands with the largest summed measure per month and country.

    Ranking runs after the brand aggregation, so each window partition holds
    one row per brand of a month and country.
    """
    sums = (report.where(F.col("ds_supplier_brand").isNotNull())
            .groupBy("id_month_sld", "country", "ds_supplier_brand")
            .agg(F.sum(measure).alias(measure))
            .where(F.col(measure).isNotNull()))
    w = Window.partitionBy("id_month_sld", "country").orderBy(
        F.col(measure).desc(), F.col("ds_supplier_brand").asc())
    return (sums.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("id_month_sld", "country", F.col("rank").cast("int").alias("rank"),
                    "ds_supplier_brand", measure))
