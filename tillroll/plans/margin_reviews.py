"""Reports over the purchasing report for supplier negotiations and yearly reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import market_country
from tillroll.operators.margins import extrapolated


def _year(month: str = "id_month_sld") -> Column:
    return F.substring(F.col(month).cast("string"), 1, 4).cast("int")


def supplier_gaps(report: DataFrame, missing_rates: DataFrame) -> DataFrame:
    """Each supplier holding's 3-net margin rate per year and country against its best country.

    ``gap_eur`` is what the country would gain at the best rate.  Countries and months in
    ``missing_rates`` (sid_country, id_month_sld) are left out, since their amounts aren't euros.
    """
    unrated = missing_rates.select(market_country("sid_country").alias("country"), "id_month_sld").distinct()
    sums = (report.where(F.col("holding_id").isNotNull() & F.col("marge_3net_eur").isNotNull())
            .join(unrated, ["country", "id_month_sld"], "left_anti")
            .groupBy(_year().alias("year"), "holding_id", "country")
            .agg(F.sum("to_eur").alias("to_eur"), F.sum("marge_3net_eur").alias("marge_3net_eur"))
            .where(F.col("to_eur") > 0))
    best = F.max("margin_rate").over(Window.partitionBy("year", "holding_id"))
    return (sums.withColumn("margin_rate", F.col("marge_3net_eur") / F.col("to_eur"))
            .withColumn("best_rate", best)
            .withColumn("gap_eur", (F.col("best_rate") - F.col("margin_rate")) * F.col("to_eur")))


def margin_drivers(report: DataFrame, year: int) -> DataFrame:
    """Why each country's 3-net margin changed from the year before to ``year``.

    A product sold in both years explains its change by volume (more or fewer units at the
    old margin per unit) and by margin per unit.  All others are new or dropped.
    The four effects add up to the change.
    """
    def total(measure: str, of: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_year") == of, F.col(measure))), F.lit(0.0))

    products = (report.withColumn("_year", _year()).where(F.col("_year").isin(year - 1, year))
                .groupBy("country", "sku_id", "ean")
                .agg(total("qty_sold", year - 1).alias("q0"), total("qty_sold", year).alias("q1"),
                     total("marge_3net", year - 1).alias("m0"), total("marge_3net", year).alias("m1")))
    q0, q1, m0, m1 = (F.col(c) for c in ("q0", "q1", "m0", "m1"))
    stays = (q0 > 0) & (q1 > 0)

    def summed(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return products.groupBy("country").agg(
        F.sum(m0).alias("margin_before"), F.sum(m1).alias("margin_after"),
        summed(F.when(stays, F.try_divide((q1 - q0) * m0, q0))).alias("volume_effect"),
        summed(F.when(stays, m1 - F.try_divide(m0 * q1, q0))).alias("unit_margin_effect"),
        summed(F.when(~stays, m1)).alias("new_products"),
        summed(F.when(~stays, -m0)).alias("dropped_products"))


def margin_subtotals(stage1: DataFrame) -> DataFrame:
    """Yearly euro turnover and 3-net margin by country, group level-4 category and brand, with
    every subtotal and the year's total.

    ``by_country``, ``by_category`` and ``by_brand`` tell a subtotal's empty column from a real NULL.
    Turnover, eligible turnover and margin are summed once per finest group and added
    up from there; each row then extrapolates the margin from its own sums.
    """
    split = ["country", "category", "brand"]
    sums = {"turnover": "turnover", "eligible": "eligible", "margin": "marge_3net"}
    finest = (stage1.groupBy(_year().alias("year"), market_country("sid_country").alias("country"),
                             F.col("id_nom_lv4_intl").alias("category"), F.col("ds_supplier_brand").alias("brand"))
              .agg(*[F.sum(F.col(c) * F.col("rate")).alias(name) for name, c in sums.items()]))
    subsets = [["year", *[c for k, c in enumerate(split) if n >> k & 1]] for n in range(2 ** len(split))]
    return (finest.groupingSets([[F.col(c) for c in subset] for subset in subsets], "year", *split)
            .agg(*[(F.grouping(c) == 0).alias(f"by_{c}") for c in split], F.sum("turnover").alias("to_eur"),
                 extrapolated(F.sum("margin"), F.sum("eligible"), F.sum("turnover")).alias("marge_3net_eur"))
            .select("year", *[f"by_{c}" for c in split], *split, "to_eur", "marge_3net_eur"))
