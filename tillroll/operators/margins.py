"""Margin arithmetic of the monthly sales mart.

The margin ladder weights every measure by the row's margin flag
(``id_flg_mrg``): only flagged rows count towards eligible turnover and the
margins, and the margin rate on eligible sales is later extended to all sales.

With ``T(x) = sum(flag * x)`` and a NULL ``x`` read as 0:

* eligible = ``sum(flag * net sales)`` (a NULL sale is *not* read as 0)
* 2-net = eligible - T(purchase cost)
* 3-net = 2-net + T(back rebate)
* 4-net = 3-net + T(mandate rebate) - T(unfunded loyalty credit)
* 5-net (store margin) = 4-net + T(store rebate)
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import market_currency
from tillroll.operators.joins import bounded_broadcast
from tillroll.rules import MARKET_CURRENCY

LADDER = ("marge_2net", "marge_3net", "marge_4net", "marge_5net")


def _flagged(x: str) -> Column:
    return F.col("id_flg_mrg") * F.coalesce(F.col(x).cast("double"), F.lit(0.0))


def eligible_sum() -> Column:
    return F.sum(F.col("id_flg_mrg") * F.col("f_sal_amt_wo_tax"))


def ladder_sums(upto: int = 5) -> dict[str, Column]:
    """Aggregate expressions of the margin ladder from 2-net up to ``upto``-net.

    Catalyst evaluates each distinct sum once, however many rungs share it.
    """
    e = eligible_sum()
    m2 = e - F.sum(_flagged("f_pur_sup_clc"))
    m3 = m2 + F.sum(_flagged("f_pur_net_dis_rbt"))
    m4 = m3 + F.sum(_flagged("f_rbt_4net_pos")) - F.sum(_flagged("f_rbt_4net_ngv"))
    m5 = m4 + F.sum(_flagged("f_rbt_5net_mrg"))
    rungs = {"marge_2net": m2, "marge_3net": m3, "marge_4net": m4, "marge_5net": m5}
    return {k: v for k, v in rungs.items() if int(k[6]) <= upto}


def site_month_ladder(sales: DataFrame) -> DataFrame:
    """Turnover, eligible turnover, quantity and margins per market, month,
    SKU, barcode and site (NULL keys form their own groups)."""
    sums = ladder_sums()
    return (sales.groupBy("sid_country", "id_month_sld", "sid_sku", "sid_ean", "sid_site")
            .agg(F.sum("f_sal_amt_wo_tax").alias("turnover"),
                 F.sum("f_sal_amt").alias("cattc"),
                 F.sum("f_qty_sld").alias("qty_sld"),
                 eligible_sum().alias("eligible"),
                 *[v.alias(k) for k, v in sums.items()]))


def extrapolated(margin: Column, eligible: Column, turnover: Column) -> Column:
    """Margin rate on eligible sales applied to all sales; NULL when the
    eligible total is 0 or NULL."""
    return F.try_divide(margin, eligible) * turnover


def month_rates(rates: DataFrame) -> DataFrame:
    """Rate rows keyed by integer month and currency; a month that does not
    parse matches nothing."""
    return rates.select(
        F.col("id_month").try_cast("long").alias("rate_month"),
        F.col("id_currency").alias("rate_currency"),
        F.col("f_exchange_rat_eur"))


def with_rates(sales: DataFrame, rates: DataFrame,
               currencies: Mapping[str, str] = MARKET_CURRENCY) -> DataFrame:
    """Attach the same month's euro rate for the market's currency.

    Euro markets get NULL; there is no carry-forward from earlier months, and
    each matching rate row repeats the sales row.  The rate table holds about
    one row per month and currency, so it is broadcast once its scan size is
    checked against the broadcast limit.
    """
    r = month_rates(rates).where(F.col("rate_currency").isin(sorted(set(currencies.values()))))
    s = sales.withColumn("_currency", market_currency("sid_country", currencies))
    cond = (s["id_month_sld"] == r["rate_month"]) & (s["_currency"] == r["rate_currency"])
    return (s.join(bounded_broadcast(r), cond, "left")
            .drop("_currency", "rate_month", "rate_currency"))
