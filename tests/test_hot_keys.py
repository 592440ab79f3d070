"""Salting hot keys changes no result: the reports computed with every key
treated as hot equal those computed without salting."""

import os

from tillroll.plans import purchasing as PR
from tillroll.sources.tables import Extract
from tillroll.operators.joins import is_small
from tests.helpers import assert_same_rows, spark_rows

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_reports_unchanged_when_every_sku_is_salted(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        x = Extract(spark, ROOT)
        args = (x.monthly_sales, x.products, x.lu_sku, x.suppliers, x.exchange_rates,
                x.nom_sku_all)
        assert_same_rows(spark_rows(PR.purchasing_report(*args, hot_rows=1)),
                         spark_rows(PR.purchasing_report(*args)), "purchasing report")
        margin = (x.monthly_sales, x.products, x.lu_sku, x.nom_sku_all)
        assert_same_rows(spark_rows(PR.product_margin(*margin, hot_rows=1)),
                         spark_rows(PR.product_margin(*margin)), "product margin")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_products_are_broadcast(spark):
    x = Extract(spark, ROOT)
    assert is_small(x.products)
    plan = PR.purchasing_report(x.monthly_sales, x.products, x.lu_sku, x.suppliers, x.exchange_rates,
                                x.nom_sku_all)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" not in plan
