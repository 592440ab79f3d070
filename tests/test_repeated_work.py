"""Quarantine and monthly margins on tables too large to send to every task."""

import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tillroll.plans import incremental as I
from tillroll.plans.purchasing import margin_products, product_margin
from tillroll.plans.quarantine import judge_lines
from tillroll.sources.tables import Extract


def test_lines_stay_in_place_when_few_baskets_lack_a_header(spark):
    """Lines made up for the test; the headers are too many to broadcast."""
    baskets = spark.range(20000).selectExpr("IF(id = 7, NULL, 'FR') AS country", "CAST(id AS STRING) AS basket_unique_code",
                                            "'a_b_c_d' AS prd_sku_unique_code", "'a' AS prd_item_unique_code")
    header = baskets.where("basket_unique_code NOT IN ('1', '2')")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        judged = judge_lines(baskets.unionByName(baskets), header.unionByName(header))
        assert "SortMergeJoin" not in judged._jdf.queryExecution().executedPlan().toString()
        found = {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {"sound": 39994, "no basket": 6}


def test_months_are_upserted_without_a_broadcast_of_the_products(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(I, "UPSERT_BROADCAST_BYTES", 0)
    x = Extract(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    products = margin_products(x.products, x.lu_sku, x.nom_sku_all)
    table = str(tmp_path / "marge")
    for month in (202101, 202102, 202102):
        I.upsert_margin_months(table, x.monthly_sales, [month], products)
    want = product_margin(x.monthly_sales.where(F.col("id_month_sld").isin(202101, 202102)), x.products, x.lu_sku, x.nom_sku_all)
    assert want.count()
    assert_same_rows(spark_rows(I.read_margin_table(spark, table)), spark_rows(want.select(*I.MARGIN_COLUMNS)))
