"""An extract can be read from the session catalog by table name as well as
from Parquet folders, with the same results."""

import os

from tillroll import queries as Q
from tillroll.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
TABLES = ("monthly_sales", "products", "lu_sku", "suppliers", "exchange_rates", "nom_sku_all")


def test_catalog_extract_gives_the_same_reports(spark):
    for name in TABLES:
        read_table(spark, ROOT, name).createOrReplaceTempView(name)
    try:
        for query in (Q.purchasing_report, Q.product_margin, Q.supplier_lists):
            assert_same_rows(spark_rows(query(spark, "catalog:")),
                             spark_rows(query(spark, ROOT)), query.__name__)
    finally:
        for name in TABLES:
            spark.catalog.dropTempView(name)
