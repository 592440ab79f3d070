"""Product master and purchasing suppliers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import in_markets
from tillroll.operators.joins import bounded_broadcast

PRODUCT_COLUMNS = (
    "sid_sku", "id_sku", "sid_country", "sid_nom_cty", "to_keep", "ds_supplier_brand",
    "id_supplier_holding", "ds_supplier_holding", "id_code_ean", "id_key_ean", "ds_ean",
)


def conform_products(products: DataFrame, sku_lookup: DataFrame,
                     markets: Iterable[str]) -> DataFrame:
    """Products of the chosen markets with each SKU's authoritative code.

    The product's own ``id_sku`` is stale and replaced by the lookup's; SKUs
    without a lookup row drop out.  Rows are deduplicated over all columns,
    so a SKU with two different product rows, or two codes, keeps both.
    """
    codes = sku_lookup.select("sid_sku", "id_sku").distinct()
    kept = products.where(in_markets("sid_country", markets)).drop("id_sku")
    return kept.join(bounded_broadcast(codes), "sid_sku").select(*PRODUCT_COLUMNS).distinct()


def sales_departments(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct (SKU, barcode, purchasing department) bought over all history."""
    pairs = sales.select("sid_sku", "sid_ean", "sid_activity_department").distinct()
    depts = suppliers.select("sid_activity_department", "id_activity_department",
                             "ds_activity_department")
    return pairs.join(bounded_broadcast(depts), "sid_activity_department")


def _joined(values) -> F.Column:
    ordered = F.array_sort(F.collect_set(values))
    return F.when(F.size(ordered) > 0, F.array_join(ordered, "|"))


def supplier_lists(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per SKU and barcode, the '|'-joined labels and codes of its departments.

    The deduplication before the join collapses a hot SKU's many sales rows on
    the map side, so no task sees more than the distinct departments of a key.
    Lists are sorted so that reruns give the same text.
    """
    return (sales_departments(sales, suppliers)
            .groupBy("sid_sku", "sid_ean")
            .agg(_joined(F.col("ds_activity_department")).alias("ds_activity_department"),
                 _joined(F.col("id_activity_department").cast("string"))
                 .alias("id_activity_department")))


def multi_supplier_skus(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """SKU and barcode pairs bought from two or more purchasing departments."""
    return (sales_departments(sales, suppliers)
            .groupBy("sid_sku", "sid_ean")
            .agg(F.countDistinct("sid_activity_department").alias("departments"))
            .where(F.col("departments") >= 2))
