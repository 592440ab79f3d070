"""Item-level scope on hand-built items: active items, repaired SKU keys and
basket lines scoped by item."""

from datetime import date, datetime

import pytest

from tillroll.operators import baskets as B
from tillroll.operators import hierarchy as H

ITEMS = ("country string, prd_item_code string, prd_item_unique_code string, prd_sku_unique_code string, "
         "item_creation_date date, item_int_date date, item_discontinuation_date date")
CREATED, INTEGRATED = date(1989, 6, 1), date(1990, 1, 1)


def scope_row(country, sku):
    return (country, sku, *[f"l{i}" for i in range(12)], *[f"g{i}" for i in range(12)])


def scope_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in H.SCOPE_COLUMNS)
    return spark.createDataFrame([scope_row(*r) for r in rows], schema)


def test_repaired_keys(spark):
    items = spark.createDataFrame([
        ("HU", "00000000000042", "HU_42", "HU_OLD_-1_00000042_1989-06-01", CREATED, INTEGRATED, None),
        # every occurrence is replaced, also inside other tokens
        ("HU", "00000000000007", "HU_7", "OLD_OLD_x_007_1989-06-01", CREATED, INTEGRATED,
         date(2000, 1, 1)),
        # discontinued before the run date: not active
        ("HU", "00000000000005", "HU_5", "HU_OLD_-1_005_1989-06-01", CREATED, INTEGRATED,
         date(1999, 12, 31)),
        # active but no SKU has the repaired key
        ("HU", "00000000000009", "HU_9", "HU_OLD_-1_009_1989-06-01", CREATED, INTEGRATED, None),
    ], ITEMS)
    skus = spark.createDataFrame([("42", "HU_NEW_-1_42_1990-01-01"), ("7", "NEW_NEW_x_7_1990-01-01"),
                                  ("5", "HU_NEW_-1_5_1990-01-01")],
                                 "prd_sku_code string, prd_sku_unique_code string")
    got = sorted(tuple(r) for r in
                 H.repaired_item_skus(items, skus, "OLD", "NEW", "2000-01-01").collect())
    assert got == [
        ("00000000000007", "HU_7", "OLD_OLD_x_007_1989-06-01", "NEW_NEW_x_7_1990-01-01", "7"),
        ("00000000000042", "HU_42", "HU_OLD_-1_00000042_1989-06-01", "HU_NEW_-1_42_1990-01-01",
         "42"),
    ]


def test_repaired_key_needs_an_integer_token(spark):
    items = spark.createDataFrame(
        [("HU", "1", "HU_1", "HU_OLD_-1_abc_1989-06-01", CREATED, INTEGRATED, None)], ITEMS)
    skus = spark.createDataFrame([("1", "HU_NEW_-1_1_1990-01-01")],
                                 "prd_sku_code string, prd_sku_unique_code string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        H.repaired_item_skus(items, skus, "OLD", "NEW", "2000-01-01").collect()


def test_active_item_scope(spark):
    scope = scope_df(spark, [("HU", "HU_S1"), ("ES", "ES_S2")])
    items = spark.createDataFrame([
        ("HU", "P1", "HU_I1", "HU_S1", CREATED, INTEGRATED, None),
        ("HU", "P1", "HU_I1", "HU_S1", CREATED, INTEGRATED, None),           # repeated row
        ("HU", "P2", "HU_I2", "HU_S1", CREATED, INTEGRATED, date(2000, 1, 1)),
        ("HU", "P3", "HU_I3", "HU_S1", CREATED, INTEGRATED, date(1999, 1, 1)),  # inactive
        ("ES", "P4", "ES_I4", "ES_S9", CREATED, INTEGRATED, None),           # SKU not in scope
    ], ITEMS)
    skus = spark.createDataFrame([("HU", "S1", "HU_S1"), ("ES", "S2", "ES_S2")],
                                 "country string, prd_sku_code string, prd_sku_unique_code string")
    df = H.active_item_scope(scope, items, skus, "2000-01-01")
    got = sorted((r["prd_sku_unique_code"], r["product_id"], r["prd_item_unique_code"],
                  r["prd_sku_code"]) for r in df.collect())
    assert got == [("HU_S1", "P1", "HU_I1", "S1"), ("HU_S1", "P2", "HU_I2", "S1")]


def test_item_scoped_lines(spark):
    ts = datetime(2021, 6, 1)
    detail = spark.createDataFrame([
        # HU: matched by product id (token 1 padded) and SKU key
        ("HU", "b1", "HU_123_x", "HU_E_-1_S1_d", "st", 10.0, 12.0, 1.0, 0.0, ts),
        ("HU", "b1", "HU_999_x", "HU_E_-1_S1_d", "st", 5.0, 6.0, 1.0, 0.0, ts),   # other product id
        # ES: matched by item key; two scope rows repeat the line
        ("ES", "b2", "ES_a_b_1_c", "ES_E_-1_S2_d", "st", 3.0, 4.0, 2.0, 1.0, ts),
        ("ES", "b2", "ES_a_b_2_c", "ES_E_-1_S2_d", "st", 7.0, 8.0, 1.0, 0.0, ts),  # item not in scope
    ], "country string, basket_unique_code string, prd_item_unique_code string, "
       "prd_sku_unique_code string, site_code string, final_amt_w_disc_wo_tax double, "
       "final_amt_w_disc_w_tax double, nbr_products double, discount_amt double, "
       "partition_time timestamp")
    header = spark.createDataFrame(
        [("HU", "b1", None, date(2021, 6, 1), ts, ts), ("ES", "b2", "p", date(2021, 6, 1), ts, ts)],
        "country string, basket_unique_code string, person_unique_code string, "
        "basket_sales_date date, basket_sales_dth timestamp, partition_time timestamp")
    status = spark.createDataFrame([("HU", "b1", "Valid", "ok"), ("ES", "b2", "1", "ok")],
                                   "country string, basket_unique_code string, "
                                   "basket_status_code string, basket_status_sde string")
    scope = spark.createDataFrame([
        ("HU", "00000000000123", "HU_123_x", "HU_E_-1_S1_d"),
        ("ES", "X", "ES_a_b_1_c", "ES_E_-1_S2_d"), ("ES", "Y", "ES_a_b_1_c", "ES_E_-1_S2_d"),
    ], "country string, product_id string, prd_item_unique_code string, prd_sku_unique_code string")
    rows = {(r["country"], r["prd_item_unique_code"]): (r["caht"], r["uvc"], r["flag_promotion"])
            for r in B.item_scoped_lines(detail, header, status, scope).collect()}
    assert rows == {("HU", "HU_123_x"): (10.0, 1.0, 0), ("ES", "ES_a_b_1_c"): (6.0, 4.0, 1)}
