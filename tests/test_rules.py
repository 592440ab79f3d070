"""Column rules on hand-built rows: hierarchy keys per country, product ids,
promotion flags, pseudonyms, valid statuses and nullable-flag tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions import predicates as P
from tillroll.operators.hierarchy import match_hierarchy


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_hierarchy_rules_per_country(spark):
    local = spark.createDataFrame([
        # numeric: the level-4 code read as an integer
        ("ES", "sku1", "a", "b", "c", "00123", "e", "f", True),
        ("PT", "sku2", "a", "b", "c", "12x", "e", "f", True),   # does not parse: no match
        # suffix: the last 9 characters of level 6
        ("HU", "sku3", "a", "b", "c", "d", "e", "XX123456789", None),
        # composite: last 3 characters of levels 2, 3 and 4
        ("RO", "sku4", "a", "00111", "00222", "0333", "e", "f", False),
        ("FR", "sku5", "a", "b", "c", "123", "e", "f", True),   # no rule: no match
    ], "country string, prd_sku_unique_code string, nomenclature_lvl1_code string, "
       "nomenclature_lvl2_code string, nomenclature_lvl3_code string, "
       "nomenclature_lvl4_code string, nomenclature_lvl5_code string, "
       "nomenclature_lvl6_code string, nomenclature_current_flg boolean")
    nodes = spark.createDataFrame([
        ("ES", 123, "n-es"), ("PT", 12, "n-pt"), ("HU", 9123456789, "n-hu"),
        ("RO", 5111222333, "n-ro"), ("FR", 123, "n-fr"),
    ], "country string, id_nom_lv1_cty bigint, ds_nom_lv1_intl string")
    got = sorted((r["prd_sku_unique_code"], r["ds_nom_lv1_intl"])
                 for r in match_hierarchy(local, nodes,
                                          hierarchy_columns=["ds_nom_lv1_intl"]).collect())
    assert got == [("sku1", "n-es"), ("sku3", "n-hu"), ("sku4", "n-ro")]


def test_product_id_tokens_padding_and_cut(spark):
    rows = [("ES", "ES_EDW_-1_123_2008"), ("PT", "PT_X_Y_123456789012345678_Z"),
            ("RO", "RO_A_77"), ("HU", "HU_5_x"), ("FR", "FR_1_2_3")]
    got = one(spark, C.product_id("k", "c"), "c string, k string", rows)
    assert got == ["00000000000123", "12345678901234", "00000000000077",
                   "00000000000005", None]


def test_short_item_key_is_an_error(spark):
    df = spark.createDataFrame([("ES", "ES_1")], "c string, k string")
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        df.select(C.product_id("k", "c")).collect()


def test_promotion_flag_counts_null_as_promotion(spark):
    got = one(spark, C.promotion_flag("d"), "d double", [(0.0,), (1.5,), (None,), (-0.0,)])
    assert got == [0, 1, 1, 0]


def test_pseudonyms(spark):
    rows = [("abc",), (None,)]
    assert one(spark, C.client_id("p"), "p string", rows) == [
        hashlib.sha256(b"abc").hexdigest(), "-1"]
    assert one(spark, C.pseudonymise("p"), "p string", rows) == [
        hashlib.sha256(b"abc").hexdigest(), None]


def test_valid_status_is_exact_text_per_country(spark):
    rows = [("ES", "1"), ("ES", "01"), ("PT", "7"), ("RO", "2"), ("PL", "9"), ("HU", "Valid"),
            ("HU", "valid"), ("FR", "1"), (None, "1")]
    got = one(spark, P.valid_status("c", "s"), "c string, s string", rows)
    assert [bool(g) for g in got] == [True, False, True, True, True, True, False, False, False]


def test_nullable_flags(spark):
    rows = [(True,), (False,), (None,)]
    assert one(spark, P.is_true("f"), "f boolean", rows) == [True, False, False]
    assert one(spark, P.not_false("f"), "f boolean", rows) == [True, False, True]
    assert one(spark, P.not_true("f"), "f boolean", rows) == [False, True, True]


def test_months_since_and_categories(spark):
    got = one(spark, P.months_since("m", "2021-01-01"), "m bigint",
              [(202012,), (202101,), (202312,), (None,)])
    assert [bool(g) for g in got] == [False, True, True, False]
    got = one(spark, P.in_categories("c", [248, 250]), "c string",
              [("248",), ("0250",), ("x",), (None,), ("251",)])
    assert [bool(g) for g in got] == [True, True, False, False, False]


def test_market_currency_and_barcode(spark):
    rows = [("RO_GPS", "12", "3"), ("ES_GPS", "45", None), ("RS_GPS", None, "6")]
    df = spark.createDataFrame(rows, "m string, b string, k string")
    got = [tuple(r) for r in df.select(C.market_currency("m"), C.barcode("b", "k")).collect()]
    assert got == [("RON", "123"), (None, None), ("RUB", None)]


def test_countries_without_rules_are_reported(caplog):
    from tillroll.rules import DEFAULT_COUNTRIES, warn_unruled
    with caplog.at_level("WARNING", logger="tillroll.rules"):
        warn_unruled(DEFAULT_COUNTRIES, "valid_statuses", "basket lines")
        warn_unruled(DEFAULT_COUNTRIES, "hierarchy_rule", "product scope")
    assert [r.getMessage() for r in caplog.records] == [
        "basket lines: no valid statuses for FR, so their rows are empty",
        "product scope: no hierarchy rule for FR, so their rows are empty",
    ]
