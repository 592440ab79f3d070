"""Margins, rates, lists and scopes on small rows with values worked out by hand."""

from datetime import date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tillroll.operators import baskets as B
from tillroll.operators import hierarchy as H
from tillroll.operators import products as P
from tillroll.operators.customers import customer_segments
from tillroll.operators.stores import store_typology
from tillroll.plans import purchasing as PR
from tillroll.plans.margin_reviews import margin_subtotals

SALES = ("sid_country string, id_month_sld bigint, sid_sku string, sid_ean string, sid_site string, sid_activity_department bigint, "
         "id_flg_mrg bigint, f_sal_amt double, f_sal_amt_wo_tax double, f_pur_sup_clc double, f_pur_net_dis_rbt double, "
         "f_rbt_4net_pos double, f_rbt_4net_ngv double, f_rbt_5net_mrg double, f_qty_sld double")


@pytest.fixture
def tables(spark):
    """One product of one market, in the grocery sector."""
    market = "PL_GPS"
    products = spark.createDataFrame(
        [("k", None, market, 5, True, "brand", 7, "holding", "123", "4", "milk")],
        "sid_sku string, id_sku string, sid_country string, sid_nom_cty bigint, to_keep boolean, ds_supplier_brand string, "
        "id_supplier_holding bigint, ds_supplier_holding string, id_code_ean string, id_key_ean string, ds_ean string")
    levels = {**{f"id_nom_lv{i}_cty": i for i in range(1, 5)}, **{f"ds_nom_lv{i}_cty": f"c{i}" for i in range(1, 5)},
              **{f"id_nom_lv{i}_intl": {4: "248", 6: "000004"}.get(i, "1") for i in range(1, 7)},
              **{f"ds_nom_lv{i}_intl": f"g{i}" for i in range(1, 7)}}
    hierarchy = spark.createDataFrame(
        [("PL", market, 5, *levels.values())],
        "country string, sid_country string, sid_nom_cty bigint, "
        + ", ".join(f"{c} {'bigint' if isinstance(v, int) else 'string'}" for c, v in levels.items()))
    skus = spark.createDataFrame([("k", "K1")], "sid_sku string, id_sku string")
    suppliers = spark.createDataFrame([(1, 11, "b"), (2, 12, "a"), (3, 13, None)],
                                      "sid_activity_department bigint, id_activity_department bigint, ds_activity_department string")
    return products, skus, suppliers, hierarchy


def sale(flag, net, cost, *rebates, site="s", month=202201, department=1):
    return ("PL_GPS", month, "k", "e", site, department, flag, None, net, cost, *rebates, 1.0)


def report(spark, tables, sales, rates=()):
    products, skus, suppliers, hierarchy = tables
    rates = spark.createDataFrame(list(rates), "id_month string, id_currency string, f_exchange_rat_eur double")
    return PR.purchasing_report(spark.createDataFrame(sales, SALES), products, skus, suppliers, rates, hierarchy).collect()


def test_margin_ladder(spark, tables):
    row, = report(spark, tables, [sale(1, 100.0, 60.0, 5.0, 3.0, 1.0, 2.0)])
    assert [row[f"marge_{n}net"] for n in (2, 3, 4, 5)] == pytest.approx([40, 45, 47, 49])


def test_margin_is_extended_to_all_sales(spark, tables):
    eligible, other = sale(1, 100.0, 60.0, 5.0, 3.0, 1.0, 2.0), sale(0, 50.0, 10.0, 0.0, 0.0, 0.0, 0.0)
    row, = report(spark, tables, [eligible, other])
    assert (row.turnover, row.marge_3net) == pytest.approx((150, 67.5))
    row, = report(spark, tables, [other])
    assert (row.turnover, row.marge_3net) == (50, None)


def test_sales_without_an_amount_count_by_site(spark, tables):
    known, unknown = sale(1, 100.0, 60.0, 0.0, 0.0, 0.0, 0.0), (1, None, 10.0, 0.0, 0.0, 0.0, 0.0)
    row, = report(spark, tables, [known, sale(*unknown)])
    assert row.marge_2net == pytest.approx(30)
    row, = report(spark, tables, [known, sale(*unknown, site="other")])  # that site's margin is NULL
    assert row.marge_2net == pytest.approx(40)


def test_amounts_in_euros(spark, tables):
    rows = [sale(1, 100.0, 60.0, 0.0, 0.0, 0.0, 0.0, month=m) for m in (202201, 202202)]
    found = {r.id_month_sld: r.to_eur for r in report(spark, tables, rows, [("202201", "PLN", 0.25)])}
    assert found == {202201: 25.0, 202202: 100.0}


def test_supplier_lists(spark, tables):
    suppliers = tables[2]
    sales = [sale(1, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, department=d) for d in (1, 2, 1, 3)]
    row, = P.supplier_lists(spark.createDataFrame(sales, SALES), suppliers).collect()
    assert row.ds_activity_department == "a|b"
    row, = P.supplier_lists(spark.createDataFrame(sales[3:], SALES), suppliers).collect()
    assert row.ds_activity_department is None


def test_local_rows_meet_their_group_node(spark):
    local = [("ES", 4, "007100200003"), ("HU", 6, "H100200003"), ("FR", 4, "007100200003")]
    rows = [(c, c, *[code if i == level else None for i in range(1, 7)]) for c, level, code in local]
    rows.append(("PL", "PL", None, "0100", "0200", "0003", None, None))
    columns = [f"nomenclature_lvl{i}_code" for i in range(1, 7)]
    hierarchy = spark.createDataFrame([(c, 7100200003) for c in ("ES", "HU", "FR", "PL")], "country string, id_nom_lv1_cty bigint")
    found = H.match_hierarchy(spark.createDataFrame(rows, "country string, prd_sku_unique_code string, " + ", ".join(f"{c} string" for c in columns)),
                              hierarchy, hierarchy_columns=())
    assert sorted(r.country for r in found.collect()) == ["ES", "HU", "PL"]


def test_a_sku_listed_twice_counts_twice_unless_told_otherwise(spark):
    at = datetime(2021, 6, 1)
    detail = spark.createDataFrame(
        [("ES", "b", "ES_a_b_1_c", "ES_E_-1_S_d", "st", 10.0, 12.0, 1.0, 0.0, date(2021, 6, 1), at)],
        "country string, basket_unique_code string, prd_item_unique_code string, prd_sku_unique_code string, site_code string, "
        "final_amt_w_disc_wo_tax double, final_amt_w_disc_w_tax double, nbr_products double, discount_amt double, "
        "basket_sales_date date, partition_time timestamp")
    header = spark.createDataFrame([("ES", "b", None, date(2021, 6, 1), at, at)],
                                   "country string, basket_unique_code string, person_unique_code string, basket_sales_date date, "
                                   "basket_sales_dth timestamp, partition_time timestamp")
    status = spark.createDataFrame([("ES", "b", "1", "ok")],
                                   "country string, basket_unique_code string, basket_status_code string, basket_status_sde string")
    scope = spark.createDataFrame([("ES", "ES_E_-1_S_d")] * 2, "country string, prd_sku_unique_code string")
    for once, expected in ((False, 20.0), (True, 10.0)):
        rows = B.basket_lines(detail, header, status, scope, dedupe_scope=once).select("client_id", "caht")
        assert_same_rows(spark_rows(rows), [("-1", expected)])


def margin(spark, tables, sales, **options):
    products, skus, _, hierarchy = tables
    return spark_rows(PR.product_margin(spark.createDataFrame(sales, SALES), products, skus, hierarchy, **options))


def test_product_margin(spark, tables):
    # Two sites: 100 of 150 sold counts for the margin, 100 - 60 + 5 = 45 of it is kept.
    sales = [sale(1, 100.0, 60.0, 5.0, 3.0, 1.0, 2.0), sale(0, 50.0, 1.0, 0.0, 0.0, 0.0, 0.0, site="other"),
             sale(1, 10.0, 4.0, None, 0.0, 0.0, 0.0, month=202203), sale(1, 10.0, 4.0, 0.0, 0.0, 0.0, 0.0, month=202012)]
    assert_same_rows(margin(spark, tables, sales), [(202201, "PL", "K1", "1234", 67.5), (202203, "PL", "K1", "1234", 6.0)])
    assert margin(spark, tables, sales, sector_code="000005") == []


def test_margin_subtotals_extend_their_own_sums(spark, tables):
    products, skus, _, hierarchy = tables
    other = products.withColumns({"sid_sku": F.lit("m"), "ds_supplier_brand": F.lit(None).cast("string")})
    sales = [sale(1, 100.0, 60.0, 0.0, 0.0, 0.0, 0.0), ("PL_GPS", 202201, "m", "e", "s", 1, 1, None, 20.0, 18.0, 0.0, 0.0, 0.0, 0.0, 1.0),
             ("PL_GPS", 202202, "m", "e", "s", 1, 0, None, 80.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    rates = spark.createDataFrame([("202201", "PLN", 0.5)], "id_month string, id_currency string, f_exchange_rat_eur double")
    stage1 = PR.site_month_margins(spark.createDataFrame(sales, SALES), products.unionByName(other),
                                   skus.unionByName(skus.withColumn("sid_sku", F.lit("m"))), rates, hierarchy)
    found = {tuple(r)[1:7]: tuple(r)[7:] for r in margin_subtotals(stage1).collect()}
    # Without a rate, the 80 of February pass as euros.
    finest = {"brand": (50.0, 20.0), None: (90.0, 1.0 / 10 * 90)}
    total = (140.0, 21.0 / 60 * 140)
    assert len(found) == 12
    for country, category in ((c, k) for c in (True, False) for k in (True, False)):
        where = ("PL" if country else None, "248" if category else None)
        assert found[country, category, False, *where, None] == pytest.approx(total)
        for brand, values in finest.items():
            assert found[country, category, True, *where, brand] == pytest.approx(values)


def test_customer_segments(spark):
    new, old = date(2021, 1, 1), date(2020, 12, 31)
    rows = [("ann", "R", "RFMR", "1", "Gold", new, None, "ES")] * 2 + [
        (None, "C", "CHURN", "2", "High", new, new, "PT"), ("bob", "R", "RFMR", "1", "Gold", old, None, "ES"),
        ("bob", "R", "rfmr", "1", "Gold", new, None, "ES"), ("bob", "X", "OTHER", "1", "Gold", new, None, "ES")]
    found = customer_segments(spark.createDataFrame(
        rows, "person_unique_code string, cust_segmentation_type_code string, cust_segmentation_type_sde string, cust_segmentation_code string, "
              "cust_segmentation_sde string, cust_segmentation_validity_start_date date, cust_segmentation_validity_end_date date, ctry_code string"))
    assert_same_rows(spark_rows(found), [(sha256(b"ann").hexdigest(), "R", "RFMR", "1", "Gold", new, None, "ES"),
                                         (None, "C", "CHURN", "2", "High", new, new, "PT")])


def test_store_typology_keeps_nulls_apart(spark):
    rows = [("ES", 1, 7, None, 2)] * 2 + [("ES", 1, 7, 3, 2), ("PT", 1, 7, 3, 2)]
    found = store_typology(spark.createDataFrame(
        [(*r, "extra") for r in rows], "country string, id_offer_format_box_size int, id_site int, id_box_size_grp int, id_offer_class_lvl int, other string"))
    assert_same_rows(spark_rows(found), rows[1:])


def test_lines_cut_off_by_sale_date(spark):
    """Sold in time but loaded before counts; loaded in time but sold before doesn't."""
    late, early = datetime(2021, 6, 1), datetime(2020, 6, 1)
    days = {"a": (early, late), "b": (late, early), "c": (late, late)}
    detail = spark.createDataFrame(
        [("HU", k, "HU_1", "HU_E_-1_S_d", "st", 10.0, 12.0, 1.0, 0.0, sold.date(), loaded) for k, (sold, loaded) in days.items()],
        "country string, basket_unique_code string, prd_item_unique_code string, prd_sku_unique_code string, site_code string, "
        "final_amt_w_disc_wo_tax double, final_amt_w_disc_w_tax double, nbr_products double, discount_amt double, "
        "basket_sales_date date, partition_time timestamp")
    header = spark.createDataFrame([("HU", k, None, sold.date(), sold, loaded) for k, (sold, loaded) in days.items()],
                                   "country string, basket_unique_code string, person_unique_code string, basket_sales_date date, "
                                   "basket_sales_dth timestamp, partition_time timestamp")
    status = spark.createDataFrame([("HU", k, "Valid", "ok") for k in days],
                                   "country string, basket_unique_code string, basket_status_code string, basket_status_sde string")
    scope = spark.createDataFrame([("HU", "HU_E_-1_S_d")], "country string, prd_sku_unique_code string")
    for basis, kept in (("sale", "bc"), ("ingestion", "ac")):
        found = B.basket_lines(detail, header, status, scope, date_basis=basis)
        assert sorted(r.transaction_id for r in found.collect()) == list(kept)


def test_unmatched_local_rows(spark):
    columns = ", ".join(f"nomenclature_lvl{i}_code string" for i in range(1, 7))
    rows = [("ES", "known", True, "007100200003"), ("ES", "lost", None, "9"), ("ES", "lost", True, "9"), ("ES", "old", False, "9"),
            ("ES", "text", True, "x"), ("FR", "unruled", True, "9")]
    local = spark.createDataFrame([(c, k, flag, None, None, None, code, None, None) for c, k, flag, code in rows],
                                  f"country string, prd_sku_unique_code string, nomenclature_current_flg boolean, {columns}")
    hierarchy = spark.createDataFrame([("ES", 7100200003)], "country string, id_nom_lv1_cty bigint")
    assert_same_rows(spark_rows(H.unmatched_local(local, hierarchy)), [("ES", "lost", 2), ("ES", "text", 1)])
