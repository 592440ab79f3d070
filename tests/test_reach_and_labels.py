"""Customer reach against exact counts, and label search against hidden links."""

import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillroll.operators.hierarchy import local_to_group
from tillroll.operators.label_search import suggest_nodes
from tillroll.plans.customer_reach import customer_reach, store_day_sketches
from tillroll.sources.tables import Extract


def test_reach_of_any_period_is_near_the_exact_count(spark):
    # Made-up customers: many shared by stores and days, one store with a few.
    day = F.date_add(F.lit(date(2021, 1, 1)), (F.col("id") % 50).cast("int"))
    lines = spark.range(400_000).select(
        F.lit("ES").alias("country"), F.when(F.col("id") % 1000 == 0, "few").otherwise((F.col("id") % 3).cast("string")).alias("store_id"),
        day.alias("transaction_date"), F.when(F.col("id") % 11 == 0, "-1").otherwise(F.pmod(F.xxhash64("id"), F.lit(90_000)).cast("string")).alias("client_id"))
    sketches = store_day_sketches(lines)
    periods = [("2021-01-01", "2021-01-01"), ("2021-01-10", "2021-02-19"), ("2021-02-01", "2021-03-31"), ("2022-01-01", "2022-12-31")]
    found = {(str(r.first_day), r.store_id, r.all_stores): r.customers_estimate for r in customer_reach(sketches, periods).collect()}
    exact = defaultdict(set)
    for r in lines.where("client_id <> '-1'").distinct().toLocalIterator():
        for first, last in periods:
            if first <= str(r.transaction_date) <= last:
                exact[first, r.store_id, False].add(r.client_id)
                exact[first, None, True].add(r.client_id)
    assert found.keys() == exact.keys()
    assert all(found[k] == pytest.approx(len(v), rel=0.03) for k, v in exact.items())
    one = customer_reach(sketches.where("store_id = 'few'"), periods[:1]).collect()
    assert {r.customers_estimate for r in one} == {len(exact["2021-01-01", "few", False])}


def test_suggested_nodes_find_hidden_links(spark):
    x = Extract(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    local, hierarchy = x.d_product_nomenclature_flat, x.nom_sku_all
    links = {(r.country, r.prd_sku_unique_code, r.id_nom_lv1_cty)
             for r in local_to_group(local.where("nomenclature_current_flg is not false"), hierarchy).collect()}
    offered, ranks = defaultdict(set), defaultdict(list)
    for r in suggest_nodes(local, hierarchy).collect():
        offered[r.country, r.prd_sku_unique_code].add(r.id_nom_lv1_cty)
        ranks[r.country, r.prd_sku_unique_code].append(r.rank)
        assert r.matched == any((r.country, r.prd_sku_unique_code) == k[:2] for k in links) if r.rank == 1 else True
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in ranks.values())
    skus = {k[:2] for k in links}
    frequent = {c: {n for _, n in sorted(((-sum(k[0] == c and k[2] == n for k in links), n) for n in {k[2] for k in links if k[0] == c}))[:5]}
                for c in {k[0] for k in links}}
    hits = sum(any((*s, n) in links for n in offered[s]) for s in skus)
    usual = sum(any((*s, n) in links for n in frequent[s[0]]) for s in skus)
    assert hits > 2 * usual and hits > 0.8 * len(skus), (hits, usual, len(skus))


def test_codes_have_no_part_in_suggestions(spark):
    columns = [f"nomenclature_lvl{i}_{p}" for i in range(1, 7) for p in ("code", "sde")]
    row = {c: None for c in columns}
    local = spark.createDataFrame(
        [("ES", "a", True, *{**row, "nomenclature_lvl4_code": "0007", "nomenclature_lvl4_sde": " GREEN Tea "}.values()),
         ("ES", "b", None, *{**row, "nomenclature_lvl4_sde": "green tea"}.values()), ("ES", "c", True, *row.values()),
         ("FR", "d", True, *{**row, "nomenclature_lvl4_sde": "green tea"}.values())],
        "country string, prd_sku_unique_code string, nomenclature_current_flg boolean, " + ", ".join(f"{c} string" for c in columns))
    nodes = [(7, "coffee"), (8, "tea"), (9, "Green tea"), (10, "green paint"), (11, None)]
    hierarchy = spark.createDataFrame([("ES", "ES_GPS", 1, k, label, None, None, None, "6", "FMCG") for k, label in nodes],
                                      "country string, sid_country string, sid_nom_cty bigint, id_nom_lv1_cty bigint, ds_nom_lv1_cty string, ds_nom_lv2_cty string, "
                                      "ds_nom_lv3_cty string, ds_nom_lv4_cty string, id_nom_lv6_intl string, ds_nom_lv6_intl string")
    found = {(r.prd_sku_unique_code, r.rank): (r.matched, r.id_nom_lv1_cty) for r in suggest_nodes(local, hierarchy).collect()}
    assert found == {(sku, k + 1): (sku == "a", node) for sku in "ab" for k, node in enumerate((9, 8, 10))}
