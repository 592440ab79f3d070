"""Merging increments by basket on hand-built feeds: the table equals a full
recompute after each increment, also when a re-merged basket loses all its
lines and its day must be emptied, and a repeated increment changes nothing."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tillroll.operators.baskets import LINE_COLUMNS, basket_lines
from tillroll.plans import incremental as I
from tests.helpers import assert_same_rows, spark_rows

DETAIL = ("country string, basket_unique_code string, prd_item_unique_code string, "
          "prd_sku_unique_code string, site_code string, final_amt_w_disc_wo_tax double, "
          "final_amt_w_disc_w_tax double, nbr_products double, discount_amt double, "
          "partition_time timestamp")
HEADER = ("country string, basket_unique_code string, person_unique_code string, "
          "basket_sales_date date, basket_sales_dth timestamp, partition_time timestamp")
STATUS = "country string, basket_unique_code string, basket_status_code string, basket_status_sde string"


def t(day):
    return datetime(2021, 3, day)


def test_merges_equal_full_recompute(spark, tmp_path):
    table = str(tmp_path / "transaction")
    scope = spark.createDataFrame([("ES", "ES_E_-1_S1_d"), ("ES", "ES_E_-1_S2_d")],
                                  "country string, prd_sku_unique_code string")
    day1 = ([("ES", "b1", "ES_a_b_1_c", "ES_E_-1_S1_d", "st", 2.0, 3.0, 1.0, 0.0, t(1)),
             ("ES", "b2", "ES_a_b_2_c", "ES_E_-1_S2_d", "st", 4.0, 5.0, 1.0, 1.0, t(1))],
            [("ES", "b1", "p1", date(2021, 3, 1), t(1), t(1)),
             ("ES", "b2", "p2", date(2021, 3, 2), t(1), t(1))])
    # Day 2: a late line of b1, and b2's late line; b2 has meanwhile lost its
    # valid status, so b2 and its whole day must leave the table.
    day2 = ([("ES", "b1", "ES_a_b_1_c", "ES_E_-1_S1_d", "st", 1.0, 1.0, 1.0, 0.0, t(2)),
             ("ES", "b2", "ES_a_b_2_c", "ES_E_-1_S2_d", "st", 1.0, 1.0, 1.0, 0.0, t(2))],
            [])
    steps = [(day1, [("ES", "b1", "1", "ok"), ("ES", "b2", "1", "ok")]),
             (day2, [("ES", "b1", "1", "ok"), ("ES", "b2", "0", "void")])]
    # Each increment in order, then the last one again.
    for n in (1, 2, 2):
        (d_rows, h_rows), s_rows = steps[n - 1]
        detail = spark.createDataFrame([r for (d, _), _s in steps[:n] for r in d], DETAIL)
        header = spark.createDataFrame([r for (_d, h), _s in steps[:n] for r in h], HEADER)
        status = spark.createDataFrame(s_rows, STATUS)
        I.merge_basket_increment(table, detail, header, spark.createDataFrame(d_rows, DETAIL),
                                 spark.createDataFrame(h_rows, HEADER), status, scope)
        full = basket_lines(detail, header, status, scope)
        assert_same_rows(spark_rows(I.read_lines_table(spark, table)),
                         spark_rows(full.select(*LINE_COLUMNS)), f"after increment {n}")
    got = spark_rows(I.read_lines_table(spark, table).select("transaction_id", "caht"))
    assert got == [("b1", 3.0)]


def test_rows_of_few_baskets_are_found_before_the_shuffle(spark, tmp_path, monkeypatch):
    """Lines made up for the test; one basket has no country."""
    lines = spark.range(3000).selectExpr("IF(id % 1000 = 7, NULL, 'ES') AS country", "CAST(id % 1000 AS STRING) AS basket_unique_code", "id")
    baskets = lines.where("basket_unique_code IN ('7', '8', '9')").select(*I.BASKET_KEY).distinct()
    keys = I.materialise(baskets.withColumn("_hash", F.xxhash64(*I.BASKET_KEY)), str(tmp_path / "touched"))
    want = [(i,) for i in (8, 9, 1008, 1009, 2008, 2009)]
    found = I.rows_of_baskets(lines, keys)
    assert "_hash" in found._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(spark_rows(found.select("id")), want)
    monkeypatch.setattr(I, "is_small", lambda df: False)
    assert_same_rows(spark_rows(I.rows_of_baskets(lines, keys).select("id")), want)


def test_headers_of_touched_baskets_are_searched_once(spark, tmp_path):
    """Feeds made up for the test: one header comes twice, one has no country, and one basket loses its status and so its day."""
    table = str(tmp_path / "transaction")
    scope = spark.createDataFrame([("ES", "ES_E_-1_S1_d")], "country string, prd_sku_unique_code string")
    detail = spark.createDataFrame([("ES", b, "ES_a_b_1_c", "ES_E_-1_S1_d", "st", 2.0, 3.0, 1.0, None, t(1)) for b in ("b1", "b2")], DETAIL)
    header = spark.createDataFrame([("ES", "b1", None, date(2021, 3, 1), t(1), t(1))] * 2 + [
        ("ES", "b2", "p2", date(2021, 3, 2), t(1), t(1)), (None, "b2", "p2", date(2021, 3, 3), t(1), t(1))], HEADER)
    searched = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def counted(day):
        searched.add(1)
        return day

    for code in ("1", "0"):
        status = spark.createDataFrame([("ES", "b1", "1", "ok"), ("ES", "b2", code, "ok")], STATUS)
        before = searched.value
        loaded = header.withColumn("basket_sales_date", counted("basket_sales_date"))
        I.merge_basket_increment(table, detail, loaded, detail, header, status, scope)
        assert searched.value - before <= header.count()
        assert_same_rows(spark_rows(I.read_lines_table(spark, table)),
                         spark_rows(basket_lines(detail, header, status, scope).select(*LINE_COLUMNS)))
