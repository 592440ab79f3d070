"""The basket-line stream on feeds made up for the test."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tests.test_incremental import DETAIL, HEADER, STATUS
from tillroll.operators.baskets import basket_lines
from tillroll.streaming.baskets import basket_lines_stream

DAY = datetime(2021, 3, 1)


def test_late_headers_and_statuses_count_after_a_restart(spark, tmp_path):
    """Lines follow their baskets' present status, also those streamed before it changed."""
    lines = [("ES", b, "ES_a_b_1_c", sku, "st", 2.0, 3.0, 1.0, 0.0, DAY)
             for b in ("b1", "b2") for sku in ("ES_E_-1_S1_d", "ES_E_-1_S1_d", "ES_E_-1_S9_d")]
    headers = [("ES", b, "p1", date(2021, 3, 1), DAY, DAY) for b in ("b1", "b2")]
    # The SKU is on two scope rows, so its lines count twice.
    scope = spark.createDataFrame([("ES", "ES_E_-1_S1_d")] * 2, "country string, prd_sku_unique_code string")
    detail, header = spark.createDataFrame(lines, DETAIL), spark.createDataFrame(headers, HEADER)
    detail.write.parquet(str(tmp_path / "detail" / "1"))
    for known, text in ((["b1"], "ok"), (["b1", "b2"], "paid")):
        header.where(header.basket_unique_code == known[-1]).write.parquet(str(tmp_path / "header" / known[-1]))
        status = spark.createDataFrame([("ES", b, "1", text) for b in known], STATUS)
        got = basket_lines_stream(spark, f"{tmp_path}/detail/*/*.parquet", f"{tmp_path}/header/*/*.parquet", detail.schema,
                                  header.schema, status, scope, str(tmp_path / "out"), str(tmp_path / "saved"), files_per_trigger=9)
        want = basket_lines(detail, header.where(header.basket_unique_code.isin(known)), status, scope)
        assert_same_rows(spark_rows(got), spark_rows(want))


def test_batches_share_one_computed_scope(spark, tmp_path):
    """The feeds come in three batches; rows without a country or SKU stay out, repeated ones count."""
    lines = [("ES", f"b{i}", "ES_a_b_1_c", sku, "st", 2.0, 3.0, 1.0, 0.0, DAY)
             for i in range(3) for sku in ("ES_E_-1_S1_d", "ES_E_-1_S1_d", None)]
    headers = [("ES", f"b{i}", None, date(2021, 3, 1), DAY, DAY) for i in range(3)]
    detail, header = spark.createDataFrame(lines, DETAIL), spark.createDataFrame(headers, HEADER)
    for i in range(3):
        for name, rows in (("detail", detail), ("header", header)):
            rows.where(F.col("basket_unique_code") == f"b{i}").coalesce(1).write.parquet(str(tmp_path / name / str(i)))
    status = spark.createDataFrame([("ES", f"b{i}", "1", "ok") for i in range(3)], STATUS)
    scope = spark.createDataFrame([("ES", "ES_E_-1_S1_d"), ("ES", "ES_E_-1_S1_d"), ("ES", None), (None, "ES_E_-1_S1_d")],
                                  "country string, prd_sku_unique_code string")
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(sku):
        computed.add(1)
        return sku

    got = basket_lines_stream(spark, f"{tmp_path}/detail/*/*.parquet", f"{tmp_path}/header/*/*.parquet", detail.schema, header.schema,
                              status, scope.withColumn("prd_sku_unique_code", counted("prd_sku_unique_code")),
                              str(tmp_path / "out"), str(tmp_path / "saved"))
    assert_same_rows(spark_rows(got), spark_rows(basket_lines(detail, header, status, scope)))
    assert len(list((tmp_path / "out").glob("batch=*"))) == 3
    assert computed.value <= scope.count()
