"""Range, space, margin and segment reviews on small rows with values worked out by hand."""

from datetime import date

import pytest

from tests.helpers import assert_same_rows, spark_rows
from tillroll.operators.customers import segment_migration
from tillroll.plans import margin_reviews as MR

LINES = ("country string, prd_sku_unique_code string, store_id string, transaction_date date, caht double, uvc double")
DAY = date(2022, 3, 7)  # a Monday


REPORT = ("id_month_sld bigint, country string, holding_id bigint, sku_id string, ean string, to_eur double, marge_3net_eur double, "
          "marge_3net double, qty_sold double")


def test_supplier_gaps(spark):
    report = spark.createDataFrame([
        (202201, "ES", 1, "a", "e", 100.0, 30.0, 0.0, 0.0), (202207, "ES", 1, "a", "e", 100.0, 30.0, 0.0, 0.0),
        (202201, "PT", 1, "a", "e", 50.0, 5.0, 0.0, 0.0), (202201, "PT", None, "a", "e", 50.0, 50.0, 0.0, 0.0),
        (202201, "PL", 1, "a", "e", 10.0, 9.0, 0.0, 0.0),  # without a rate in that month
        (202201, "FR", 1, "a", "e", -1.0, 9.0, 0.0, 0.0), (202201, "FR", 2, "a", "e", 10.0, None, 0.0, 0.0),
        (202101, "PT", 1, "a", "e", 10.0, 1.0, 0.0, 0.0),
    ], REPORT)
    missing = spark.createDataFrame([("PL_GPS", 202201)], "sid_country string, id_month_sld bigint")
    assert_same_rows(spark_rows(MR.supplier_gaps(report, missing)), [
        (2022, 1, "ES", 200.0, 60.0, 0.3, 0.3, 0.0), (2022, 1, "PT", 50.0, 5.0, 0.1, 0.3, 10.0), (2021, 1, "PT", 10.0, 1.0, 0.1, 0.1, 0.0)])


def test_margin_drivers_add_up(spark):
    report = spark.createDataFrame([
        (202105, "ES", 1, "a", "e", 0.0, 0.0, 20.0, 10.0), (202205, "ES", 1, "a", "e", 0.0, 0.0, 45.0, 15.0),
        (202105, "ES", 1, "old", None, 0.0, 0.0, 7.0, 1.0), (202205, "ES", 1, None, None, 0.0, 0.0, 4.0, 1.0),
        (202205, "PT", 1, "a", "e", 0.0, 0.0, None, None), (202005, "RO", 1, "a", "e", 0.0, 0.0, 9.0, 1.0),
    ], REPORT)
    rows = spark_rows(MR.margin_drivers(report, 2022))
    # 5 more units at a margin of 2, then 15 units at 3 instead of 2.
    assert_same_rows(rows, [("ES", 27.0, 49.0, 10.0, 15.0, 4.0, -7.0), ("PT", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)])
    for _, before, after, *effects in rows:
        assert sum(effects) == pytest.approx(after - before)


def test_segment_migration(spark):
    def member(client, segment, start, end=None):
        return ("ES", client, "CHURN", segment, date.fromisoformat(start), end and date.fromisoformat(end))

    segments = spark.createDataFrame([
        member("1", "Low", "2021-01-01", "2022-01-01"), member("1", "High", "2022-02-01"),  # both ends count
        member("2", "Low", "2021-01-01"), member("2", "Medium", "2021-06-01"), member("2", "High", "2021-06-01"),  # latest, then smallest
        member("3", "Low", "2022-12-01"), member("3", "Low", "2022-12-01"),
        member("4", "Low", "2022-03-01", "2022-04-01"),  # on neither date
        member(None, "Low", "2021-01-01"), member("5", None, "2021-01-01"),
    ], "country string, client_id string, segmentation_desc string, segment_desc string, "
       "cust_segmentation_validity_start_date date, cust_segmentation_validity_end_date date")
    assert_same_rows(spark_rows(segment_migration(segments, "2022-01-01", "2022-12-01")), [
        ("ES", "CHURN", "Low", "High", 1), ("ES", "CHURN", "High", "High", 1), ("ES", "CHURN", None, "Low", 1)])
