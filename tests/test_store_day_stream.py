"""The store-day streams, on till lines made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.helpers import assert_same_rows, spark_rows
from tillroll.streaming.baskets import STORE_DAY_PARTITIONS, store_day_sales_stream, store_day_sales_watermarked

SCHEMA = "country string, site_code string, basket_sales_date date, partition_time timestamp, final_amt_w_disc_wo_tax double"
FIRST = datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def lines():
    """A hundred days of ingestion: lines on time, at the bound, later, ahead of their sale and without a day."""
    rng = random.Random(9)
    rows = []
    for day in range(100):
        for delay in (0, 1, rng.randint(0, 9), 10, 11, 60, -3, -4000):
            sold = (FIRST + timedelta(days=day - delay)).date()
            rows.append((rng.choice(["ES", None]), rng.choice(["1", "2", None]), rng.choice([sold] * 9 + [None]), FIRST + timedelta(days=day),
                         rng.choice([1.5, -2.0, None])))
    return rows + rows[:50] + [("ES", "1", FIRST.date(), FIRST - timedelta(days=1), 5.0)]


def expected(rows):
    sums = defaultdict(list)
    for country, site, sold, ingested, amount in rows:
        if ingested >= FIRST:
            late = sold is None or (ingested.date() - sold).days > 10
            sums[country, site, sold, late].append(amount)
    return [(*key, len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for key, v in sums.items()]


@pytest.mark.parametrize("cuts", [[100], [7, 8, 30, 31, 77, 100], list(range(5, 101, 5))])
def test_any_cut_and_restart_gives_the_same_and_old_days_are_forgotten(spark, tmp_path, lines, cuts):
    ordered = sorted(lines, key=lambda r: r[3])
    feed, schema = tmp_path / "feed", spark.createDataFrame([], SCHEMA).schema
    done, begin = [], 0
    for k, cut in enumerate(cuts):
        part = ordered[begin * len(ordered) // 100:cut * len(ordered) // 100]  # also cuts through days
        begin = cut
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(feed / f"{k:02}"))
        done += part
        if k % 3 == 0 or cut == 100:  # each run starts from the saved progress
            found = store_day_sales_watermarked(spark, f"{feed}/*/*.parquet", schema, str(tmp_path / "out"), str(tmp_path / "saved"), 10)
            assert_same_rows(spark_rows(found), expected(done))
    if len(cuts) > 1:
        kept = spark.read.format("statestore").load(str(tmp_path / "saved")).selectExpr("min(key.clock)", "max(key.clock)").first()
        # The watermark moves after a batch, so the last one's days count from the batch before.
        assert kept[1] - kept[0] <= timedelta(days=10 + 1 + 100 - cuts[-2])


def test_state_is_kept_in_few_partitions(spark, tmp_path, lines):
    feed, schema = tmp_path / "feed", spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(str(feed / "00"))
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        found = store_day_sales_watermarked(spark, f"{feed}/*/*.parquet", schema, str(tmp_path / "out"), str(tmp_path / "saved"), 10)
        assert_same_rows(spark_rows(found), expected(lines))
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    assert len([p for p in (tmp_path / "saved" / "state" / "0").iterdir() if p.name.isdigit()]) <= STORE_DAY_PARTITIONS


def test_batches_read_only_what_the_totals_need(spark, tmp_path):
    """The basket codes are made unreadable for the test: the feed is said to hold numbers there."""
    lines = [("ES", "1", FIRST.date(), FIRST, 2.5, "ES_1"), ("ES", "1", FIRST.date(), FIRST, None, "ES_2")]
    spark.createDataFrame(lines, f"{SCHEMA}, basket_unique_code string").coalesce(1).write.parquet(str(tmp_path / "feed" / "00"))
    said = spark.createDataFrame([], f"{SCHEMA}, basket_unique_code double").schema
    found = store_day_sales_stream(spark, f"{tmp_path}/feed/*/*.parquet", said, str(tmp_path / "out"), str(tmp_path / "saved"))
    assert_same_rows(spark_rows(found), [("ES", "1", FIRST.date(), 2, 2.5)])
