"""The input schema check passes the given extract and reports each missing
column and each wrong type of an extract broken on purpose for the test."""

import os
import shutil

from pyspark.sql import functions as F

from tillroll import queries as Q
from tillroll import schemas

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_given_extract_passes(spark):
    assert Q.input_schema_check(spark, ROOT).collect() == []


def test_broken_extract_reports_each_violation(spark, tmp_path):
    broken = tmp_path / "extract"
    broken.mkdir()
    for table in schemas.REQUIRED:
        src = os.path.join(ROOT, f"{table}.parquet")
        if os.path.isdir(src):
            shutil.copytree(src, broken / f"{table}.parquet")
        else:
            shutil.copy(src, broken / f"{table}.parquet")
    # Made-up damage: suppliers loses a required column, exchange rates get a
    # numeric month, and an extra column is added (which is allowed).
    sup = spark.read.parquet(os.path.join(ROOT, "suppliers.parquet"))
    sup.drop("ds_activity_department").withColumn("extra", F.lit(1)).write.parquet(
        str(broken / "suppliers_new.parquet"))
    rates = spark.read.parquet(os.path.join(ROOT, "exchange_rates.parquet"))
    rates.withColumn("id_month", F.col("id_month").try_cast("long")).write.parquet(
        str(broken / "rates_new.parquet"))
    for old, new in (("suppliers", "suppliers_new"), ("exchange_rates", "rates_new")):
        target = broken / f"{old}.parquet"
        if target.is_dir():
            shutil.rmtree(target)
        else:
            target.unlink()
        (broken / f"{new}.parquet").rename(target)
    got = sorted(tuple(r) for r in Q.input_schema_check(spark, str(broken)).collect())
    assert got == [
        ("exchange_rates", "id_month", "string", "bigint", "type"),
        ("suppliers", "ds_activity_department", "string", None, "missing"),
    ]
