"""Country runs: a failing country does not stop the others, the run then
raises, and a restart of the same run computes only what is missing."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tillroll.plans import runs
from tillroll.plans.purchasing import product_margin
from tillroll.rules import DEFAULT_COUNTRIES, country
from tillroll.sources.sinks import FileSystem, move_table, previous_copy
from tillroll.sources.tables import Extract

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_failed_country_is_redone_on_restart(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "tables")
    inputs = runs.RunInputs(Extract(spark, ROOT))
    real = runs.replace_family_table
    calls = []
    failures = ["PT"]

    def flaky(inputs, out_root, family, rule, scope=None):
        calls.append(rule.code)
        if rule.code in failures:
            failures.remove(rule.code)
            raise OSError("executor lost")  # made-up failure for the test
        return real(inputs, out_root, family, rule, scope)

    monkeypatch.setattr(runs, "replace_family_table", flaky)
    with pytest.raises(RuntimeError, match="PT"):
        runs.transaction_run(inputs, out, "r1")
    first = sorted(r["country"] for r in runs.finished(spark, out, "r1").collect())
    assert first == ["ES", "FR", "HU", "PL", "RO"]

    calls.clear()
    manifest = runs.transaction_run(inputs, out, "r1")
    assert calls == ["PT"]
    assert sorted(r["country"] for r in manifest.collect()) == ["ES", "FR", "HU", "PL", "PT", "RO"]


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "transaction_esp")
    assert runs.write_counted(spark.range(5), path) == 5
    # Made up for the test: the last rows fail after others were written.
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 990, F.col("id"))
                                               .otherwise(F.raise_error(F.lit("disk lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="disk lost"):
        runs.write_counted(broken, path)
    assert spark.read.parquet(path).count() == 5
    assert os.listdir(tmp_path) == ["transaction_esp"]


def test_failed_publication_keeps_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "transaction_esp")
    runs.write_counted(spark.range(5), path)
    real = FileSystem.rename
    # Made up for the test: the new table can't take its place.
    monkeypatch.setattr(FileSystem, "rename", lambda self, src, dst: not src.endswith("_previous-transaction_esp") and real(self, src, dst))
    with pytest.raises(OSError, match="cannot rename"):
        runs.write_counted(spark.range(7), path)
    assert spark.read.parquet(path).count() == 5 and os.listdir(tmp_path) == ["transaction_esp"]
    monkeypatch.undo()
    assert runs.write_counted(spark.range(7), path) == 7 == spark.read.parquet(path).count()


def test_wrong_input_stops_a_run_before_any_write(spark, tmp_path):
    class Renamed(Extract):
        def __call__(self, name):
            df = super().__call__(name)
            return df.withColumnRenamed("basket_status_code", "code") if name == "d_basket_status" else df

    out = tmp_path / "tables"
    inputs = runs.RunInputs(Renamed(spark, ROOT))
    with pytest.raises(ValueError, match="d_basket_status.basket_status_code is missing"):
        runs.transaction_run(inputs, str(out), "r1")
    assert not out.exists()
    # Families that never read that table run.
    assert runs.country_run(inputs, str(out), "r2", ["nom_FMCG", "segmentation"]).count() == 12


def test_site_tables_are_checked_too(spark, tmp_path):
    site = spark.createDataFrame([], "site_unique_code string")
    inputs = runs.RunInputs(Extract(spark, ROOT), runs.SiteTables(*[site] * 9), site)
    for family, column in (("sites", "affiliation.affiliation_type_code"), ("magasins_typologie", "sizes.id_site")):
        with pytest.raises(ValueError, match=f"{column} is missing"):
            runs.country_run(inputs, str(tmp_path / "tables"), "r1", [family])


def test_repeated_runs_keep_one_older_version(spark, tmp_path):
    path = str(tmp_path / "transaction_esp")
    for n in (3, 4, 5, 6):
        runs.write_counted(spark.range(n), path)
        assert spark.read.parquet(path).count() == n
    assert sorted(os.listdir(tmp_path)) == ["_previous-transaction_esp", "transaction_esp"]
    assert spark.read.parquet(previous_copy(path)).count() == 5


SIZES = "country string, id_offer_format_box_size long, id_site long, id_box_size_grp long, id_offer_class_lvl long"


def sized_inputs(spark):
    """Size classes made up for the test; one country isn't part of any run."""
    sizes = [("FR", 1, 1, None, 2), ("FR", 1, 1, None, 2), ("ES", 1, 2, 3, 4), ("HU", 2, 3, 3, 4), ("IT", 1, 4, 1, 1), (None, 1, 5, 1, 1)]
    return runs.RunInputs(Extract(spark, ROOT), sizes=spark.createDataFrame(sizes, SIZES))


@pytest.mark.parametrize("joint_fails", [False, True])
def test_families_of_all_countries_are_computed_once(spark, tmp_path, monkeypatch, joint_fails):
    families, out = ("marge", "segmentation", "magasins_typologie"), str(tmp_path / "tables")
    inputs, real, calls = sized_inputs(spark), runs.joint_result, []

    def counted(family, inputs, rules):
        calls.append(family)
        if joint_fails and len(rules) > 1:
            raise OSError("executor lost")  # made-up failure for the test
        return real(family, inputs, rules)

    monkeypatch.setattr(runs, "joint_result", counted)
    manifest = runs.country_run(inputs, out, "r1", families)
    assert manifest.count() == 18
    assert len(calls) == (21 if joint_fails else 3)
    for family in families:
        for rule in DEFAULT_COUNTRIES:
            got = spark.read.parquet(f"{out}/{runs.table_name(family, rule)}")
            want = runs.family_result(family, inputs, rule)
            assert got.columns == want.columns
            assert_same_rows(spark_rows(got), spark_rows(want), f"{family} {rule.code}")
    assert spark.read.parquet(f"{out}/magasins_typologie_fra").count() == 1


def test_country_margin_is_that_of_its_own_markets(spark):
    x = Extract(spark, ROOT)
    for rule in DEFAULT_COUNTRIES[:2]:
        want = product_margin(x.monthly_sales, x.products, x.lu_sku, x.nom_sku_all, markets=rule.markets).drop("country")
        joint = runs.joint_result("marge", runs.RunInputs(x), DEFAULT_COUNTRIES).where(F.col(runs.TABLE_COUNTRY) == rule.code)
        assert want.count() > 0
        assert_same_rows(spark_rows(joint.drop(runs.TABLE_COUNTRY)), spark_rows(want), rule.code)


def test_basket_lines_of_all_countries_are_computed_once(spark, tmp_path, monkeypatch):
    inputs, real, calls = runs.RunInputs(Extract(spark, ROOT)), runs.joint_result, []

    def counted(family, inputs, rules):
        calls.append((family, len(rules)))
        return real(family, inputs, rules)

    monkeypatch.setattr(runs, "joint_result", counted)
    manifest = runs.country_run(inputs, str(tmp_path), "r1", ("nom_FMCG", "transaction")).collect()
    assert calls == [("nom_FMCG", 6), ("transaction", 6)]
    assert sorted(os.listdir(tmp_path)) == sorted(["_runs", *(r["table_name"] for r in manifest)])
    for row in manifest:
        got = spark.read.parquet(str(tmp_path / row["table_name"]))
        want = runs.family_result(row["family"], inputs, country(row["country"]))
        assert got.columns == want.columns and got.count() == row["row_count"]
        assert_same_rows(spark_rows(got), spark_rows(want), row["table_name"])


def test_unreadable_item_keys_stop_only_their_country(spark, tmp_path):
    class Unreadable(Extract):
        """Item keys without a product id in Hungary, made up for the test."""

        def __call__(self, name):
            df = super().__call__(name)
            key = F.when(F.col("country") == "HU", "HU").otherwise(F.col("prd_item_unique_code")) if name == "f_basket_detail" else None
            return df if key is None else df.withColumn("prd_item_unique_code", key)

    with pytest.raises(RuntimeError, match="countries HU failed"):
        runs.transaction_run(runs.RunInputs(Unreadable(spark, ROOT)), str(tmp_path), "r1")
    assert sorted(r["country"] for r in runs.finished(spark, str(tmp_path), "r1").collect()) == ["ES", "FR", "PL", "PT", "RO"]
    assert spark.read.parquet(str(tmp_path / "transaction_esp")).count() > 0


def test_moved_table_keeps_one_older_version(spark, tmp_path):
    path, written = str(tmp_path / "marge_esp"), str(tmp_path / "written")
    assert not move_table(spark, written, path)
    for n in (3, 4):
        spark.range(n).write.parquet(written)
        assert move_table(spark, written, path)
        assert spark.read.parquet(path).count() == n
    assert spark.read.parquet(previous_copy(path)).count() == 3
    spark.range(5).write.parquet(written)
    assert not move_table(spark, written, path)
    assert [spark.read.parquet(p).count() for p in (path, previous_copy(path), written)] == [4, 3, 5]
