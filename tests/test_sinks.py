"""Exports and partition replacement: exact round trips on small tables built
here, with delimiters, quotes, line breaks, empty strings and NULLs."""

import gzip
from datetime import date

from tillroll.plans import export as E
from tillroll.sources import sinks as S
from tests.helpers import assert_same_rows, spark_rows

SCHEMA = "id int, label string, amount double, day date"
ROWS = [
    (1, "plain", 1.5, date(2021, 1, 1)),
    (2, "pipe|inside", -2.25, date(2021, 2, 28)),
    (3, 'quote " inside', 0.0, None),
    (4, "line\nbreak", None, date(2022, 12, 31)),
    (5, None, 3.0, date(2023, 1, 1)),
    (6, "", 4.0, date(2023, 1, 2)),
    (7, "  padded  ", 5.0, date(2023, 1, 3)),
    (7, "  padded  ", 5.0, date(2023, 1, 3)),
]


def test_single_file_round_trip_with_one_header(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    target = str(tmp_path / "out" / "table.csv.gz")
    assert S.write_single_file(df, target) == len(ROWS)
    with gzip.open(target, "rt", encoding="utf-8", newline="") as f:
        text = f.read()
    assert text.startswith("id|label|amount|day\n")
    assert text.count("id|label|amount|day") == 1
    back = S.read_delimited(spark, target, df.schema, header=True)
    assert_same_rows(spark_rows(back), ROWS, "single file")
    # Only the delivered file remains next to it (checksum files of the local
    # file system aside).
    left = sorted(p.name for p in (tmp_path / "out").iterdir() if not p.name.endswith(".crc"))
    assert left == ["table.csv.gz"]


def test_empty_table_gives_header_only(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA)
    target = str(tmp_path / "empty.csv.gz")
    assert S.write_single_file(df, target) == 0
    with gzip.open(target, "rt", encoding="utf-8") as f:
        assert f.read() == "id|label|amount|day\n"


def test_shards_round_trip_headerless(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = str(tmp_path / "shards")
    S.write_shards(df, path)
    parts = [p for p in (tmp_path / "shards").iterdir() if p.name.endswith(".csv.gz")]
    assert parts
    for p in parts:
        with gzip.open(p, "rt", encoding="utf-8") as f:
            assert not f.read().startswith("id|")
    back = S.read_delimited(spark, path, df.schema, header=False)
    assert_same_rows(spark_rows(back), ROWS, "shards")


def test_replace_countries_replaces_only_chosen_and_clears_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "v int, country string"
    first = spark.createDataFrame([(1, "ES"), (2, "PT"), (3, "HU"), (4, "FR")], schema)
    S.replace_countries(first, path, ["ES", "PT", "HU", "FR"])
    second = spark.createDataFrame([(10, "ES"), (11, "ES"), (20, "PT"), (99, "FR")], schema)
    S.replace_countries(second, path, ["ES", "PT", "HU"])
    got = spark_rows(spark.read.parquet(path).select("v", "country"))
    assert_same_rows(got, [(10, "ES"), (11, "ES"), (20, "PT"), (4, "FR")], "replace")


def test_clear_partitions_empties_only_named(spark, tmp_path):
    path = str(tmp_path / "lines")
    df = spark.createDataFrame(
        [(1, "ES", date(2022, 1, 1)), (2, "ES", date(2022, 1, 2)), (3, "PT", date(2022, 1, 1))],
        "v int, country string, day date")
    df.write.partitionBy("country", "day").parquet(path)
    current = spark.read.parquet(path)
    S.clear_partitions(spark, path, current, ["country", "day"], [("ES", date(2022, 1, 1))])
    got = spark_rows(spark.read.parquet(path).select("v", "country", "day"))
    assert_same_rows(got, [(2, "ES", date(2022, 1, 2)), (3, "PT", date(2022, 1, 1))], "clear")


def test_export_selects_by_name_and_resumes(spark, tmp_path):
    catalog = str(tmp_path / "catalog")
    tables = {"marge_esp": 3, "marge_all": 2, "nom_FMCG_esp": 4, "transaction_prt": 5}
    for name, n in tables.items():
        spark.range(n).selectExpr("id", "concat('r', id) AS label").write.parquet(
            f"{catalog}/{name}")
    dest = str(tmp_path / "export")
    manifest = E.export_tables(spark, catalog, dest, E.MARGIN_ONLY)
    assert [tuple(r) for r in manifest.collect()] == [("marge_esp", "marge_esp.csv.gz", 3)]
    # A stopped run left shards of one table behind; the restart finishes it.
    S.write_shards(spark.read.parquet(f"{catalog}/transaction_prt"),
                   E.staging_path(dest, "transaction_prt"))
    manifest = E.export_tables(spark, catalog, dest, E.ALL_FAMILIES)
    assert sorted(tuple(r) for r in manifest.collect()) == [
        ("marge_esp", "marge_esp.csv.gz", 3),
        ("nom_FMCG_esp", "nom_FMCG_esp.csv.gz", 4),
        ("transaction_prt", "transaction_prt.csv.gz", 5),
    ]
    for name in ("nom_FMCG_esp", "transaction_prt"):
        src = spark.read.parquet(f"{catalog}/{name}")
        back = S.read_delimited(spark, f"{dest}/{name}.csv.gz", src.schema, header=True)
        assert_same_rows(spark_rows(back), spark_rows(src), name)
    assert not (tmp_path / "export" / "_staging" / "transaction_prt").exists()


def test_export_from_the_session_catalog(spark, tmp_path):
    # Made-up result tables registered as temporary views.
    names = {"marge_fra": 2, "marge_all": 1, "sites_fra": 3}
    for name, n in names.items():
        spark.range(n).selectExpr("id", "concat('r', id) AS label").createOrReplaceTempView(name)
    try:
        dest = str(tmp_path / "export")
        manifest = E.export_tables(spark, "catalog:", dest, E.MARGIN_ONLY)
        assert [tuple(r) for r in manifest.collect()] == [("marge_fra", "marge_fra.csv.gz", 2)]
        back = S.read_delimited(spark, f"{dest}/marge_fra.csv.gz",
                                spark.table("marge_fra").schema, header=True)
        assert_same_rows(spark_rows(back), spark_rows(spark.table("marge_fra")), "catalog export")
    finally:
        for name in names:
            spark.catalog.dropTempView(name)


def test_all_empty_replacement_reads_back_with_its_schema(spark, tmp_path):
    path = str(tmp_path / "empty_table")
    df = spark.createDataFrame([(1, "ES")], "v int, country string").where("v > 1")
    S.replace_countries(df, path, ["ES", "PT"])
    assert spark.read.schema(df.schema).parquet(path).collect() == []
