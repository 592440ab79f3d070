"""Erasure requests in written tables.  The people here are made up for the test."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tillroll.functions.columns import pseudonymise
from tillroll.plans import erasure
from tillroll.plans.erasure import erase_customers
from tillroll.sources.sinks import previous_copy, replace_table
from tillroll.workspace import materialise, scratch_dir


def test_sales_stay_and_memberships_go(spark):
    folder = scratch_dir(spark)
    sold, member = f"{folder}/transaction", f"{folder}/segmentation"
    people = spark.createDataFrame([("ann",), ("ann",), ("nobody",), (None,)], "person_unique_code string")

    def table(rows, columns, path):
        df = spark.createDataFrame(rows, f"country string, person string, {columns}")
        return materialise(df.select("country", pseudonymise("person").alias("client_id"), columns.split()[0]), path, ("country",))

    lines = [("ES", "ann", 1.0), ("ES", "ann", 1.0), ("ES", "bob", 2.0), ("ES", None, 4.0), ("PT", "bob", 3.0)]
    members = [("ES", "ann", "High"), ("ES", "bob", "Low"), ("PT", "ann", "High"), ("RO", "bob", "Low"), ("RO", None, "Low")]
    for _ in range(2):  # the second time changes nothing
        if _ == 0:
            t, s = table(lines, "caht double", sold), table(members, "segment string", member)
        else:
            t, s = (spark.read.schema(x.schema).parquet(p) for x, p in ((t, sold), (s, member)))
        erase_customers(t, sold, s, member, people)
        bob = spark.sql("SELECT sha2('bob', 256)").first()[0]
        left = spark.read.schema(t.schema).parquet(sold).select("country", "client_id", "caht")
        assert_same_rows(spark_rows(left), [("ES", "-1", 1.0), ("ES", "-1", 1.0), ("ES", bob, 2.0), ("ES", None, 4.0), ("PT", bob, 3.0)])
        left = spark.read.schema(s.schema).parquet(member).select("country", "client_id", "segment")
        assert_same_rows(spark_rows(left), [("ES", bob, "Low"), ("RO", bob, "Low"), ("RO", None, "Low")])


def test_older_versions_forget_them_too(spark):
    folder = scratch_dir(spark)
    sold, member = f"{folder}/transaction", f"{folder}/segmentation"
    ann = spark.createDataFrame([("ES", "ann")], "country string, person string").select("country", pseudonymise("person").alias("client_id"))
    for path in (sold, member):
        for _ in range(2):
            replace_table(ann, path, ("country",))
    erase_customers(ann, sold, ann, member, spark.createDataFrame([("ann",)], "person_unique_code string"))
    for path, left in ((sold, ["-1"]), (member, [])):
        for version in (path, previous_copy(path)):
            assert [r.client_id for r in spark.read.schema(ann.schema).parquet(version).collect()] == left


def test_each_country_is_published_alone_and_requests_are_computed_once(spark, monkeypatch):
    """Countries published one by one need no sort.  Sales without a country stay as they are."""
    folder = scratch_dir(spark)
    sold, member = f"{folder}/transaction", f"{folder}/segmentation"
    people = [(c, p) for c in ("ES", "PT") for p in ("ann", "bob")] + [("RO", "bob"), (None, "bob")]
    table = spark.createDataFrame(people, "country string, person string").select("country", pseudonymise("person").alias("client_id"))
    t, s = (materialise(table, path, ("country",)) for path in (sold, member))
    computed, published = spark.sparkContext.accumulator(0), []

    @F.udf("string")
    def counted(person):
        computed.add(1)
        return person

    def publish(*args, only=None):
        published.append((args[2], only))
        real(*args, only=only)

    real = erasure.publish_staged
    monkeypatch.setattr(erasure, "publish_staged", publish)
    requests = spark.createDataFrame([("ann",)], "name string").select(counted("name").alias("person_unique_code"))
    bob = spark.sql("SELECT sha2('bob', 256)").first()[0]
    erase_customers(t, sold, s, member, requests)
    assert published == [(path, (c,)) for path in (sold, member) for c in ("ES", "PT")]
    assert computed.value <= 2  # a filter and a column may each evaluate it
    left = [(path, tuple(r)) for path in (sold, member) for r in spark.read.schema(t.schema).parquet(path).select("country", "client_id").collect()]
    others = [("ES", bob), ("PT", bob), ("RO", bob), (None, bob)]
    want = [(sold, r) for r in [*others, ("ES", "-1"), ("PT", "-1")]] + [(member, r) for r in others]
    assert_same_rows(left, want)
