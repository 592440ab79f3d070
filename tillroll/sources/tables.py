"""Reading the warehouse extract.

Each input is a Parquet table named after the warehouse table.  Reads are
lazy: filters and column selections made later reach the scan as pushed
filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# An extract named ``catalog:<database>`` (or ``catalog:`` for the current
# database) is read from the session catalog by table name instead of from
# Parquet files in a folder.
CATALOG_PREFIX = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the extract, with lower-case column names.

    ``root`` is a folder holding ``<name>.parquet``, or ``catalog:<database>``
    to read the catalog table ``<database>.<name>`` (``catalog:`` alone reads
    ``<name>`` from the current database or the session's temporary views).
    """
    if root.startswith(CATALOG_PREFIX):
        database = root[len(CATALOG_PREFIX):].strip(".")
        df = spark.table(f"{database}.{name}" if database else name)
    else:
        df = spark.read.parquet(table_path(root, name))
    renamed = [c for c in df.columns if c != c.lower()]
    if renamed:
        df = df.toDF(*[c.lower() for c in df.columns])
    return df


class Extract:
    """The tables of one extract folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self(name)
