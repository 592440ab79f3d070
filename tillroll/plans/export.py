"""Export of result tables as gzip, pipe-delimited files with one header line.

The catalog is a folder of result tables or a database of the session
catalog.  Tables are selected by name: a name is exported when it contains
one of the ``include`` words and none of the ``exclude`` words.  Each table is written as
shards by the executors in parallel, then published as one file whose first
gzip member is the header.  A file already delivered is kept as it is, so a
restarted export only finishes the tables still missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.rules import FAMILIES
from tillroll.sources.sinks import FileSystem, join_path, write_single_file
from tillroll.sources.tables import CATALOG_PREFIX
from tillroll.workspace import at_once

MARGIN_ONLY = ("marge",)
ALL_FAMILIES = (*FAMILIES, "produits")
EXCLUDE = ("all",)

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def select_tables(names: Iterable[str], include: Iterable[str] = MARGIN_ONLY,
                  exclude: Iterable[str] = EXCLUDE) -> list[str]:
    include, exclude = tuple(include), tuple(exclude)
    return sorted(n for n in names
                  if any(w in n for w in include) and not any(w in n for w in exclude))


def catalog_tables(spark: SparkSession, catalog: str) -> list[str]:
    """Result tables of a catalog: one sub-folder per table of a folder, or
    the tables of ``catalog:<database>`` in the session catalog."""
    if catalog.startswith(CATALOG_PREFIX):
        database = catalog[len(CATALOG_PREFIX):].strip(".") or None
        return sorted(t.name for t in spark.catalog.listTables(database))
    return [n for n in FileSystem(spark, catalog).list_dirs(catalog)
            if not n.startswith(("_", "."))]


def result_table(spark: SparkSession, catalog: str, name: str) -> DataFrame:
    if catalog.startswith(CATALOG_PREFIX):
        database = catalog[len(CATALOG_PREFIX):].strip(".")
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(join_path(catalog, name))


def staging_path(dest: str, table: str) -> str:
    return join_path(dest, "_staging", table)


def export_tables(spark: SparkSession, catalog: str, dest: str,
                  include: Iterable[str] = MARGIN_ONLY,
                  exclude: Iterable[str] = EXCLUDE) -> DataFrame:
    """Deliver ``<table>.csv.gz`` in ``dest`` for each selected table.

    Returns the manifest (table_name, file_name, row_count).
    """
    fs = FileSystem(spark, dest)

    def deliver(name: str) -> tuple[str, str, int]:
        table = result_table(spark, catalog, name)
        file_name = f"{name}.csv.gz"
        target = join_path(dest, file_name)
        if fs.exists(target):
            count = table.count()
        else:
            count = write_single_file(table, target, staging_path(dest, name))
        return name, file_name, count

    rows = at_once(spark, deliver, select_tables(catalog_tables(spark, catalog), include, exclude))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
