"""Reading the corpus tables that the ready-made jobs work on."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tillroll
from tillroll.sources.tables import read_table

_LIBRARY = str(Path(tillroll.__file__).resolve().parents[1])


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder.

    Python workers that wouldn't find the library get its folder on their path.  The
    others are left as they are, since a changed environment starts new workers.
    """
    known = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
    environment = spark.sparkContext.environment
    if _LIBRARY not in known and _LIBRARY not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [_LIBRARY, environment.get("PYTHONPATH")]))
    return read_table(spark, root, name)


def unused_name(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
