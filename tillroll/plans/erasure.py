"""Erasing customers from written result tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import pseudonymise
from tillroll.rules import ANONYMOUS_CLIENT
from tillroll.sources.sinks import FileSystem, clear_partitions, join_path, previous_copy, publish_staged, stage_rows
from tillroll.workspace import materialise, scratch_dir


def requested_clients(people: DataFrame) -> DataFrame:
    """The client_id that each requested person (person_unique_code) has in result tables."""
    return (people.where(F.col("person_unique_code").isNotNull())
            .select(pseudonymise("person_unique_code").alias("client_id")).distinct())


def _countries(rows: DataFrame) -> list[str]:
    return sorted(r.country for r in rows.select("country").distinct().collect() if r.country is not None)


def _versions(df: DataFrame, path: str) -> Iterator[tuple[DataFrame, str]]:
    """A table, and the older version that is kept of it."""
    yield df, path
    older = previous_copy(path)
    if FileSystem(df.sparkSession, older).exists(older):
        yield df.sparkSession.read.schema(df.schema).parquet(older).select(*df.columns), older


def _anonymise_sales(transactions: DataFrame, path: str, clients: DataFrame) -> None:
    known = clients.withColumn("_erased", F.lit(True))
    client = F.when(F.col("_erased"), F.lit(ANONYMOUS_CLIENT)).otherwise(F.col("client_id"))
    for country in _countries(transactions.join(clients, "client_id", "left_semi")):
        cleaned = (transactions.where(F.col("country") == country).join(known, "client_id", "left")
                   .withColumn("client_id", client).select(*transactions.columns))
        staging, staged = stage_rows(cleaned, path)
        publish_staged(staged, staging, path, ["country"], only=(country,))


def _remove_memberships(segments: DataFrame, path: str, clients: DataFrame) -> None:
    emptied = []
    for country in _countries(segments.join(clients, "client_id", "left_semi")):
        left = segments.where(F.col("country") == country).join(clients, "client_id", "left_anti").select(*segments.columns)
        staging, staged = stage_rows(left, path)
        if not _countries(staged):
            emptied.append((country,))
        publish_staged(staged, staging, path, ["country"], only=(country,))
    clear_partitions(segments.sparkSession, path, segments, ["country"], emptied)


def erase_customers(transactions: DataFrame, transaction_path: str, segments: DataFrame, segment_path: str,
                    people: DataFrame) -> None:
    """Carry out erasure requests in the transaction and segmentation tables, both partitioned by
    country, and in the older versions kept beside them.

    A requested customer's sales stay, as anonymous ones, so no sales figure changes.  The
    customer's segment memberships are removed.  Only countries that know a
    requested customer are rewritten, so running it again changes nothing.
    Countries are rewritten one by one, which needs no sort by country.
    """
    spark = transactions.sparkSession
    # Every table and country needs the requested clients, so they are written once.
    clients = materialise(requested_clients(people), join_path(scratch_dir(spark), "clients"))
    for table, path in _versions(transactions, transaction_path):
        _anonymise_sales(table, path, clients)
    for table, path in _versions(segments, segment_path):
        _remove_memberships(table, path, clients)
