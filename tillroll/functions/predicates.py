"""Row predicates shared by the jobs, written as plain Column expressions so
that Catalyst can push them into the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col
from tillroll.rules import DEFAULT_COUNTRIES, CountryRule


def is_true(c: str | Column) -> Column:
    return col(c).eqNullSafe(F.lit(True))


def not_false(c: str | Column) -> Column:
    """True or NULL."""
    return ~col(c).eqNullSafe(F.lit(False))


def not_true(c: str | Column) -> Column:
    """False or NULL."""
    return ~col(c).eqNullSafe(F.lit(True))


def in_markets(c: str | Column, markets: Iterable[str]) -> Column:
    return col(c).isin(list(markets))


def month_key(since: str) -> int:
    """``YYYYMM`` integer of the month holding a ``YYYY-MM-DD`` date."""
    return int(since[0:4]) * 100 + int(since[5:7])


def months_since(c: str | Column, since: str) -> Column:
    """Integer ``YYYYMM`` months from the month of ``since`` on.

    An integer comparison reaches the Parquet scan as a pushed filter, unlike
    a comparison of the month's text.
    """
    return col(c) >= F.lit(month_key(since))


def in_categories(c: str | Column, codes: Iterable[int]) -> Column:
    """Codes whose integer value is listed; codes that do not parse never match."""
    return col(c).try_cast("long").isin(list(codes))


def date_on_or_after(c: str | Column, since: str) -> Column:
    """The date part of a date or timestamp column is ``since`` or later."""
    return F.to_date(col(c)) >= F.lit(since).cast("date")


def timestamp_on_or_after(c: str | Column, since: str) -> Column:
    """A timestamp falls on day ``since`` or later.

    Comparing the raw column with midnight of that day, rather than its date
    part, lets the bound reach the scan as a pushed filter.
    """
    return col(c) >= F.lit(since).cast("timestamp_ntz")


def valid_status(country_col: str | Column, status_col: str | Column,
                 countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> Column:
    """Basket status valid under its country's rule; unlisted countries keep nothing."""
    out = F.lit(False)
    for rule in countries:
        if rule.valid_statuses:
            out = out | ((col(country_col) == F.lit(rule.code))
                         & col(status_col).isin(list(rule.valid_statuses)))
    return out
