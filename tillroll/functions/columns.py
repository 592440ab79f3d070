"""Column derivations built from Spark's own expressions (no UDFs).

Every helper returns a Column, so it runs inside whole-stage code generation
and composes with the rest of a plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.rules import ANONYMOUS_CLIENT, DEFAULT_COUNTRIES, MARKET_CURRENCY, CountryRule


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def barcode(body: str | Column, check: str | Column) -> Column:
    """Barcode as body followed by check digit; NULL when either part is NULL."""
    return F.concat(col(body), col(check))


def market_country(market: str | Column) -> Column:
    """Two-letter country of a market code such as ``ES_GPS``."""
    return F.substring(col(market), 1, 2)


def code_suffix(c: str | Column, n: int) -> Column:
    """Last ``n`` characters of a code (the whole code when it is shorter)."""
    return F.right(col(c).cast("string"), F.lit(n))


def key_token(c: str | Column, index: int) -> Column:
    """0-based ``_``-separated token of a composite key; a short key is an error."""
    return F.split(col(c), "_", -1).getItem(index)


def key_token_or_null(c: str | Column, position: int) -> Column:
    """1-based ``_``-separated token of a composite key; NULL when the key is short."""
    return F.try_element_at(F.split(col(c), "_", -1), F.lit(position))


def product_id(item_key: str | Column, country_code: str | Column,
               countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> Column:
    """Product id of a till item key: the country's token, padded or cut to 14.

    Countries without a token rule give NULL.
    """
    out = None
    for rule in countries:
        if rule.item_token is None:
            continue
        value = F.lpad(key_token(item_key, rule.item_token), 14, "0")
        cond = col(country_code) == F.lit(rule.code)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return F.lit(None).cast("string") if out is None else out


def pseudonymise(c: str | Column, anonymous: str | None = None) -> Column:
    """Lower-case hex SHA-256 of a customer code.

    The hash is unsalted: it hides codes from casual reading but is not
    anonymisation.  A NULL code gives ``anonymous`` (NULL by default).
    """
    hashed = F.sha2(col(c).cast("string"), 256)
    return hashed if anonymous is None else F.coalesce(hashed, F.lit(anonymous))


def client_id(person: str | Column) -> Column:
    """Customer key of basket lines: the hash, or ``-1`` for an anonymous basket."""
    return pseudonymise(person, ANONYMOUS_CLIENT)


def promotion_flag(discount: str | Column) -> Column:
    """0 when the discount is exactly 0, otherwise 1 (a NULL discount counts as 1)."""
    return F.when(col(discount) == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")


def recode(c: str | Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map values by cases; NULL when nothing matches and no default is given."""
    out = None
    for key, value in mapping.items():
        cond = col(c) == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    if out is None:
        return F.lit(default).cast("string")
    return out.otherwise(F.lit(default)) if default is not None else out


def market_currency(market: str | Column, mapping: Mapping[str, str] = MARKET_CURRENCY) -> Column:
    """Currency of a market's amounts; NULL for euro markets."""
    return recode(market, mapping)


def first_of_month(month: str | Column) -> Column:
    """First day of a ``YYYYMM`` integer month."""
    m = col(month)
    return F.make_date((m / 100).cast("int"), (m % 100).cast("int"), F.lit(1))


def month_start(d: str | Column) -> Column:
    """First day of a date's month."""
    return F.trunc(col(d), "month")


def as_of_date(as_of: str | None) -> Column:
    """The run date: today by default, or a fixed date for reproducible runs."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")
