"""Store reference data: lifecycle, versioned attributes and size classes.

Site dimensions are versioned by a current flag, a deleted flag and an end
date.  A version is current when its flag is not false, it is not deleted,
and its end date is NULL or after the run date (``as_of``).  ``as_of`` only
stands in for the clock: current flags still apply, so a past date does not
rebuild a past state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_date, key_token_or_null
from tillroll.functions.predicates import not_false, not_true
from tillroll.rules import DEFAULT_SINCE

SITE_KEY = "site_unique_code"

STORE_MASTER_COLUMNS = (
    "site_unique_code", "site_code", "ctry_code", "site_type_key", "site_type_sde", "site_sde",
    "site_format_code", "site_format_sde", "surface_code", "surface_value",
    "site_address_zip_code", "site_address_city", "site_geo_coordinate_x_value",
    "site_geo_coordinate_y_value", "coordinate_type_code", "affiliation_type_code",
)


def open_since(lifecycle: DataFrame, since: str = DEFAULT_SINCE, status: str = "OPE") -> DataFrame:
    """Distinct stores with an open period ending on or after ``since``, or never.

    Current and deleted flags are ignored on purpose, so the whole history
    counts, and periods that start in the future count too.
    """
    end = F.col("site_status_end_date")
    return (lifecycle
            .where((F.col("site_status_code") == F.lit(status))
                   & (end.isNull() | (F.to_date(end) >= F.lit(since).cast("date"))))
            .select(SITE_KEY).distinct())


def is_current(flag: str, end: str, as_of: str | None, deleted: str = "is_deleted") -> Column:
    return (not_false(flag) & not_true(deleted)
            & (F.col(end).isNull() | (F.to_date(F.col(end)) > as_of_date(as_of))))


def current_rows(dim: DataFrame, flag: str, end: str, as_of: str | None,
                 deleted: str = "is_deleted") -> DataFrame:
    """Current versions of a versioned dimension."""
    return dim.where(is_current(flag, end, as_of, deleted))


def current_site_status(lifecycle: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each store's current lifecycle rows (zero, one or several)."""
    return (current_rows(lifecycle, "site_status_current_flg", "site_status_end_date", as_of)
            .select(SITE_KEY, "site_status_code", "site_status_sde",
                    F.to_date("site_status_start_date").alias("site_status_start_date")))


def store_master(sites: DataFrame, lifecycle: DataFrame, site_type: DataFrame,
                 description: DataFrame, format_link: DataFrame, formats: DataFrame,
                 affiliation: DataFrame, surface: DataFrame, address: DataFrame,
                 since: str = DEFAULT_SINCE, as_of: str | None = None,
                 exclude_affiliations: Iterable[str] | None = None,
                 exclude_formats: Iterable[str] | None = None,
                 live_surfaces: bool = False) -> DataFrame:
    """Current attributes of every store open at some time since ``since``.

    Sites not deleted take their current type, description, format,
    affiliation and lifecycle rows, their floor areas and their current
    addresses; every match repeats the site.  Floor areas attach when their
    deleted flag is true or NULL (``live_surfaces`` attaches those not
    deleted instead).  Rows are deduplicated including the type code and the
    lifecycle status, which are then dropped, so rows can repeat.
    """
    key = [SITE_KEY]
    types = current_rows(site_type, "site_type_current_flg", "site_type_end_date", as_of) \
        .select(SITE_KEY, "site_type_code", "site_type_sde")
    descr = current_rows(description, "site_sde_current_flg", "site_sde_end_date", as_of) \
        .select(SITE_KEY, "site_sde")
    link = current_rows(format_link, "site_format_current_flg", "site_format_end_date", as_of) \
        .select(SITE_KEY, "site_format_unique_code")
    fmt = formats.select("site_format_unique_code", "site_format_code", "site_format_sde")
    affil = current_rows(affiliation, "affiliation_type_current_flg", "affiliation_type_end_date",
                         as_of).select(SITE_KEY, "affiliation_type_code")
    status = current_rows(lifecycle, "site_status_current_flg", "site_status_end_date", as_of) \
        .select(SITE_KEY, "site_status_code", "site_status_sde",
                F.to_date("site_status_start_date").alias("site_status_start_date"))
    surf_ok = not_true("is_deleted") if live_surfaces else not_false("is_deleted")
    surf = surface.where(surf_ok).select(SITE_KEY, "surface_code", "surface_value")
    addr = address.where(not_false("site_address_current_flg")).select(
        SITE_KEY, "site_address_zip_code", "site_address_city", "site_geo_coordinate_x_value",
        "site_geo_coordinate_y_value", "coordinate_type_code")

    base = (sites.where(not_true("site_del_flg"))
            .select(SITE_KEY, "site_code", "ctry_code",
                    key_token_or_null(SITE_KEY, 3).alias("site_type_key")))
    formatted = link.join(fmt, "site_format_unique_code", "left").drop("site_format_unique_code")
    joined = (base.join(types, key, "left").join(descr, key, "left")
              .join(formatted, key, "left").join(affil, key, "left")
              .join(status, key, "left").join(surf, key, "left").join(addr, key, "left"))
    if exclude_affiliations is not None:
        joined = joined.where(~F.col("affiliation_type_code").isin(list(exclude_affiliations)))
    if exclude_formats is not None:
        joined = joined.where(~F.col("site_format_code").isin(list(exclude_formats)))
    current = joined.select(
        *STORE_MASTER_COLUMNS[:4], "site_type_code", *STORE_MASTER_COLUMNS[4:],
        "site_status_code", "site_status_sde", "site_status_start_date").distinct()
    return (current.join(open_since(lifecycle, since), key, "left_semi")
            .select(*STORE_MASTER_COLUMNS))


def store_typology(sizes: DataFrame) -> DataFrame:
    """Distinct store size classes per offer level and site (NULL is a value)."""
    return sizes.select("country", "id_offer_format_box_size", "id_site", "id_box_size_grp",
                        "id_offer_class_lvl").distinct()
