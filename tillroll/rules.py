"""Country rules held as configuration.

Each country of the extract has a result-table suffix, the market codes of
its monthly sales mart, the position of the product code inside its till
item keys, the basket status codes that count as a completed sale, and the
rule that links its local product hierarchy to the group hierarchy.  Jobs
take these rules as an argument so that a caller can add or change a country
without touching code.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

log = logging.getLogger(__name__)

# Rules that link a local hierarchy row to a group hierarchy node.
NUMERIC = "numeric"      # level-4 code, read as an integer, equals the node
SUFFIX = "suffix"        # last 9 characters of level-6 code equal the node's
COMPOSITE = "composite"  # last 3 characters of levels 2, 3, 4 equal the node's last 9


@dataclass(frozen=True)
class CountryRule:
    code: str
    suffix: str
    markets: tuple[str, ...]
    item_token: int | None = None
    valid_statuses: tuple[str, ...] = ()
    hierarchy_rule: str | None = None


# The six countries of a run, in the order they are processed.
DEFAULT_COUNTRIES: tuple[CountryRule, ...] = (
    CountryRule("FR", "fra", ("FR_GPS", "FS_GPS")),
    CountryRule("ES", "esp", ("ES_GPS",), 3, ("1",), NUMERIC),
    CountryRule("PT", "prt", ("PT_GPS",), 3, ("1", "3", "4", "5", "7", "8", "9"), NUMERIC),
    CountryRule("RO", "rou", ("RO_GPS",), 2, ("1", "2"), COMPOSITE),
    CountryRule("PL", "pol", ("PL_GPS",), 2, ("1", "9"), COMPOSITE),
    CountryRule("HU", "hun", ("HU_GPS",), 1, ("Valid",), SUFFIX),
)

# Markets whose amounts are in a currency other than the euro, and that currency.
MARKET_CURRENCY: dict[str, str] = {
    "RO_GPS": "RON",
    "PL_GPS": "PLN",
    "HU_GPS": "HUF",
    "RU_GPS": "RUB",
    "RS_GPS": "RUB",
    "UA_GPS": "UAH",
}

# First day counted by every job; earlier history is ignored.
DEFAULT_SINCE = "2021-01-01"

# Group level-4 categories (grocery) kept by the purchasing report.
PURCHASING_CATEGORIES: tuple[int, ...] = (248, 250, 8232, 8327)

# Group level-6 code kept by the product margin table.
MARGIN_SECTOR_CODE = "000004"

# Group level-6 label of fast-moving consumer goods, kept by the product scope.
FMCG_LABEL = "FMCG"

# Customer segmentation types published by the segments job.
SEGMENT_TYPES: tuple[str, ...] = (
    "RFMR", "RFMR_WEB", "RFMR_360", "CHURN", "PRICE_SENSITIVITY", "LIFESTAGE_LIGHT",
)

# Stand-in code for a basket without a loyalty card.
ANONYMOUS_CLIENT = "-1"

# Result families written per country; by name they hold the product margin,
# the FMCG scope, the basket lines, the customer segments, the store master
# and the store size classes.
FAMILIES: tuple[str, ...] = (
    "marge", "nom_FMCG", "transaction", "segmentation", "sites", "magasins_typologie",
)


def all_markets(countries: tuple[CountryRule, ...] = DEFAULT_COUNTRIES) -> tuple[str, ...]:
    return tuple(m for c in countries for m in c.markets)


def country(code: str, countries: tuple[CountryRule, ...] = DEFAULT_COUNTRIES) -> CountryRule:
    for c in countries:
        if c.code == code:
            return c
    raise KeyError(f"no rule for country {code!r}")


def warn_unruled(countries: Iterable[CountryRule], attribute: str, result: str) -> None:
    """Log the countries that lack a rule, so that their empty share of a
    result is not mistaken for missing data."""
    missing = [c.code for c in countries if not getattr(c, attribute)]
    if missing:
        log.warning("%s: no %s for %s, so their rows are empty", result,
                    attribute.replace("_", " "), ", ".join(missing))
