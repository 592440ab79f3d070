"""Linking local product hierarchies to the group hierarchy.

Each country codes its local hierarchy differently, so each has a rule that
says which part of a local row names a group hierarchy node
(``id_nom_lv1_cty``).  Both sides derive a text key first and then meet in an
equi-join on (country, key); a rule written as a join condition per country
would leave Spark only a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_date, code_suffix, col, key_token
from tillroll.functions.predicates import not_false
from tillroll.operators.joins import bounded_broadcast
from tillroll.rules import (
    COMPOSITE, DEFAULT_COUNTRIES, NUMERIC, SUFFIX, CountryRule, warn_unruled,
)

LOCAL_COLUMNS = tuple(f"nomenclature_lvl{i}_{p}" for i in range(1, 7) for p in ("code", "sde"))
GROUP_COLUMNS = tuple(f"{p}_nom_lv{i}_intl" for i in range(1, 7) for p in ("id", "ds"))
SCOPE_COLUMNS = ("country", "prd_sku_unique_code", *LOCAL_COLUMNS, *GROUP_COLUMNS)


def _rule_column(country: Column, countries: Iterable[CountryRule], values: dict[str, Column]) -> Column:
    out = None
    for rule in countries:
        if rule.hierarchy_rule is None:
            continue
        cond = country == F.lit(rule.code)
        v = values[rule.hierarchy_rule]
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return F.lit(None).cast("string") if out is None else out


def local_key(countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> Column:
    """Join key of a local hierarchy row under its country's rule."""
    numeric = F.col("nomenclature_lvl4_code").try_cast("long").cast("string")
    suffix = code_suffix("nomenclature_lvl6_code", 9)
    composite = F.concat(code_suffix("nomenclature_lvl2_code", 3),
                         code_suffix("nomenclature_lvl3_code", 3),
                         code_suffix("nomenclature_lvl4_code", 3))
    return _rule_column(F.col("country"), countries,
                        {NUMERIC: numeric, SUFFIX: suffix, COMPOSITE: composite})


def node_key(countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> Column:
    """Join key of a group hierarchy node under its country's rule."""
    node = F.col("id_nom_lv1_cty").cast("string")
    last9 = code_suffix("id_nom_lv1_cty", 9)
    return _rule_column(F.col("country"), countries,
                        {NUMERIC: node, SUFFIX: last9, COMPOSITE: last9})


def match_hierarchy(local: DataFrame, hierarchy: DataFrame,
                    countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                    hierarchy_columns: Iterable[str] = GROUP_COLUMNS) -> DataFrame:
    """Every pair of a local row and a group node that match under the rules.

    Countries without a rule match nothing.  Returns the local row's columns
    plus the requested hierarchy columns.
    """
    countries = tuple(countries)
    coded = [c.code for c in countries if c.hierarchy_rule is not None]
    lhs = (local.where(F.col("country").isin(coded))
           .withColumn("_key", local_key(countries)))
    wanted = [c for c in hierarchy_columns if c != "country"]
    rhs = (hierarchy.where(F.col("country").isin(coded))
           .select("country", node_key(countries).alias("_key"), *wanted))
    return lhs.join(bounded_broadcast(rhs), ["country", "_key"]).drop("_key")


def product_scope(local: DataFrame, hierarchy: DataFrame,
                  countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                  sector: str = "FMCG") -> DataFrame:
    """Current local hierarchy rows matched to group nodes of one sector.

    Distinct over the SKU, its local levels and its group levels: a SKU keeps
    several rows when any of these differ.
    """
    countries = tuple(countries)
    warn_unruled(countries, "hierarchy_rule", "product scope")
    current = local.where(not_false("nomenclature_current_flg"))
    nodes = hierarchy.where(F.col("ds_nom_lv6_intl") == F.lit(sector))
    return match_hierarchy(current, nodes, countries).select(*SCOPE_COLUMNS).distinct()


def local_to_group(local: DataFrame, hierarchy: DataFrame,
                   countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """All rule matches between local rows and group nodes, repeats kept."""
    extra = ("sid_country", "sid_nom_cty", "id_nom_lv1_cty", "id_nom_lv6_intl", "ds_nom_lv6_intl")
    return (match_hierarchy(local, hierarchy, countries, extra)
            .select("country", "prd_sku_unique_code", "nomenclature_current_flg", *extra))


def unmatched_local(local: DataFrame, hierarchy: DataFrame,
                    countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Current local rows of countries with a rule that match no group node."""
    countries = tuple(countries)
    coded = [c.code for c in countries if c.hierarchy_rule is not None]
    lhs = (local.where(F.col("country").isin(coded) & not_false("nomenclature_current_flg"))
           .withColumn("_key", local_key(countries)))
    rhs = (hierarchy.where(F.col("country").isin(coded))
           .select("country", node_key(countries).alias("_key")).distinct())
    return (lhs.join(bounded_broadcast(rhs), ["country", "_key"], "left_anti")
            .groupBy("country", "prd_sku_unique_code")
            .agg(F.count(F.lit(1)).alias("local_rows")))


def multi_row_scope(scope: DataFrame) -> DataFrame:
    """SKUs on two or more scope rows, which multiply their basket line sums."""
    return (scope.groupBy("country", "prd_sku_unique_code")
            .agg(F.count(F.lit(1)).alias("scope_rows"))
            .where(F.col("scope_rows") >= 2))


def active_items(items: DataFrame, as_of: str | None = None) -> DataFrame:
    """Distinct items never discontinued, or discontinued on or after ``as_of``."""
    end = F.col("item_discontinuation_date")
    return (items.where(end.isNull() | (F.to_date(end) >= as_of_date(as_of)))
            .select("country", "prd_item_code", "prd_item_unique_code", "prd_sku_unique_code").distinct())


def active_item_scope(scope: DataFrame, items: DataFrame, skus: DataFrame,
                      as_of: str | None = None) -> DataFrame:
    """The scope extended with each SKU's active items.

    Items, SKUs and scope meet on country and SKU key.  A SKU without an
    active item drops out; one with several active items gives several rows.
    """
    live = active_items(items, as_of).select(
        "country", F.col("prd_item_code").alias("product_id"), "prd_item_unique_code", "prd_sku_unique_code")
    codes = skus.select("country", "prd_sku_unique_code", "prd_sku_code").distinct()
    keys = ["country", "prd_sku_unique_code"]
    return (scope.join(live, keys).join(codes, keys)
            .select(*SCOPE_COLUMNS, "product_id", "prd_item_unique_code", "prd_sku_code")
            .distinct())


def repaired_sku_key(key: str | Column, created: str | Column, integrated: str | Column,
                     old_tag: str, new_tag: str) -> Column:
    """An item's SKU key rewritten to the SKU table's form.

    Three replacements of every occurrence, in order: the old source tag by
    the new one; the key's token 3 by its integer value without leading
    zeros (a token that is not an integer is an error); the creation date
    text by the integration date text.
    """
    token = key_token(key, 3)
    step1 = F.replace(col(key), F.lit(old_tag), F.lit(new_tag))
    step2 = F.replace(step1, token, token.cast("long").cast("string"))
    return F.replace(step2, col(created).cast("string"), col(integrated).cast("string"))


def repaired_item_skus(items: DataFrame, skus: DataFrame, old_tag: str, new_tag: str,
                       as_of: str | None = None) -> DataFrame:
    """Active items matched to SKUs through their repaired SKU keys."""
    end = F.col("item_discontinuation_date")
    live = (items.where(end.isNull() | (F.to_date(end) >= as_of_date(as_of)))
            .select("prd_item_code", "prd_item_unique_code",
                    F.col("prd_sku_unique_code").alias("item_sku_unique_code"),
                    "item_creation_date", "item_int_date").distinct())
    repaired = live.select(
        "prd_item_code", "prd_item_unique_code", "item_sku_unique_code",
        repaired_sku_key("item_sku_unique_code", "item_creation_date", "item_int_date",
                         old_tag, new_tag).alias("repaired_sku_unique_code"))
    codes = skus.select(F.col("prd_sku_unique_code").alias("repaired_sku_unique_code"),
                        "prd_sku_code")
    return repaired.join(codes, "repaired_sku_unique_code").select(
        "prd_item_code", "prd_item_unique_code", "item_sku_unique_code",
        "repaired_sku_unique_code", "prd_sku_code")
