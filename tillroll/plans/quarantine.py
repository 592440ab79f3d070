"""Setting unusable till lines aside before basket lines are built from the others."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.rules import DEFAULT_COUNTRIES, CountryRule
from tillroll.sources.sinks import replace_table
from tillroll.workspace import materialise, scratch_dir

BAD_KEY, NO_BASKET, SOUND = "bad key", "no basket", "sound"
# Tokens up to the SKU code in a SKU key.
_SKU_TOKENS = 4


def has_bad_key(countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> Column:
    """Whether a till line's SKU key or item key lacks a token that basket lines read."""
    def tokens(key: str) -> Column:
        return F.coalesce(F.size(F.split(key, "_", -1)), F.lit(0))

    needed = F.lit(0)
    for rule in countries:
        if rule.item_token is not None:
            needed = F.when(F.col("country") == rule.code, rule.item_token + 1).otherwise(needed)
    return (tokens("prd_sku_unique_code") < _SKU_TOKENS) | (tokens("prd_item_unique_code") < needed)


def judge_lines(detail: DataFrame, header: DataFrame, countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Every till line with its outcome: the first that applies of a bad key, no basket header, and sound.

    Baskets without a header are found by their keys alone and written once. They are few as a rule, so
    the whole lines needn't be shuffled to meet them.
    """
    basket = ["country", "basket_unique_code"]
    lost = detail.select(*basket).na.drop().distinct().join(header.select(*basket), basket, "left_anti")
    lost = materialise(lost, f"{scratch_dir(detail.sparkSession)}/lost").withColumn("_lost", F.lit(True))
    no_basket = F.col("_lost") | F.col("country").isNull() | F.col("basket_unique_code").isNull()
    outcome = F.when(has_bad_key(countries), BAD_KEY).when(no_basket, NO_BASKET).otherwise(SOUND)
    return detail.join(lost, basket, "left").select(*[F.col(f"`{c}`") for c in detail.columns], outcome.alias("outcome"))


def quarantine_lines(detail: DataFrame, header: DataFrame, clean_path: str, quarantine_path: str,
                     countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Replace the clean table by the sound till lines and the quarantine by the others, with their outcome.

    Both tables are partitioned by country.  Returns lines and turnover per country and outcome, read from the tables.
    """
    spark = detail.sparkSession
    # Judged once for both tables.
    judged = materialise(judge_lines(detail, header, countries), f"{scratch_dir(spark)}/judged")
    replace_table(judged.where(F.col("outcome") == SOUND).drop("outcome"), clean_path, ["country"])
    replace_table(judged.where(F.col("outcome") != SOUND), quarantine_path, ["country"])
    clean = spark.read.schema(detail.schema).parquet(clean_path).withColumn("outcome", F.lit(SOUND))
    aside = spark.read.schema(judged.schema).parquet(quarantine_path)
    return (clean.unionByName(aside).groupBy("country", "outcome")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("final_amt_w_disc_wo_tax").alias("caht")))
