"""Suggesting group hierarchy nodes for SKUs by the words of their labels.

An inverted index holds each word, and each two neighbouring words, of the nodes' labels,
weighted by how few of the country's nodes have them.  SKUs that share a local hierarchy
branch share its labels, so each branch is looked up once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import not_false
from tillroll.operators.hierarchy import local_to_group
from tillroll.rules import DEFAULT_COUNTRIES, CountryRule

LOCAL_LABELS = tuple(f"nomenclature_lvl{i}_sde" for i in range(1, 7))
NODE_LABELS = tuple(f"ds_nom_lv{i}_cty" for i in range(1, 5))


def label_terms(labels: Iterable[str]) -> Column:
    """The distinct words of all labels and the pairs of neighbouring words in one label."""
    def terms(label: str) -> Column:
        words = F.filter(F.split(F.lower(F.coalesce(label, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
        return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))

    return F.array_distinct(F.concat(*[terms(label) for label in labels]))


def node_index(hierarchy: DataFrame) -> DataFrame:
    """country, term, id_nom_lv1_cty and weight: the terms that tell a country's nodes apart.

    A term of all nodes has no weight and is left out.
    """
    node = ["country", "id_nom_lv1_cty"]
    terms = hierarchy.select(*node, F.explode(label_terms(NODE_LABELS)).alias("term")).distinct()
    nodes = hierarchy.select(*node).distinct().groupBy("country").agg(F.count("id_nom_lv1_cty").alias("nodes"))
    known = terms.groupBy("country", "term").agg(F.count("id_nom_lv1_cty").alias("used"))
    weights = known.join(nodes, "country").select("country", "term", F.log(F.col("nodes") / F.col("used")).alias("weight"))
    return terms.join(weights.where("weight > 0"), ["country", "term"])


def suggest_nodes(local: DataFrame, hierarchy: DataFrame, countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                  top: int = 5) -> DataFrame:
    """Up to ``top`` group nodes for each SKU with a current local row in a country with a rule.

    Nodes rank by the summed weights of the terms that they share with the SKU's labels, then
    by their code; a node that shares none isn't suggested.  ``matched`` tells
    whether the SKU's codes match a node already.  They have no part in the ranking.
    """
    countries = tuple(countries)
    ruled = [c.code for c in countries if c.hierarchy_rule is not None]
    current = local.where(F.col("country").isin(ruled) & not_false("nomenclature_current_flg"))
    sku = ["country", "prd_sku_unique_code"]
    # The terms of all of a SKU's current rows, as one text: equal for all SKUs of a branch.
    labelled = (current.groupBy(*sku).agg(F.flatten(F.collect_set(label_terms(LOCAL_LABELS))).alias("terms"))
                .withColumn("terms", F.array_sort(F.array_distinct("terms"))).withColumn("branch", F.sha2(F.to_json("terms"), 256)))
    branches = labelled.groupBy("country", "branch").agg(F.first("terms").alias("terms"))
    scored = (branches.select("country", "branch", F.explode("terms").alias("term")).join(node_index(hierarchy), ["country", "term"])
              .groupBy("country", "branch", "id_nom_lv1_cty").agg(F.sum(F.round("weight", 9)).alias("score")))
    best = Window.partitionBy("country", "branch").orderBy(F.round("score", 6).desc(), "id_nom_lv1_cty")
    found = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    matched = (local_to_group(current, hierarchy, countries).select(*sku).distinct().withColumn("matched", F.lit(True)))
    return (labelled.select(*sku, "branch").join(found, ["country", "branch"]).join(matched, sku, "left")
            .select(*sku, F.coalesce("matched", F.lit(False)).alias("matched"), "rank", "id_nom_lv1_cty"))
