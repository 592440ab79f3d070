"""Segment propensity: learn from basket behaviour which identified customers
belong to a churn or price-sensitivity segment, and score every customer.

Published segment memberships give the labels of the customers that have
them; behaviour features come from basket lines.  Everything is per
(country, customer), so features, labels and scores are joined on that key
and the anonymous customer never forms a group.  The model is Spark ML's
logistic regression, whose gradient is summed across partitions with a tree
aggregation, so training scales with the number of executors and only the
coefficient vector reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start
from tillroll.operators.baskets import identified
from tillroll.workspace import materialise


@dataclass(frozen=True)
class Target:
    """A segment type to predict and the segment labels counted as positive."""
    name: str
    segmentation: str
    positive: tuple[str, ...]


# Churn risk and price sensitivity, as published by the segmentation job.
TARGETS: tuple[Target, ...] = (
    Target("churn", "CHURN", ("High",)),
    Target("price_sensitivity", "PRICE_SENSITIVITY", ("Sensitive", "Very sensitive")),
)

FEATURES = (
    "recency_days", "log_baskets", "log_turnover", "log_basket_value", "units_per_basket",
    "promo_share", "log_skus", "stores", "active_months", "tenure_days",
)

SCORE_COLUMNS = (
    "country", "client_id", "target", "probability", "predicted", "label", "held_out",
    "holdout_auc",
)


def behaviour_features(lines: DataFrame, as_of: str) -> DataFrame:
    """Per identified customer and country: recency, frequency, value, basket
    size, promotion share, breadth of range and of stores, and tenure, from
    lines sold before ``as_of``.  Skewed counts and sums enter as logarithms."""
    day = F.lit(as_of).cast("date")
    per_customer = (identified(lines).where(F.col("transaction_date") < day)
                    .groupBy("country", "client_id")
                    .agg(F.max("transaction_date").alias("last_date"),
                         F.min("transaction_date").alias("first_date"),
                         F.countDistinct("transaction_id").alias("baskets"),
                         F.sum("caht").alias("turnover"),
                         F.sum("uvc").alias("units"),
                         F.sum(F.when(F.col("flag_promotion") == 1, F.col("caht"))).alias("promo"),
                         F.countDistinct("prd_sku_code").alias("skus"),
                         F.countDistinct("store_id").alias("stores"),
                         F.countDistinct(month_start("transaction_date")).alias("active_months")))
    turnover = F.coalesce(F.col("turnover"), F.lit(0.0))
    return per_customer.select(
        "country", "client_id",
        F.datediff(day, "last_date").cast("double").alias("recency_days"),
        F.log1p("baskets").alias("log_baskets"),
        F.log1p(F.greatest(turnover, F.lit(0.0))).alias("log_turnover"),
        F.log1p(F.greatest(turnover / F.col("baskets"), F.lit(0.0))).alias("log_basket_value"),
        (F.coalesce(F.col("units"), F.lit(0.0)) / F.col("baskets")).alias("units_per_basket"),
        F.coalesce(F.try_divide(F.coalesce(F.col("promo"), F.lit(0.0)), F.col("turnover")),
                   F.lit(0.0)).alias("promo_share"),
        F.log1p("skus").alias("log_skus"),
        F.col("stores").cast("double").alias("stores"),
        F.col("active_months").cast("double").alias("active_months"),
        F.datediff("last_date", "first_date").cast("double").alias("tenure_days"))


def segment_labels(segments: DataFrame, target: Target, as_of: str) -> DataFrame:
    """1 for customers holding a positive segment of the target's type on
    ``as_of``, 0 for that day's other members of that type; customers outside
    the type stay unlabelled."""
    day, end = F.lit(as_of).cast("date"), F.col("cust_segmentation_validity_end_date")
    return (segments.where((F.col("segmentation_desc") == target.segmentation)
                           & F.col("client_id").isNotNull()
                           & (F.col("cust_segmentation_validity_start_date") <= day)
                           & (end.isNull() | (end >= day)))
            .groupBy("country", "client_id")
            .agg(F.max(F.col("segment_desc").isin(list(target.positive)).cast("int"))
                 .cast("double").alias("label")))


def holdout_flag(customer: str = "client_id", share: int = 5) -> F.Column:
    """A stable one-in-``share`` held-out set chosen by customer hash."""
    return F.pmod(F.xxhash64(F.col(customer)), F.lit(share)) == 0


def _pipeline(reg: float) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="country", outputCol="country_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_ix"], outputCols=["country_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled", "country_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=100),
    ])


def score_target(features: DataFrame, segments: DataFrame, target: Target, as_of: str,
                 reg: float = 0.01) -> DataFrame:
    """Fit one target on the customers labelled on ``as_of`` outside the held-out set and
    score every customer, with the area under ROC on the held-out set (NULL
    when no held-out customer is labelled; NULL scores when none is labelled
    for training)."""
    labels = segment_labels(segments, target, as_of)
    labelled = (features.join(labels, ["country", "client_id"], "left")
                .withColumn("held_out", holdout_flag()))
    train = labelled.where(F.col("label").isNotNull() & ~F.col("held_out"))
    if train.isEmpty():
        # Nobody to learn from: every customer is scored NULL.
        scored = labelled.withColumn("probability", F.lit(None).cast("double"))
        auc = None
    else:
        model = _pipeline(reg).fit(train)
        prepared = PipelineModel(model.stages[:-1]).transform(labelled)
        scored = prepared.withColumn("probability", _probability(model.stages[-1], "features"))
        test = scored.where(F.col("label").isNotNull() & F.col("held_out"))
        auc = None if test.isEmpty() else float(BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label",
            metricName="areaUnderROC").evaluate(test))
    return scored.select(
        "country", "client_id", F.lit(target.name).alias("target"), "probability",
        (F.col("probability") > 0.5).cast("int").alias("predicted"),
        F.col("label").cast("int").alias("label"), "held_out",
        F.lit(auc).cast("double").alias("holdout_auc"))


def _probability(model, features: str) -> F.Column:
    """The fitted model's probability of the positive class, as a column
    expression over the feature vector (the logistic of its linear score).

    Scoring this way ships only the coefficients to executors, never the
    fitted model object with its training summary.
    """
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    terms = F.zip_with(vector_to_array(features), weights, lambda x, w: x * w)
    score = F.aggregate(terms, F.lit(float(model.intercept)), lambda acc, t: acc + t)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def segment_propensity(lines: DataFrame, segments: DataFrame, as_of: str,
                       features_path: str | None = None,
                       targets: tuple[Target, ...] = TARGETS, reg: float = 0.01) -> DataFrame:
    """Churn and price-sensitivity scores of every identified customer.

    Training passes over the features many times; with ``features_path``
    (a folder on shared storage) the per-customer features are written there
    once, so the passes read that table instead of recomputing basket lines.
    """
    features = behaviour_features(lines, as_of)
    if features_path is not None:
        features = materialise(features, features_path)
    out = [score_target(features, segments, t, as_of, reg) for t in targets]
    union = out[0]
    for df in out[1:]:
        union = union.unionByName(df)
    return union.select(*SCORE_COLUMNS)
