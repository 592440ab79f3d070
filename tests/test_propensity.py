"""Segment propensity on customers built here, whose segment follows from
their behaviour: the model must rank held-out customers well and score every
identified customer once per target."""

import random
from datetime import date, timedelta

from tillroll.plans.propensity import TARGETS, segment_propensity

LINE_SCHEMA = ("country string, transaction_id string, prd_sku_code string, client_id string, "
               "store_id string, transaction_date date, caht double, uvc double, "
               "flag_promotion int")
SEGMENT_SCHEMA = ("country string, client_id string, segmentation_desc string, segment_desc string, "
                  "cust_segmentation_validity_start_date date, cust_segmentation_validity_end_date date")


def build(spark, customers=600, seed=3):
    rng = random.Random(seed)
    lines, segments = [], []
    end = date(2022, 12, 31)
    for c in range(customers):
        country = ("ES", "PT", "RO")[c % 3]
        client = f"c{c}"
        churner = rng.random() < 0.4
        sensitive = rng.random() < 0.5
        last = end - timedelta(days=rng.randrange(200, 360) if churner else rng.randrange(0, 40))
        for b in range(rng.randrange(1, 4) if churner else rng.randrange(6, 15)):
            day = last - timedelta(days=7 * b)
            for i in range(rng.randrange(1, 5)):
                promo = 1 if rng.random() < (0.8 if sensitive else 0.1) else 0
                lines.append((country, f"{client}_{b}", f"S{rng.randrange(30)}", client,
                               f"st{c % 4}", day, round(rng.uniform(1, 20), 2), 1.0, promo))
        if c % 10:  # one customer in ten has no published segment
            segments.append((country, client, "CHURN", "High" if churner else
                             rng.choice(["Low", "Medium"]), date(2022, 1, 1), None))
            # Everybody was at risk once; that is over.
            segments.append((country, client, "CHURN", "High", date(2020, 1, 1), date(2021, 12, 31)))
            segments.append((country, client, "PRICE_SENSITIVITY",
                             rng.choice(["Sensitive", "Very sensitive"]) if sensitive
                             else rng.choice(["Insensitive", "Neutral"]), date(2022, 1, 1), None))
    # Anonymous baskets are never scored.
    lines.append(("ES", "anon_1", "S1", "-1", "st0", end, 5.0, 1.0, 0))
    return (spark.createDataFrame(lines, LINE_SCHEMA),
            spark.createDataFrame(segments, SEGMENT_SCHEMA), customers)


def test_propensity_ranks_held_out_customers(spark, tmp_path):
    lines, segments, customers = build(spark)
    scores = segment_propensity(lines, segments, "2023-01-01", str(tmp_path / "features"))
    rows = scores.collect()
    assert len(rows) == customers * len(TARGETS)
    assert all(r["client_id"] != "-1" for r in rows)
    assert {(r["client_id"], r["target"]) for r in rows}.__len__() == len(rows)
    for target in TARGETS:
        mine = [r for r in rows if r["target"] == target.name]
        assert mine[0]["holdout_auc"] > 0.85, target.name
        assert all(0.0 <= r["probability"] <= 1.0 for r in mine)
        assert any(r["held_out"] and r["label"] is not None for r in mine)
        assert any(r["label"] is None for r in mine)


def test_target_without_members_scores_null(spark, tmp_path):
    lines, segments, customers = build(spark, customers=90)
    churn_only = segments.where("segmentation_desc = 'CHURN'")
    rows = segment_propensity(lines, churn_only, "2023-01-01", str(tmp_path / "f")).collect()
    assert len(rows) == customers * len(TARGETS)
    price = [r for r in rows if r["target"] == "price_sensitivity"]
    assert price and all(r["probability"] is None and r["holdout_auc"] is None for r in price)
    churn = [r for r in rows if r["target"] == "churn"]
    assert all(r["probability"] is not None for r in churn)
