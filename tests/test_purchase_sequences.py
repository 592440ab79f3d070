"""Purchase sequences against brute force, on baskets made up for the test."""

import random
from datetime import datetime, timedelta
from itertools import product

from tillroll.plans.purchase_sequences import frequent_sequences
from tillroll.workspace import scratch_dir


def test_sequences_equal_brute_force(spark):
    rng = random.Random(14)
    rows, histories = [], {}
    for client in range(40):
        for basket in range(rng.randint(1, 5)):
            time = datetime(2022, 1, 1) + timedelta(days=rng.randint(0, 6))  # some baskets at the same time
            codes = rng.sample("abcd", rng.randint(1, 3))
            rows += [("ES", str(client), f"{client}-{basket}", time + timedelta(hours=k), code) for k, code in enumerate(codes)]
            histories.setdefault(client, {}).setdefault(time, set()).update(codes)
    rows += [("ES", "none", "x", datetime(2022, 1, 1), None), ("ES", "-1", "y", datetime(2022, 1, 1), "a"), ("PT", "1", "z", datetime(2022, 1, 1), "a")]
    lines = spark.createDataFrame(rows + rows[:20], "country string, client_id string, transaction_id string, transaction_temps timestamp, prd_sku_code string")

    def follows(history, items):
        place = 0
        for _, codes in sorted(history.items()):
            place += place < len(items) and items[place] in codes
        return place == len(items)

    expected = {}
    for size in range(2, 6):
        for items in product("abcd", repeat=size):
            n = sum(follows(h, items) for h in histories.values())
            if n >= max(5, 0.05 * 41):
                expected["ES", items] = (n, n / 41)
    found = frequent_sequences(lines, ["ES", "PT", "HU"], f"{scratch_dir(spark)}/histories").collect()
    assert {(r.country, tuple(r["items"])): (r.customers, r.share) for r in found} == expected and len(found) == len(expected) > 20
