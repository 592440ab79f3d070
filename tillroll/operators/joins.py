"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialise, scratch_dir

# Largest plan-time size estimate of a side that may be broadcast.  Catalyst's
# estimate is an upper bound for scans, filters and projections (it never
# shrinks on a filter), so a side under this bound is known to be small.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, without running it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    return estimated_bytes(df) <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast hint only when the plan's size estimate is under ``limit``.

    Above the bound the side is left to a shuffle join, which adaptive query
    execution may still turn into a broadcast once real sizes are known.
    """
    return F.broadcast(df) if is_small(df, limit) else df


# Rows from which a join key counts as hot, and the buckets a hot key is
# spread over.  At most (rows of the big side) / HOT_KEY_ROWS keys can be hot,
# so the hot-key list that is broadcast stays small: under a million keys
# even for ten trillion rows.
HOT_KEY_ROWS = 10_000_000
SALT_BUCKETS = 64


def salt_hot_keys(big: DataFrame, small: DataFrame, keys: list[str],
                  hot_rows: int = HOT_KEY_ROWS, buckets: int = SALT_BUCKETS,
                  ) -> tuple[DataFrame, DataFrame]:
    """Both sides of a shuffle join with a ``_salt`` column to join on too.

    Keys with at least ``hot_rows`` rows on the big side are hot: their big
    rows are spread over ``buckets`` salts by a hash of the whole row (so a
    recomputed task assigns the same salts), and their small rows are
    repeated once per salt.  Other keys get salt 0 on both sides.  Joining
    on ``keys`` plus ``_salt`` then pairs exactly the rows a join on ``keys``
    pairs, while no task receives more than a bucket's share of a hot key.
    """
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = F.broadcast(counts.where(F.col("_rows") >= hot_rows)
                      .select(*keys, F.lit(True).alias("_hot")))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, keys, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets)))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop("_hot"))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = (small.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(salts))
                    .drop("_hot"))
    return salted_big, salted_small


def dimension_join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "inner",
                   hot_rows: int = HOT_KEY_ROWS, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join a fact table to a dimension: a broadcast when the dimension is
    known to be small, otherwise a shuffle join whose hot keys are salted.

    The estimate of a joined dimension is the product of its inputs' sizes, so one
    that seems large is written once and judged by what it takes."""
    if not is_small(dim):
        dim = materialise(dim, f"{scratch_dir(dim.sparkSession)}/dimension")
    if is_small(dim, limit):
        return fact.join(F.broadcast(dim), keys, how)
    salted_fact, salted_dim = salt_hot_keys(fact, dim, keys, hot_rows)
    return salted_fact.join(salted_dim, [*keys, "_salt"], how).drop("_salt")
