"""Approximate aggregates for cheap dashboards at scale.

Both use mergeable sketches that Spark combines partially on each input
partition, so a heavy merchant or spending pattern never gathers its rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketch as a power of two: 14 bits give a
# standard error below 1% and exact counts for small merchants.
DISTINCT_BITS = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_merchant_unique_users(tx: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Per exact merchant: exact row count and estimated distinct holders."""
    return tx.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)), F.lit(1)).cast("bigint").alias(
            "approx_unique_users"
        ),
    )


def approx_amount_quantiles(
    tx: DataFrame, profiles: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per spending pattern (NULL for holders without a profile or with a
    NULL pattern): exact count of amounts and approximate p50, p90, p99."""
    pattern = profiles.select("user_id", "spending_pattern")
    joined = tx.select("user_id", "amount").join(pattern, "user_id", "left")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("spending_pattern").agg(F.count("amount").alias("transactions"), q.alias("_q")).select(
        "spending_pattern",
        "transactions",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
