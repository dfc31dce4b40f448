"""Rule scoring of transactions.

Two scorers exist: the plain first-match rules, which look at one row, and
the additive rules, which compare the amount with the holder's history
mean.  Both produce the unified scored schema: the eight message fields,
``score``, ``is_fraud`` and ``reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import (
    additive_score,
    classify_score,
    first_match_reason,
    first_match_score,
)
from cardwatch.functions.rules import HIGH_AMOUNT, RATIO_LIMIT
from cardwatch.schemas import SCORED_COLUMNS


def rule_score_reason(tx: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``score``, ``reason`` and ``is_fraud`` from the plain rules."""
    return tx.withColumns(
        {
            "score": first_match_score(),
            "reason": first_match_reason(),
        }
    ).withColumn("is_fraud", classify_score("score", threshold))


def filter_alerts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows scored strictly above ``threshold``; NULL scores drop out."""
    return scored.filter(F.col("score") > F.lit(threshold))


def holder_amount_totals(history: DataFrame) -> DataFrame:
    """Per holder: number and exact sum of non-NULL amounts.

    The aggregate is computed partially on each input partition before the
    shuffle, so a holder with a third of all rows costs one row per
    partition on the network.
    """
    return history.groupBy("user_id").agg(
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("amount_sum"),
    )


def ratio_exceeds(limit: float = RATIO_LIMIT):
    """``amount / (amount_sum / amount_count) > limit``, decided exactly.

    The comparison is made on decimals (amount * count against limit * sum,
    with the sign of the sum) so no rounding can move a row across the
    limit.  A zero or missing mean gives ratio 1.0, which never exceeds it.
    """
    lhs = F.col("amount") * F.col("amount_count")
    rhs = F.lit(limit) * F.col("amount_sum")
    return (
        F.when(F.col("amount_sum") > 0, lhs > rhs)
        .when(F.col("amount_sum") < 0, lhs < rhs)
        .otherwise(F.lit(False))
    )


def with_history_ratio(tx: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach ``hist_avg`` and ``ratio`` (amount over it, 1.0 when it is NULL
    or 0) from per-holder totals; a left join, so no row is lost."""
    joined = tx.join(totals, "user_id", "left")
    hist_avg = F.try_divide(F.col("amount_sum").cast("double"), F.col("amount_count").cast("double"))
    return joined.withColumn("hist_avg", hist_avg).withColumn(
        "ratio",
        F.when(F.col("hist_avg").isNull() | (F.col("hist_avg") == 0), F.lit(1.0)).otherwise(
            F.col("amount").cast("double") / F.col("hist_avg")
        ),
    )


def additive_rescore(tx: DataFrame, history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scores ``tx`` with the additive rules against ``history``'s means.

    Returns the unified scored schema plus ``hist_avg`` and ``ratio``.
    """
    rated = with_history_ratio(tx, holder_amount_totals(history))
    high = F.col("amount") > F.lit(HIGH_AMOUNT)
    return rated.withColumn("score", additive_score(high, ratio_exceeds())).withColumns(
        {
            "is_fraud": classify_score("score", threshold),
            "reason": F.lit(None).cast("string"),
        }
    )


def scored_columns(scored: DataFrame) -> DataFrame:
    """Project to the unified scored schema."""
    return scored.select(*SCORED_COLUMNS)
