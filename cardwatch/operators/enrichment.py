"""Serving-time enrichment for rule scoring.

New transactions get the holder's profile fields, the holder's statistics
over stored history, the holder's history at the same merchant, calendar
fields and the amount ratio.  History is summed up before it meets the new
rows, so a busy holder sends a few sums over the network, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import serving_amount_ratio
from cardwatch.functions.calendar import MICROS_PER_DAY
from cardwatch.operators.feature_store import fill_numeric_nulls
from cardwatch.operators.features import calendar_features

HISTORY_STAT_COLUMNS = (
    "transactions_last_30days",
    "avg_amount_last_30days",
    "max_amount_last_30days",
    "total_amount_last_30days",
    "card_not_present_last_30days",
)

ENRICHED_COLUMNS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "merchant",
    "location",
    "card_present",
    "card_type",
    "risk_score",
    "spending_pattern",
    *HISTORY_STAT_COLUMNS,
    "user_merchant_txn_count",
    "user_merchant_avg_amount",
    "user_merchant_max_amount",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "amount_vs_avg_ratio",
)


def _avg(amount: str = "amount") -> Column:
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))


def user_history_stats(history: DataFrame) -> DataFrame:
    """Per holder over all of ``history`` (the ``_last_30days`` names are
    kept for the scorer; put :func:`history_lookback` in front for a real
    30-day window)."""
    return history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions_last_30days"),
        _avg().alias("avg_amount_last_30days"),
        F.max("amount").cast("double").alias("max_amount_last_30days"),
        F.sum("amount").cast("double").alias("total_amount_last_30days"),
        F.count_if(F.col("card_present") == F.lit(False)).alias("card_not_present_last_30days"),
    )


def history_lookback(history: DataFrame, as_of: Column | None = None, days: int = 30) -> DataFrame:
    """Rows with timestamp in ``[as_of - days, as_of]``, both ends inclusive.

    ``as_of`` defaults to the greatest timestamp of ``history``, found by a
    one-row aggregate joined to every row.
    """
    ts_us = F.unix_micros("timestamp")
    if as_of is None:
        latest = history.agg(F.max(ts_us).alias("_as_of"))
        scoped = history.crossJoin(F.broadcast(latest))
        bound = F.col("_as_of")
    else:
        scoped = history
        bound = F.unix_micros(as_of)
    kept = scoped.filter((ts_us <= bound) & (ts_us >= bound - F.lit(days * MICROS_PER_DAY)))
    return kept.drop("_as_of") if as_of is None else kept


def user_merchant_history(history: DataFrame) -> DataFrame:
    """Per holder and non-NULL merchant: count, mean and max amount."""
    return (
        history.filter(F.col("merchant").isNotNull())
        .groupBy("user_id", "merchant")
        .agg(
            F.count(F.lit(1)).alias("user_merchant_txn_count"),
            _avg().alias("user_merchant_avg_amount"),
            F.max("amount").cast("double").alias("user_merchant_max_amount"),
        )
    )


def enrich_transactions(new: DataFrame, history: DataFrame, profiles: DataFrame) -> DataFrame:
    """One enriched row per new row (left joins only, each right side unique
    on its key).  NULL numeric columns other than ``amount`` become 0."""
    prof = profiles.select("user_id", "risk_score", "spending_pattern")
    enriched = (
        new.join(prof, "user_id", "left")
        .join(user_history_stats(history), "user_id", "left")
        .join(user_merchant_history(history), ["user_id", "merchant"], "left")
    )
    enriched = calendar_features(enriched).withColumn(
        "amount_vs_avg_ratio", serving_amount_ratio("amount", "avg_amount_last_30days")
    )
    filled = fill_numeric_nulls(enriched.select(*ENRICHED_COLUMNS), tuple(c for c in ENRICHED_COLUMNS if c != "amount"))
    return filled
