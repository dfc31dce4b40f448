"""Analyst review actions and the review queue.

Review rows are matched to transactions by exact id.  The latest review of
a transaction has the greatest ``reviewed_at`` (ties: greatest
``review_id``); its verdict is that of the latest *decided* review.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import age_in_days, utc_date
from cardwatch.operators.scoring import filter_alerts


def latest_review_per_transaction(reviews: DataFrame) -> DataFrame:
    """One row per reviewed transaction id with its current review state."""
    latest = F.max(F.struct("reviewed_at", "review_id", "reviewer", "review_notes"))
    return reviews.groupBy("transaction_id").agg(
        latest.alias("_l"), _deciding().alias("_d"), F.count(F.lit(1)).alias("review_count")
    ).select(
        "transaction_id",
        F.col("_l.review_id").alias("review_id"),
        F.col("_l.reviewed_at").alias("reviewed_at"),
        F.col("_l.reviewer").alias("reviewer"),
        F.col("_l.review_notes").alias("review_notes"),
        F.col("_d.is_confirmed_fraud").alias("verdict"),
        "review_count",
    )


def _deciding() -> Column:
    """Of grouped reviews, the latest one with a verdict."""
    return F.max(
        F.when(F.col("is_confirmed_fraud").isNotNull(), F.struct("reviewed_at", "review_id", "is_confirmed_fraud"))
    )


def with_verdicts(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Transactions with the verdict of their latest decided review as
    ``is_confirmed_fraud`` and that review's id as ``verdict_review_id``.  Those
    without one keep what they have."""
    verdicts = reviews.groupBy("transaction_id").agg(_deciding().alias("_d")).where("_d IS NOT NULL")
    judged = history.join(verdicts, "transaction_id", "left")
    confirmed = F.coalesce(F.col("_d.is_confirmed_fraud"), F.col("is_confirmed_fraud"))
    return judged.withColumn("is_confirmed_fraud", confirmed).select(
        *history.columns, F.col("_d.review_id").alias("verdict_review_id")
    )


def verdicts_without_transaction(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Decided reviews whose exact transaction id isn't in ``history``."""
    decided = reviews.where(F.col("is_confirmed_fraud").isNotNull())
    return decided.join(history.select("transaction_id"), "transaction_id", "left_anti").select(*reviews.columns)


def review_queue(scored: DataFrame, latest_reviews: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rule-flagged transactions with their score, whether any review
    matched, and the latest review's notes."""
    flagged = filter_alerts(scored, threshold)
    state = latest_reviews.select("transaction_id", "review_notes", "verdict", "review_count")
    return flagged.join(state, "transaction_id", "left").select(
        "transaction_id",
        F.col("review_count").isNotNull().alias("is_reviewed"),
        "timestamp",
        "user_id",
        "merchant",
        "location",
        "amount",
        "card_type",
        "card_present",
        F.col("score").alias("fraud_score"),
        "review_notes",
        "verdict",
        F.coalesce(F.col("review_count"), F.lit(0)).alias("review_count"),
    )


REVIEW_QUEUE_COLUMNS = (
    "transaction_id",
    "is_reviewed",
    "timestamp",
    "user_id",
    "merchant",
    "location",
    "amount",
    "card_type",
    "card_present",
    "fraud_score",
    "review_notes",
)


def review_backlog(queue: DataFrame, as_of: Column) -> DataFrame:
    """Queued alerts without a decided verdict, with their age in days."""
    return queue.filter(F.col("verdict").isNull()).select(
        "transaction_id",
        "user_id",
        "timestamp",
        "amount",
        "fraud_score",
        F.col("review_count").cast("bigint").alias("review_count"),
        age_in_days("timestamp", as_of).alias("age_days"),
    )


def alert_cases(queue: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Each holder's alerts in cases: an alert at most ``gap`` after the one before it
    belongs to the same case.

    Alerts in the same stretch of ``gap`` can't be further apart, so they are summed up
    first.  Only these sums, at most one a stretch, are put in order by holder.
    """
    micros = gap // dt.timedelta(microseconds=1)
    moment = F.struct(F.unix_micros("timestamp").alias("at"), "timestamp", "transaction_id")
    stretches = queue.groupBy("user_id", F.floor(F.unix_micros("timestamp") / micros).alias("_stretch")).agg(
        F.min(moment).alias("_first"),
        F.max(moment).alias("_last"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("verdict").isNull()).alias("open_alerts"),
        F.sum("amount").alias("alerted_amount"),
        F.max("fraud_score").alias("top_score"),
    )
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    pause = F.col("_first.at") - F.lag("_last.at").over(in_order)
    begins = stretches.withColumn("_begins", F.coalesce(pause > micros, F.lit(True)).cast("int"))
    cases = begins.withColumn("_case", F.sum("_begins").over(in_order)).groupBy("user_id", "_case")
    return cases.agg(
        F.min("_first").alias("_first"),
        F.max("_last.timestamp").alias("last_alert_at"),
        F.sum("alerts").alias("alerts"),
        F.sum("open_alerts").alias("open_alerts"),
        F.sum("alerted_amount").cast("double").alias("alerted_amount"),
        F.max("top_score").alias("top_score"),
    ).select(
        "user_id",
        F.col("_first.timestamp").alias("opened_at"),
        "last_alert_at",
        F.col("_first.transaction_id").alias("first_transaction_id"),
        "alerts", "open_alerts", "alerted_amount", "top_score",
    )


def reviewer_workload(reviews: DataFrame) -> DataFrame:
    """Per analyst and UTC day: actions, transactions touched, decided and
    confirmed verdicts."""
    return reviews.groupBy("reviewer", utc_date("reviewed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count("is_confirmed_fraud").alias("decided"),
        F.count_if(F.col("is_confirmed_fraud")).alias("confirmed"),
    )


def alert_review_outcomes(queue: DataFrame) -> DataFrame:
    """Per UTC day of the alerts: how many were reviewed, decided and
    confirmed, and the confirmed share of decided ones."""
    return (
        queue.groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.col("is_reviewed")).alias("reviewed"),
            F.count("verdict").alias("decided"),
            F.count_if(F.col("verdict")).alias("confirmed"),
        )
        .withColumn("precision", F.try_divide(F.col("confirmed").cast("double"), F.col("decided").cast("double")))
    )
