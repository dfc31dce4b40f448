"""Reports over the current history: per holder, merchant, location and day.

All of them are grouped aggregates, which Spark computes partially on each
input partition before the shuffle; a hot merchant or holder therefore
costs one partial row per partition, not its full row count.  Amounts are
summed as exact decimals and reported as doubles; means are the exact sum
divided by the number of non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import utc_date


def _money_sum(c: str = "amount") -> Column:
    return F.sum(c).cast("double")


def _money_avg(sum_col: Column, count_col: Column) -> Column:
    return F.try_divide(sum_col.cast("double"), count_col.cast("double"))


def user_statistics(tx: DataFrame) -> DataFrame:
    """Per holder: count of rows, and total, mean, min and max amount."""
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum().alias("total_amount"),
        _money_avg(F.sum("amount"), F.count("amount")).alias("avg_amount"),
        F.min("amount").cast("double").alias("min_amount"),
        F.max("amount").cast("double").alias("max_amount"),
    )


def merchant_statistics(tx: DataFrame) -> DataFrame:
    """Per exact merchant string (NULL is one group): rows, distinct holders,
    total and mean amount."""
    return tx.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("user_id").alias("unique_users"),
        _money_sum().alias("total_amount"),
        _money_avg(F.sum("amount"), F.count("amount")).alias("avg_amount"),
    )


def fraud_statistics(alerts: DataFrame) -> DataFrame:
    """One row over the alerts: count, distinct holders, total and mean score.

    A global aggregate, so no alerts gives 0, 0, NULL, NULL.
    """
    return alerts.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("user_id").alias("affected_users"),
        F.sum("score").cast("double").alias("total_risk_score"),
        F.avg("score").cast("double").alias("avg_risk_score"),
    )


def run_summary(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows processed and alerts raised by one scoring run."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col("score") > F.lit(threshold)).alias("alerts_raised"),
    )


def _daily_metrics(tx: DataFrame, key: str, fraud: Column) -> DataFrame:
    return (
        tx.filter(F.col(key).isNotNull())
        .groupBy(key, utc_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(fraud).alias("fraud_count"),
            _money_sum().alias("total_amount"),
            _money_avg(F.sum("amount"), F.count("amount")).alias("avg_transaction_amount"),
        )
    )


def location_metrics(tx: DataFrame, fraud: Column | None = None) -> DataFrame:
    """Per location and UTC day.  ``fraud`` defaults to the stored label."""
    return _daily_metrics(tx, "location", _fraud_flag(fraud))


def merchant_metrics(tx: DataFrame, fraud: Column | None = None) -> DataFrame:
    """Per merchant and UTC day.  ``fraud`` defaults to the stored label."""
    return _daily_metrics(tx, "merchant", _fraud_flag(fraud))


def _fraud_flag(fraud: Column | None) -> Column:
    if fraud is None:
        return F.coalesce(F.col("is_flagged_fraud"), F.lit(False))
    return F.coalesce(fraud, F.lit(False))


def _unusual(value: str, usual: str) -> Column:
    """Non-NULL value outside a non-NULL list (exact string membership)."""
    member = F.coalesce(F.array_contains(F.col(usual), F.col(value)), F.lit(False))
    return F.col(value).isNotNull() & F.col(usual).isNotNull() & ~member


def user_activity_metrics(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per holder and UTC day: transactions, amounts, and how many were at a
    location or merchant outside the holder's usual lists.

    Rows are first reduced per (holder, day, merchant, location), so the
    join with the profiles moves one row per distinct combination instead
    of one per transaction.
    """
    combos = tx.groupBy(
        "user_id", utc_date("timestamp").alias("date"), "merchant", "location"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
    )
    lists = profiles.select("user_id", "usual_merchants", "usual_locations")
    joined = combos.join(lists, "user_id", "left")
    return joined.groupBy("user_id", "date").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amount_sum").cast("double").alias("total_amount"),
        _money_avg(F.sum("amount_sum"), F.sum("amount_count")).alias("avg_transaction_amount"),
        F.coalesce(
            F.sum(F.when(_unusual("location", "usual_locations"), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("unusual_locations_count"),
        F.coalesce(
            F.sum(F.when(_unusual("merchant", "usual_merchants"), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("unusual_merchants_count"),
    )


def unusual_activity_top_users(tx: DataFrame, profiles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` holders with the most transactions outside their usual
    merchants or locations; only holders with a profile count."""
    combos = tx.groupBy("user_id", "merchant", "location").agg(F.count(F.lit(1)).alias("n"))
    lists = profiles.select("user_id", "usual_merchants", "usual_locations")
    joined = combos.join(lists, "user_id", "inner")
    unusual = _unusual("location", "usual_locations") | _unusual("merchant", "usual_merchants")
    per_holder = joined.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(unusual, F.col("n"))), F.lit(0)).cast("bigint").alias(
            "unusual_transactions"
        ),
        F.sum("n").cast("bigint").alias("transactions"),
    )
    order = [F.col("unusual_transactions").desc(), F.col("user_id").asc()]
    return top_k(per_holder, order, k).select(
        "rank",
        "user_id",
        "unusual_transactions",
        "transactions",
        (F.col("unusual_transactions") / F.col("transactions")).alias("unusual_share"),
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` keeps the best ``k`` rows of each partition before
    merging, so only ``k`` rows per partition ever meet in one place.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def merchant_fraud_rate_top(tx: DataFrame, k: int = 50, min_transactions: int = 100) -> DataFrame:
    """Merchants with at least ``min_transactions`` rows, ranked by the share
    flagged as fraud."""
    per_merchant = (
        tx.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.coalesce(F.col("is_flagged_fraud"), F.lit(False))).alias("flagged"),
        )
        .filter(F.col("transactions") >= F.lit(min_transactions))
        .withColumn("fraud_rate", F.col("flagged") / F.col("transactions"))
    )
    order = [F.col("fraud_rate").desc(), F.col("transactions").desc(), F.col("merchant").asc()]
    return top_k(per_merchant, order, k).select(
        "rank", "merchant", "transactions", "flagged", "fraud_rate"
    )


def daily_alert_rate(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per UTC day: rows, rule alerts, their rate, and how many were flagged."""
    alert = F.col("score") > F.lit(threshold)
    flagged = F.coalesce(F.col("is_flagged_fraud"), F.lit(False))
    return (
        scored.groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(alert).alias("alerts"),
            F.count_if(flagged).alias("flagged"),
            F.count_if(alert & flagged).alias("flagged_alerts"),
        )
        .select(
            "day",
            "transactions",
            "alerts",
            (F.col("alerts") / F.col("transactions")).alias("alert_rate"),
            "flagged",
            "flagged_alerts",
        )
    )


def transactions_without_profile(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per UTC day with any: transactions whose holder has no profile, their
    holders and amounts, and their share of the day's transactions.

    Rows are reduced to one per (holder, day) before the profile lookup.
    """
    per_holder_day = tx.groupBy("user_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount_sum"),
    )
    known = profiles.select("user_id", F.lit(True).alias("_has_profile"))
    orphan = F.col("_has_profile").isNull()
    return (
        per_holder_day.join(known, "user_id", "left")
        .groupBy("day")
        .agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias(
                "transactions"
            ),
            F.count_if(orphan).alias("holders"),
            F.sum(F.when(orphan, F.col("amount_sum"))).cast("double").alias("total_amount"),
            F.sum("n").alias("_all"),
        )
        .filter(F.col("transactions") > 0)
        .select(
            "day",
            "transactions",
            "holders",
            "total_amount",
            (F.col("transactions") / F.col("_all")).alias("share"),
        )
    )


def card_type_conflicts(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Transactions whose card type differs (exactly) from the profile's."""
    prof = profiles.select("user_id", F.col("card_type").alias("profile_card_type"))
    return (
        tx.filter(F.col("card_type").isNotNull())
        .join(prof.filter(F.col("profile_card_type").isNotNull()), "user_id", "inner")
        .filter(F.col("card_type") != F.col("profile_card_type"))
        .select(
            "transaction_id",
            "user_id",
            F.col("card_type").alias("txn_card_type"),
            "profile_card_type",
        )
    )


def first_seen_locations(tx: DataFrame) -> DataFrame:
    """Per holder and exact location: first and last use, count, and the id
    of the earliest transaction (ties by smallest id)."""
    return (
        tx.filter(F.col("location").isNotNull())
        .groupBy("user_id", "location")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("transactions"),
            F.min(F.struct("timestamp", "transaction_id")).alias("_first"),
        )
        .select(
            "user_id",
            "location",
            "first_seen",
            "last_seen",
            "transactions",
            F.col("_first.transaction_id").alias("first_transaction_id"),
        )
    )


def rule_confusion_by_reason(scored: DataFrame) -> DataFrame:
    """Per plain-rule reason: rows, and how many were flagged or confirmed."""
    return (
        scored.groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.coalesce(F.col("is_flagged_fraud"), F.lit(False))).alias("flagged"),
            F.count_if(F.coalesce(F.col("is_confirmed_fraud"), F.lit(False))).alias("confirmed"),
        )
        .withColumn("flagged_share", F.col("flagged") / F.col("transactions"))
    )
