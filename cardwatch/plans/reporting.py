"""Batch reports and rule rescoring over the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import new_run_dir, table_home
from cardwatch.functions import utc_date
from cardwatch.operators import history as hist
from cardwatch.operators import reports, scoring, velocity
from cardwatch.plans import common
from cardwatch.schemas import HISTORY_COLUMNS
from cardwatch.sources import sinks
from cardwatch.sources.stored import replace_table
from cardwatch.sources.tables import read_back, register_views, write_table


def rule_score_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain first-match rules over every current transaction."""
    scored = scoring.rule_score_reason(common.history(spark, tables_dir))
    return scored.select("transaction_id", "user_id", "amount", "location", "score", "is_fraud", "reason")


def _plain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.filter_alerts(scoring.rule_score_reason(common.history(spark, tables_dir)))


def _additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = common.history_snapshot(spark, tables_dir)
    return scoring.additive_rescore(cur, cur)


def additive_rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions over 1,000 and more than five times the holder's mean."""
    return scoring.filter_alerts(_additive(spark, tables_dir)).select(
        "transaction_id", "user_id", "timestamp", "amount", "hist_avg", "ratio", "score"
    )


def batch_rescore_history(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """Rescore all current transactions with the additive rules, replace the stored
    predictions, add the alerts to those of earlier runs, log what the run did, and
    return the scored rows."""
    return common.save_rescoring(spark, tables_dir, _additive(spark, tables_dir), sinks.clock(now))


def fraud_alert_records(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """The fraud_alerts rows of one additive rescoring run, keyed by alert_id."""
    stamp = sinks.clock(now)
    alerts = sinks.alert_records(scoring.filter_alerts(_additive(spark, tables_dir)), stamp)
    table = common.stored_alerts(spark, tables_dir)
    table.merge(alerts)
    stored = table.read()
    return alerts if stored is None else stored.where(F.col("alert_timestamp") == stamp).select(*alerts.columns)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows processed and alerts raised by one additive rescoring run."""
    return reports.run_summary(_additive(spark, tables_dir))


def user_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_statistics(common.history(spark, tables_dir))


def merchant_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_statistics(common.history(spark, tables_dir))


def fraud_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_statistics(_plain_alerts(spark, tables_dir))


def batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic reporting job: replace the user, merchant and fraud
    statistics snapshots and return how many transactions and alerts it saw.
    """
    run = new_run_dir(spark, "batch_reports")
    cur = common.history_snapshot(spark, tables_dir, run)
    scored = scoring.rule_score_reason(cur)
    home = table_home(spark, tables_dir)
    users = replace_table(spark, home, "user_statistics", reports.user_statistics(cur))
    replace_table(spark, home, "merchant_statistics", reports.merchant_statistics(cur))
    fraud = replace_table(spark, home, "fraud_statistics", reports.fraud_statistics(scoring.filter_alerts(scored)))
    return users.agg(F.sum("transaction_count").cast("bigint").alias("transactions_processed")).crossJoin(
        fraud.select(F.col("alert_count").alias("alerts_raised"))
    ).select(
        F.coalesce(F.col("transactions_processed"), F.lit(0)).cast("bigint").alias("transactions_processed"),
        "alerts_raised",
    )


#: How much of each holder's spending raised alerts.
HOLDER_EXPOSURE = """
WITH spent AS (SELECT user_id, count(*) AS transactions, sum(amount) AS total FROM transactions GROUP BY user_id),
     alerted AS (SELECT user_id, count(*) AS alerts, sum(amount) AS total FROM alerts GROUP BY user_id)
SELECT user_id, transactions, alerts, CAST(spent.total AS DOUBLE) AS total_amount,
       CAST(alerted.total AS DOUBLE) AS alerted_amount,
       CAST(alerted.total AS DOUBLE) / nullif(CAST(spent.total AS DOUBLE), 0) AS alerted_share
FROM spent JOIN alerted USING (user_id)
"""


def analyst_sql_report(spark: SparkSession, tables_dir: str, statement: str = HOLDER_EXPOSURE) -> DataFrame:
    """The result of an analyst's own SQL query over the views ``transactions`` (the
    current history) and ``alerts`` (its rule alerts).

    The query runs in a session of its own, so the names neither hide the caller's
    views nor stay behind.  That session takes over the caller's time zone.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    alerts = rule_score_reason(own, tables_dir).where(F.col("score") > 0.5)
    register_views(own, {"transactions": common.history(own, tables_dir), "alerts": alerts})
    return own.sql(statement)


def location_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_metrics(common.history(spark, tables_dir))


def merchant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_metrics(common.history(spark, tables_dir))


def user_activity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_activity_metrics(
        common.history(spark, tables_dir), common.profiles(spark, tables_dir)
    )


def unusual_activity_top_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return reports.unusual_activity_top_users(
        common.history(spark, tables_dir), common.profiles(spark, tables_dir), k
    )


def merchant_fraud_rate_top(
    spark: SparkSession, tables_dir: str, k: int = 50, min_transactions: int = 100
) -> DataFrame:
    return reports.merchant_fraud_rate_top(common.history(spark, tables_dir), k, min_transactions)


def daily_alert_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_alert_rate(scoring.rule_score_reason(common.history(spark, tables_dir)))


def transactions_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transactions_without_profile(
        common.history(spark, tables_dir), common.profiles(spark, tables_dir)
    )


def card_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_type_conflicts(
        common.history(spark, tables_dir), common.profiles(spark, tables_dir)
    )


def first_seen_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_seen_locations(common.history(spark, tables_dir))


def rule_confusion_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scoring.rule_score_reason(common.history(spark, tables_dir))
    return reports.rule_confusion_by_reason(scored)


def land_history_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current history table (replacing the previous one) and
    return it as read back."""
    current = replace_table(spark, table_home(spark, tables_dir), "current_history", common.history(spark, tables_dir))
    return current.select(*HISTORY_COLUMNS)


def landing_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.landing_replay_report(common.landing_log(spark, tables_dir))


def latest_transactions_per_user(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each holder's ``n`` newest transactions, ties by ascending id."""
    ranked = hist.latest_per_key(
        common.history(spark, tables_dir),
        ["user_id"],
        [F.col("timestamp").desc(), F.col("transaction_id").asc()],
        n=n,
        rank_col="position",
    )
    return ranked.select(
        "user_id", "position", "transaction_id", "timestamp", "amount", "merchant", "location", "card_present"
    )


def layout_transactions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current history partitioned by UTC day (``date_bucket``)
    and return it as read back."""
    run = new_run_dir(spark, "by_day")
    cur = common.history(spark, tables_dir).withColumn("date_bucket", utc_date("timestamp"))
    # Rebalancing on the day groups each day's rows into few writer tasks
    # (few files per day) while adaptive execution splits a heavy day.
    write_table(cur.hint("rebalance", "date_bucket"), f"{run}/transactions_by_time", partition_by=["date_bucket"])
    back = read_back(spark, f"{run}/transactions_by_time")
    return back.select("date_bucket", *HISTORY_COLUMNS)


def layout_transactions_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current history clustered by holder, newest first within a
    holder, and return it read back with each row's position."""
    run = new_run_dir(spark, "by_user")
    order = [F.col("timestamp").desc(), F.col("transaction_id").asc()]
    cur = common.history(spark, tables_dir)
    # Ranges over holder and time: a very heavy holder fills several files, each
    # with the next older part of the holder's rows.
    laid_out = cur.repartitionByRange("user_id", *order).sortWithinPartitions("user_id", *order)
    write_table(laid_out, f"{run}/transactions_by_user")
    back = read_back(spark, f"{run}/transactions_by_user")
    return hist.newest_first_positions(back).select(*HISTORY_COLUMNS, "position")


def holder_velocity_alerts(spark: SparkSession, tables_dir: str, max_per_hour: int = 5) -> DataFrame:
    """Transactions after which the holder has more than ``max_per_hour``
    transactions in the trailing hour (ties included)."""
    return velocity.velocity_alerts(common.history(spark, tables_dir), max_per_hour)


def new_location_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's first transaction at a new location after their first
    transaction overall."""
    return velocity.new_location_transactions(common.history(spark, tables_dir))
