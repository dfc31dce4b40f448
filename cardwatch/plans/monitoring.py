"""Review, profile, evaluation and dashboard jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import table_home
from cardwatch.functions import fraud_label, split_bucket
from cardwatch.operators import evaluation, limits, profiles, reviews, risk, scoring, sketches
from cardwatch.plans import common
from cardwatch.sources.keyed import KeyedTable
from cardwatch.sources.sinks import clock
from cardwatch.sources.stored import replace_table

DEFAULT_BACKLOG_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def latest_review_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.latest_review_per_transaction(common.reviews(spark, tables_dir))


def _queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scoring.rule_score_reason(common.history(spark, tables_dir))
    latest = reviews.latest_review_per_transaction(common.reviews(spark, tables_dir))
    return reviews.review_queue(scored, latest)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _queue(spark, tables_dir).select(*reviews.REVIEW_QUEUE_COLUMNS)


def review_backlog(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_BACKLOG_AS_OF
) -> DataFrame:
    return reviews.review_backlog(_queue(spark, tables_dir), clock(as_of))


def alert_cases(spark: SparkSession, tables_dir: str, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Bursts of a holder's alerts, which analysts handle as one case."""
    return reviews.alert_cases(_queue(spark, tables_dir), gap)


def reviewer_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.reviewer_workload(common.reviews(spark, tables_dir))


def alert_review_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.alert_review_outcomes(_queue(spark, tables_dir))


def apply_review_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current history with the analysts' verdicts as confirmed fraud and
    return it.  Transactions whose verdict stands stay as they are stored; decided
    reviews of unknown transactions go to a table of their own."""
    home = table_home(spark, tables_dir)
    history, actions = common.history_snapshot(spark, tables_dir), common.reviews(spark, tables_dir)
    table = KeyedTable(spark, f"{home}/reviewed_transactions", "transaction_id")
    judged = reviews.with_verdicts(history, actions)
    table.merge(judged)
    replace_table(spark, home, "unmatched_verdicts", reviews.verdicts_without_transaction(history, actions))
    stored = table.read()
    return judged if stored is None else stored.select(*judged.columns)


def apply_cardholder_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the profiles, write the merged table
    (replacing it) and return it as read back."""
    merged = profiles.apply_cardholder_updates(
        common.profiles(spark, tables_dir), common.profile_updates(spark, tables_dir)
    )
    return replace_table(spark, table_home(spark, tables_dir), "cardholders", merged)


def profile_as_of_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_as_of_transaction(
        common.history(spark, tables_dir),
        common.profiles(spark, tables_dir),
        common.profile_updates(spark, tables_dir),
    )


def _labelled_rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = common.history_snapshot(spark, tables_dir)
    plain = evaluation.labelled_scores(scoring.rule_score_reason(cur), "plain")
    additive = evaluation.labelled_scores(scoring.additive_rescore(cur, cur), "additive")
    return plain.unionByName(additive)


def rule_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.area_under_roc(_labelled_rule_scores(spark, tables_dir))


def rule_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_report(evaluation.decisions(_labelled_rule_scores(spark, tables_dir)))


def score_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(_labelled_rule_scores(spark, tables_dir))


def tune_amount_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best limit of the high-amount rule for each spending pattern."""
    return limits.tuned_amount_limits(common.history_snapshot(spark, tables_dir), common.profiles(spark, tables_dir))


def monthly_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the table of holders' risk scores at each month's start and return it."""
    scores = risk.monthly_risk_scores(common.landing_log(spark, tables_dir))
    return replace_table(spark, table_home(spark, tables_dir), "risk_scores", scores)


def approx_merchant_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_merchant_unique_users(common.history(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(
        common.history(spark, tables_dir), common.profiles(spark, tables_dir)
    )


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current transaction's split bucket, split and label."""
    b = split_bucket("transaction_id")
    return common.history(spark, tables_dir).select(
        "transaction_id",
        b.alias("bucket"),
        F.when(b < 80, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        fraud_label().alias("label"),
    )
