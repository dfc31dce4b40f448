"""Loading the stored tables for a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import new_run_dir, table_home
from cardwatch.operators.history import current_history
from cardwatch.operators.reports import run_summary
from cardwatch.operators.scoring import filter_alerts, scored_columns
from cardwatch.sources import sinks
from cardwatch.sources.keyed import KeyedTable
from cardwatch.sources.stored import replace_table
from cardwatch.sources.tables import (
    MESSAGES,
    PROFILE_UPDATES,
    PROFILES,
    REVIEWS,
    TRANSACTION_LOG,
    scan_table,
    write_table,
)


def landing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, TRANSACTION_LOG)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current history: one row per transaction, latest landing."""
    return current_history(landing_log(spark, tables_dir))


def history_snapshot(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The current history written once (to ``run`` or a fresh run folder)
    and read back.

    Jobs that read the current history several times (a window layout with
    copies, a self-join against per-holder totals) use this, so the landing
    log is reduced once rather than once per reading.
    """
    path = f"{run or new_run_dir(spark, 'current_history')}/current_history"
    history(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_transactions(spark: SparkSession, tables_dir: str) -> KeyedTable:
    """The lasting transaction table: landed history and live topic together."""
    return KeyedTable(spark, f"{table_home(spark, tables_dir)}/transactions", "transaction_id")


def stored_alerts(spark: SparkSession, tables_dir: str, scorer: str = "rules") -> KeyedTable:
    """The alerts of all rescoring runs with ``scorer``, each alert once."""
    return KeyedTable(spark, f"{table_home(spark, tables_dir)}/fraud_alerts/{scorer}", "alert_id", buckets=4)


def save_rescoring(spark: SparkSession, tables_dir: str, scored: DataFrame, now: Column, scorer: str = "rules") -> DataFrame:
    """Replace the predictions of ``scorer``, add the alerts to those of earlier runs,
    log how many rows and alerts there were, and return the scored rows."""
    home = table_home(spark, tables_dir)
    predictions = replace_table(spark, home, f"predictions/{scorer}", sinks.prediction_records(scored, now))
    stored_alerts(spark, tables_dir, scorer).merge(sinks.alert_records(filter_alerts(predictions), now))
    report = run_summary(predictions).select(now.alias("run_at"), F.lit(scorer).alias("scorer"), "*")
    write_table(report, f"{home}/rescoring_runs", mode="append")
    return scored_columns(predictions)


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, PROFILES)


def profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, PROFILE_UPDATES)


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, REVIEWS)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, MESSAGES)
