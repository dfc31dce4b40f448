"""Feature jobs: rolling behaviour features, the feature store, serving
enrichment and point-in-time features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import new_run_dir, table_home
from cardwatch.operators import enrichment, feature_store, features
from cardwatch.plans import common
from cardwatch.plans.ingest import landed_transactions
from cardwatch.sources.stored import current_table, replace_table
from cardwatch.sources.tables import read_back, write_table

FEATURE_STORE = "feature_store"


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = features.transaction_features(common.history_snapshot(spark, tables_dir))
    return feats.select("transaction_id", *features.FEATURE_COLUMNS)


def user_merchant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.user_merchant_stats(common.history(spark, tables_dir))


def user_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.user_history_stats(common.history(spark, tables_dir))


def user_history_stats_30d(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, days: int = 30
) -> DataFrame:
    """Per holder over ``[as_of - days, as_of]``; ``as_of`` defaults to the
    latest timestamp in the history."""
    bound = None if as_of is None else F.lit(as_of)
    kept = enrichment.history_lookback(common.history(spark, tables_dir), bound, days)
    return enrichment.user_history_stats(kept)


def write_feature_store(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    cur = common.history_snapshot(spark, tables_dir, f"{path}_input")
    store = feature_store.build_feature_store(cur, common.profiles(spark, tables_dir))
    write_table(store, path)
    return read_back(spark, path)


def build_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature store table, replacing the previous one, and return it."""
    store = feature_store.build_feature_store(
        common.history_snapshot(spark, tables_dir), common.profiles(spark, tables_dir)
    )
    return replace_table(spark, table_home(spark, tables_dir), FEATURE_STORE, store)


def feature_store_refresh_by_holder(
    spark: SparkSession, tables_dir: str, since: dt.datetime | None = None
) -> DataFrame:
    """Recompute the feature store rows of holders landed after ``since``,
    merge them into the stored feature store and return them.

    Every feature depends only on rows of its own holder, so no other rows are
    computed.  Without a stored feature store, a full one is built first.
    ``since`` defaults to 2025-05-01 00:00 UTC.
    """
    since = since or dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    home = table_home(spark, tables_dir)
    affected = feature_store.holders_with_new_rows(common.landing_log(spark, tables_dir), F.lit(since))
    earlier = current_table(spark, home, FEATURE_STORE)
    if earlier is None:
        return build_feature_store(spark, tables_dir).join(affected, "user_id", "left_semi").select(
            *feature_store.FEATURE_STORE_COLUMNS
        )
    run = new_run_dir(spark, "feature_store_refresh")
    # Writing the holders' rows lets Spark split a heavy holder's share of the join,
    # which grouping by holder right after it would prevent.
    write_table(common.history(spark, tables_dir).join(affected, "user_id", "left_semi"), f"{run}/history")
    refreshed = feature_store.build_feature_store(read_back(spark, f"{run}/history"), common.profiles(spark, tables_dir))
    write_table(refreshed, f"{run}/refreshed")
    refreshed = read_back(spark, f"{run}/refreshed")
    replace_table(spark, home, FEATURE_STORE, feature_store.merge_refreshed(earlier, refreshed, affected))
    return refreshed


def _landed_snapshot(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Landed topic transactions written once to a run folder, so the
    payloads are decoded once however often the job reads them."""
    path = f"{new_run_dir(spark, job)}/landed"
    write_table(landed_transactions(spark, tables_dir), path)
    return read_back(spark, path)


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed topic transactions enriched against stored history and
    profiles, for rule scoring."""
    return enrichment.enrich_transactions(
        _landed_snapshot(spark, tables_dir, "enrich"),
        common.history_snapshot(spark, tables_dir),
        common.profiles(spark, tables_dir),
    )


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs for landed topic transactions from rows no later than
    each one."""
    return feature_store.point_in_time_features(
        _landed_snapshot(spark, tables_dir, "point_in_time"),
        common.history_snapshot(spark, tables_dir),
        common.profiles(spark, tables_dir),
    )
