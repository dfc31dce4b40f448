"""The model's training table and its point-in-time counterpart.

The feature store has one row per stored transaction with 33 columns: the
eight message fields, the calendar and behaviour features, the holder's
all-time statistics at the transaction's merchant, two profile fields and
the fraud label.  Point-in-time features give the same columns computed
only from rows no later than each transaction, which is what a streaming
scorer can know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.config import ensure_checkpoint_dir
from cardwatch.operators.features import (
    BEHAVIOUR_COLUMNS,
    CALENDAR_COLUMNS,
    USER_MERCHANT_COLUMNS,
    transaction_features,
)

RAW_COLUMNS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "merchant",
    "location",
    "card_type",
    "card_present",
)
PROFILE_FEATURES = ("risk_score", "spending_pattern")
LABEL = "is_flagged_fraud"

MODEL_INPUT_COLUMNS = (
    RAW_COLUMNS + CALENDAR_COLUMNS + BEHAVIOUR_COLUMNS + USER_MERCHANT_COLUMNS + PROFILE_FEATURES
)
FEATURE_STORE_COLUMNS = MODEL_INPUT_COLUMNS + (LABEL,)


def fill_numeric_nulls(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Every NULL in a numeric column becomes 0 of that column's type;
    text, boolean and the label keep their NULLs."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    chosen = set(columns) if columns is not None else None
    fills = {
        f.name: F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, numeric) and (chosen is None or f.name in chosen)
    }
    return df.withColumns(fills)


def _with_profiles(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds ``_profiles``, the holder's profile fields, for :func:`_finished`.

    They are joined to the narrow rows, by the same exchange that the features need.
    """
    fields = F.collect_list(F.struct(*PROFILE_FEATURES)).alias("_profiles")
    return rows.join(profiles.groupBy("user_id").agg(fields), "user_id", "left")


def _finished(feats: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return fill_numeric_nulls(feats.select("*", F.inline_outer("_profiles")).select(*columns))


def build_feature_store(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per current transaction with the 33 training columns.

    Holder-merchant statistics cover all of the holder's rows at that
    merchant, later ones included.  The wide feature rows are not exchanged
    again, except those of the busiest holders.
    """
    feats = transaction_features(_with_profiles(history, profiles), merchant_totals=True)
    return _finished(feats, FEATURE_STORE_COLUMNS)


def point_in_time_features(
    new: DataFrame, history: DataFrame, profiles: DataFrame, further: tuple[str, ...] = ()
) -> DataFrame:
    """Model inputs for ``new`` transactions from rows no later than each.

    New rows are combined with their holders' history, one row per
    transaction id (the history row wins); the features are computed on the
    combination and only the new ids are returned.  Holder-merchant
    statistics are running totals up to the row's timestamp, ties included.
    Adding later rows to either input leaves existing outputs unchanged.

    ``further`` columns, which both inputs must have, are returned as they are.
    """
    columns = RAW_COLUMNS + further
    new_ids = new.select("transaction_id").distinct().withColumn("_out", F.lit(True))
    stored = history.select(*columns).join(new_ids, "transaction_id", "left")
    # A transaction may be stored under another holder than it is sent with.
    holders = new.select("user_id").union(stored.where("_out").select("user_id")).distinct()
    fresh = new.select(*columns).join(history.select("transaction_id"), "transaction_id", "left_anti")
    rows = stored.join(holders, "user_id", "left_semi").unionByName(fresh.withColumn("_out", F.lit(True)))
    ensure_checkpoint_dir(rows.sparkSession)
    rows = _with_profiles(rows.checkpoint(), profiles)
    return _finished(transaction_features(rows, merchant_history=True).where("_out"), MODEL_INPUT_COLUMNS + further)


def holders_with_new_rows(log: DataFrame, since) -> DataFrame:
    """Distinct holders with a landing after ``since``."""
    return log.filter(F.col("ingested_at") > since).select("user_id").distinct()


def merge_refreshed(store: DataFrame, refreshed: DataFrame, holders: DataFrame) -> DataFrame:
    """Replace the rows of ``holders`` in an existing store by ``refreshed``."""
    kept = store.join(holders, "user_id", "left_anti")
    return kept.unionByName(refreshed.select(*store.columns))
