"""Card-holder profiles and their change feed.

Each change is a full profile image.  The winning change of a holder has
the greatest ``changed_at``, ties broken by the greatest ``change_seq``;
repeated deliveries of a change are identical, so they never decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMAGE_COLUMNS = ("name", "spending_pattern", "usual_merchants", "usual_locations", "card_type", "risk_score")


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning change per holder."""
    image = F.max(F.struct("changed_at", "change_seq", *IMAGE_COLUMNS))
    return updates.groupBy("user_id").agg(image.alias("_w")).select(
        "user_id", *[F.col(f"_w.{c}").alias(c) for c in ("changed_at", *IMAGE_COLUMNS)]
    )


def apply_cardholder_updates(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Profiles with the winning change applied: the change replaces the
    whole image (NULLs included) and sets ``last_updated``; holders only in
    the feed get a NULL ``created_at``.  Applying the same feed again gives
    the same table."""
    win = latest_updates(updates).withColumn("_has_update", F.lit(True))
    p = profiles.alias("p")
    u = win.alias("u")
    joined = p.join(u, F.col("p.user_id") == F.col("u.user_id"), "full_outer")
    has = F.coalesce(F.col("u._has_update"), F.lit(False))

    def pick(c: str):
        return F.when(has, F.col(f"u.{c}")).otherwise(F.col(f"p.{c}")).alias(c)

    return joined.select(
        F.coalesce(F.col("p.user_id"), F.col("u.user_id")).alias("user_id"),
        *[pick(c) for c in IMAGE_COLUMNS],
        F.col("p.created_at").alias("created_at"),
        F.when(has, F.col("u.changed_at")).otherwise(F.col("p.last_updated")).alias("last_updated"),
    )


def profile_as_of_transaction(tx: DataFrame, profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Each transaction with the profile in effect at its timestamp: the
    holder's latest change not after it, else the stored profile, else
    NULLs.

    The as-of lookup joins each transaction to its holder's changes with
    ``changed_at <= timestamp`` and keeps the greatest; the join is on the
    holder, so the work per transaction is its holder's change count.  The
    result is then reduced per transaction alone: that needs another exchange,
    and so leaves adaptive execution free to split a heavy holder's join.
    """
    changes = updates.select(
        F.col("user_id").alias("_cu"),
        F.struct("changed_at", "change_seq", *IMAGE_COLUMNS).alias("_img"),
    ).dropDuplicates(["_cu", "_img"])
    slim = tx.select("transaction_id", "user_id", "timestamp")
    matched = slim.join(
        changes,
        (slim["user_id"] == changes["_cu"]) & (F.col("_img.changed_at") <= slim["timestamp"]),
        "left",
    )
    in_effect = matched.groupBy("transaction_id").agg(
        F.min("user_id").alias("user_id"), F.min("timestamp").alias("timestamp"), F.max("_img").alias("_img")
    )
    prof = profiles.select(
        "user_id",
        F.struct(*IMAGE_COLUMNS).alias("_snap"),
    )
    out = in_effect.join(prof, "user_id", "left")
    has_update = F.col("_img").isNotNull()
    has_snapshot = F.col("_snap").isNotNull()

    def pick(c: str):
        return F.when(has_update, F.col(f"_img.{c}")).otherwise(F.col(f"_snap.{c}")).alias(c)

    return out.select(
        "transaction_id",
        "user_id",
        "timestamp",
        F.when(has_update, F.lit("update")).when(has_snapshot, F.lit("snapshot")).alias("profile_source"),
        *[pick(c) for c in ("spending_pattern", "usual_merchants", "usual_locations", "card_type", "risk_score")],
    )
