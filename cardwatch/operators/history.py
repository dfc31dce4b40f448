"""The landing log and its current state.

``card_txn_history`` is written at least once: whole batches may be landed
again, and a transaction may be landed later with revised labels.  The
*current history* keeps, per transaction, the row with the greatest
``ingested_at``.  Every report and feature job reads the current history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.calendar import MICROS_PER_DAY
from cardwatch.schemas import HISTORY_COLUMNS


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows per key in ``order``.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a key with many rows sends at most ``n`` of them per input
    partition over the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def upsert_latest(df: DataFrame, keys: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """Keep the newest row per key, the way a keyed store applies upserts.

    Applying it again, or to the input plus a replayed copy of any of its
    rows, gives the same result.
    """
    return latest_per_key(df, keys, version, n=1)


def current_history(log: DataFrame) -> DataFrame:
    """One row per transaction: the most recently landed version.

    Rows equal in ``transaction_id`` and ``ingested_at`` are identical
    copies, so the choice is unique.
    """
    return upsert_latest(log, ["transaction_id"], [F.col("ingested_at").desc()]).select(
        *HISTORY_COLUMNS
    )


def from_topic(landed: DataFrame) -> DataFrame:
    """Landed topic transactions (with ``kafka_ts``) as history rows: nobody has
    labelled them yet, and they arrived when the broker received them."""
    unknown = F.lit(None).cast("boolean")
    return landed.withColumns(
        {"is_flagged_fraud": unknown, "is_confirmed_fraud": unknown, "ingested_at": F.col("kafka_ts")}
    ).select(*HISTORY_COLUMNS)


def landing_replay_report(log: DataFrame) -> DataFrame:
    """Transactions landed more than once, and whether their labels changed.

    ``labels_changed`` compares the (is_flagged_fraud, is_confirmed_fraud)
    pairs with NULL as a value of its own.
    """
    labels = F.struct(
        F.coalesce(F.col("is_flagged_fraud").cast("int"), F.lit(-1)).alias("f"),
        F.coalesce(F.col("is_confirmed_fraud").cast("int"), F.lit(-1)).alias("c"),
    )
    return (
        log.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("ingested_at").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.min(labels).alias("_lo"),
            F.max(labels).alias("_hi"),
        )
        .filter(F.col("landings") > 1)
        .select(
            "transaction_id",
            "landings",
            "versions",
            "first_ingested_at",
            "last_ingested_at",
            (F.col("_lo") != F.col("_hi")).alias("labels_changed"),
        )
    )


def newest_first_positions(
    df: DataFrame, key: str = "user_id", ts: str = "timestamp", tie: str = "transaction_id", block_days: int = 1
) -> DataFrame:
    """Adds ``position``: the row's rank within ``key``, newest ``ts`` first,
    ties by ascending ``tie``; 1 is the newest.

    Ranks are computed per (key, time block) and offset by the number of
    the key's rows in newer blocks, taken from a small per-(key, block)
    count.  A key with a large share of all rows is thereby ranked by as
    many tasks as it has blocks instead of one.
    """
    block = F.floor(F.unix_micros(F.col(ts)) / F.lit(block_days * MICROS_PER_DAY))
    blocked = df.withColumn("_blk", block)
    within = Window.partitionBy(key, "_blk").orderBy(F.col(ts).desc(), F.col(tie).asc())
    ranked = blocked.withColumn("_local", F.row_number().over(within))
    counts = blocked.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(key).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_blk", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset"))
    joined = ranked.join(offsets, [key, "_blk"], "left")
    return joined.withColumn("position", (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_blk", "_local", "_offset"
    )
