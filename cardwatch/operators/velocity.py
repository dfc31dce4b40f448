"""Short-horizon activity checks: transaction velocity and first use of a
location by a holder.

Velocity is counted over a trailing frame ``[t - frame, t]`` (ties at ``t``
included) with the same layout as the rolling features: rows are
partitioned by (holder, time block) and the tail of the previous block is
copied in as context, so a busy holder is spread over many tasks, and the
frame counts are differences of running totals (linear in the partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import epoch_micros
from cardwatch.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR

_OWN, _CONTEXT = 0, 1


def trailing_activity(tx: DataFrame, frame_us: int = MICROS_PER_HOUR, block_us: int = MICROS_PER_DAY) -> DataFrame:
    """Adds ``frame_transactions`` and ``frame_amount`` (sum of non-NULL
    amounts, NULL when none) over each row's trailing frame of its holder."""
    if frame_us > block_us:
        raise ValueError("the frame must fit in one block")
    base = tx.withColumn("_us", epoch_micros("timestamp")).withColumns(
        {"_blk": F.floor(F.col("_us") / F.lit(block_us)), "_kind": F.lit(_OWN)}
    )
    context = (
        base.filter(F.col("_us") >= (F.col("_blk") + 1) * F.lit(block_us) - F.lit(frame_us))
        .select("user_id", "transaction_id", "amount", "_us", (F.col("_blk") + 1).alias("_blk"))
        .withColumn("_kind", F.lit(_CONTEXT))
    )
    part = ["user_id", "_blk"]
    rows = base.unionByName(context, allowMissingColumns=True).repartition(*part)
    running = Window.partitionBy(*part).orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*part).orderBy("_us").rangeBetween(Window.unboundedPreceding, -frame_us - 1)
    sums = rows.withColumns(
        {
            "_n_run": F.count(F.lit(1)).over(running),
            "_na_run": F.count("amount").over(running),
            "_s_run": F.sum("amount").over(running),
        }
    )
    framed = sums.withColumns(
        {
            "frame_transactions": F.col("_n_run") - F.coalesce(F.last("_n_run").over(before), F.lit(0)),
            "_na": F.col("_na_run") - F.coalesce(F.last("_na_run").over(before), F.lit(0)),
            "_s": F.col("_s_run") - F.coalesce(F.last("_s_run").over(before), F.lit(0)),
        }
    ).filter(F.col("_kind") == F.lit(_OWN))
    out = framed.withColumn("frame_amount", F.when(F.col("_na") > 0, F.col("_s").cast("double")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def velocity_alerts(tx: DataFrame, max_per_frame: int = 5, frame_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Transactions that make their holder's trailing-frame count exceed
    ``max_per_frame``."""
    active = trailing_activity(tx, frame_us)
    return active.filter(F.col("frame_transactions") > F.lit(max_per_frame)).select(
        "transaction_id",
        "user_id",
        "timestamp",
        "amount",
        F.col("frame_transactions").cast("bigint").alias("transactions_last_hour"),
        F.col("frame_amount").alias("amount_last_hour"),
    )


def new_location_transactions(tx: DataFrame) -> DataFrame:
    """A holder's first transaction at each location (exact string), other
    than the holder's first transaction overall, with how many locations
    the holder had used before it.

    Firsts come from grouped minima of (timestamp, id), computed partially
    before the shuffle, joined back on the transaction id.
    """
    firsts = (
        tx.filter(F.col("location").isNotNull())
        .groupBy("user_id", "location")
        .agg(F.min(F.struct("timestamp", "transaction_id")).alias("_first"))
    )
    opening = tx.groupBy("user_id").agg(F.min(F.struct("timestamp", "transaction_id")).alias("_open"))
    ordered = Window.partitionBy("user_id").orderBy("_first")
    marked = firsts.withColumn("known_locations", (F.row_number().over(ordered) - 1).cast("bigint"))
    candidates = marked.join(opening, "user_id").filter(F.col("_first") != F.col("_open")).select(
        F.col("_first.transaction_id").alias("transaction_id"), "known_locations"
    )
    return tx.join(candidates, "transaction_id").select(
        "transaction_id", "user_id", "timestamp", "location", "amount", "known_locations"
    )
