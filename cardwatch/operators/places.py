"""Merchants and locations under one name each, and what follows from them."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERCHANT, LOCATION = "merchant", "location"

#: Most merchants and locations of a learned profile, and the least share of each, in percent.
MOST_USUAL = {MERCHANT: 8, LOCATION: 3}
LEAST_SHARE = 5

#: Nine tenths of a holder's amounts are at most this.
SPENDING_LIMITS = {"low": 100, "medium": 500}


def _folded(spellings: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Composed, in lower case, with single spaces between words."""
    for batch in spellings:
        yield pa.array([" ".join(unicodedata.normalize("NFC", text).lower().split()) for text in batch.to_pylist()], pa.string())


def _values(tx: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and a row for each merchant and location, as ``kind`` and ``spelling``."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("spelling")) for kind in (MERCHANT, LOCATION)])
    return tx.select(*columns, F.inline(kinds)).where("spelling IS NOT NULL")


def spelling_directory(history: DataFrame) -> DataFrame:
    """Every spelling of a merchant or location with the name it goes by: of the
    spellings that differ only in case, spacing or the encoding of accents, the most
    frequent one, the least of equally frequent ones.

    Spellings are folded once each, not once a transaction.
    """
    counts = _values(history).groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("transactions"))
    counts = counts.withColumn("_folded", F.arrow_udf(_folded, "string").asNondeterministic()("spelling"))
    group = Window.partitionBy("kind", "_folded")
    best = F.min(F.struct((-F.col("transactions")).alias("n"), F.col("spelling").alias("name"))).over(group)
    return counts.select(
        "kind", "spelling", best["name"].alias("name"), "transactions", F.sum("transactions").over(group).alias("name_transactions")
    )


def _unflagged() -> Column:
    return ~F.coalesce(F.col("is_flagged_fraud"), F.lit(False))


def common_purchase_points(history: DataFrame, directory: DataFrame, days: int = 30) -> DataFrame:
    """Merchants that holders used in the ``days`` before their first flagged fraud:
    how many such victims and how many holders in all, and how much likelier a holder
    there is a victim than any holder (``lift``).

    Visits are reduced to one row per holder and spelling before they meet the names.
    """
    flagged = F.when(F.col("is_flagged_fraud"), F.col("timestamp"))
    holders = history.groupBy("user_id").agg(F.min(flagged).alias("_first"))
    share = holders.agg(F.count("_first").alias("_victims"), F.count(F.lit(1)).alias("_holders"))
    visits = history.where(_unflagged() & F.col(MERCHANT).isNotNull()).join(holders.where("_first IS NOT NULL"), "user_id", "left")
    soon = (F.col("timestamp") >= F.col("_first") - F.make_dt_interval(F.lit(days))) & (F.col("timestamp") < F.col("_first"))
    soon = F.bool_or(F.coalesce(soon, F.lit(False))).alias("_hit")
    visits = visits.groupBy("user_id", F.col(MERCHANT).alias("spelling")).agg(soon)
    names = directory.where(F.col("kind") == MERCHANT).select("spelling", F.col("name").alias("merchant"))
    named = visits.join(names, "spelling").groupBy("merchant", "user_id").agg(F.bool_or("_hit").alias("_hit"))
    points = named.groupBy("merchant").agg(F.count_if("_hit").alias("victims"), F.count(F.lit(1)).alias("holders"))
    victim_share = F.col("victims") / F.col("holders")
    return points.where("victims > 0").crossJoin(share).select(
        "merchant", "victims", "holders", victim_share.alias("victim_share"),
        (victim_share / (F.col("_victims") / F.col("_holders"))).alias("lift"),
    )


def learned_profiles(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Each holder's usual merchants and locations, most frequent first, and spending
    level, as their transactions that aren't flagged show them.

    Only values with at least a twentieth of a holder's transactions are listed, so at
    most twenty wait to be sorted, however busy the holder.
    """
    unflagged = history.where(_unflagged())
    amounts = F.count("amount")
    level = F.when(amounts == 0, F.lit(None))
    for name, limit in SPENDING_LIMITS.items():
        level = level.when(F.count_if(F.col("amount") <= limit) * 10 >= amounts * 9, F.lit(name))
    totals = unflagged.groupBy("user_id").agg(F.count(F.lit(1)).alias("_total"), level.otherwise("high").alias("spending_pattern"))
    counts = _values(unflagged, "user_id").groupBy("user_id", "kind", "spelling").agg(F.count(F.lit(1)).alias("_n"))
    named = counts.join(directory.select("kind", "spelling", "name"), ["kind", "spelling"])
    named = named.groupBy("user_id", "kind", "name").agg(F.sum("_n").alias("_n"))
    usual = named.join(totals, "user_id").where(F.col("_n") * 100 >= F.col("_total") * LEAST_SHARE)

    def listed(kind: str) -> Column:
        ranked = F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct(-F.col("_n"), "name"))))
        return F.transform(F.slice(ranked, 1, MOST_USUAL[kind]), lambda x: x["name"]).alias(f"usual_{kind}s")

    lists = usual.groupBy("user_id").agg(listed(MERCHANT), listed(LOCATION))
    none = F.array().cast("array<string>")
    return history.select("user_id").distinct().join(totals, "user_id", "left").join(lists, "user_id", "left").select(
        "user_id", "spending_pattern", *[F.coalesce(F.col(f"usual_{kind}s"), none).alias(f"usual_{kind}s") for kind in MOST_USUAL]
    )
