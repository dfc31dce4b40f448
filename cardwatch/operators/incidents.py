"""Frauds that hang together across card holders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import new_run_dir
from cardwatch.operators.places import LOCATION, MERCHANT


def _saved(df: DataFrame) -> DataFrame:
    """``df`` from shared storage, so that each pass starts from files."""
    path = f"{new_run_dir(df.sparkSession, 'incident_links')}/links"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _named(frauds: DataFrame, directory: DataFrame, kind: str) -> DataFrame:
    """``frauds`` with the name that their ``kind`` goes by."""
    names = directory.where(F.col("kind") == kind).select(F.col("spelling").alias(kind), F.col("name").alias(f"{kind}_name"))
    return frauds.join(names, kind, "left")


def _bursts(frauds: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Each fraud (``fraud``) with the first one of its burst (``first``): frauds with
    equal ``keys``, none more than ``gap`` after the one before.

    Frauds in the same stretch of ``gap`` are summed up before they are put in order, so
    that a busy holder or merchant has at most one row a stretch.
    """
    micros = gap // dt.timedelta(microseconds=1)
    keyed = frauds.dropna(subset=keys).withColumn("_stretch", F.floor(F.col("fraud.at") / micros))
    stretches = keyed.groupBy(*keys, "_stretch").agg(F.min("fraud").alias("_first"), F.max("fraud.at").alias("_last"))
    in_order = Window.partitionBy(*keys).orderBy("_stretch")
    begins = F.coalesce(F.col("_first.at") - F.lag("_last").over(in_order) > micros, F.lit(True))
    starts = stretches.withColumn("_start", F.when(begins, F.col("_first")))
    first = F.last("_start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return keyed.join(starts.select(*keys, "_stretch", first.alias("first")), [*keys, "_stretch"]).select("fraud", "first")


def _first_of_chain(links: DataFrame) -> DataFrame:
    """For links from a fraud to an earlier one: every linked fraud with the earliest
    that any chain of links reaches.

    Each pass moves the later neighbours of a fraud to its earliest neighbour, then does
    the same with the earlier ones, until each fraud has one link, to the first of all.
    Chains get shorter by a factor in each pass.
    """
    links = _saved(links.where("fraud != first").distinct())
    while True:
        both = links.unionByName(links.select(F.col("first").alias("fraud"), F.col("fraud").alias("first")))
        earliest = both.groupBy("fraud").agg(F.least("fraud", F.min("first")).alias("_to"))
        later = both.where("first > fraud").join(earliest, "fraud").select(F.col("first").alias("fraud"), F.col("_to").alias("first"))
        later = _saved(later.distinct())
        earliest = later.groupBy("fraud").agg(F.min("first").alias("_to"))
        moved = later.join(earliest, "fraud").where("first != _to").select(F.col("first").alias("fraud"), F.col("_to").alias("first"))
        links = _saved(moved.unionByName(earliest.withColumnRenamed("_to", "first")).distinct())
        ends = links.select(F.col("first").alias("fraud")).distinct()
        if links.join(ends, "fraud", "left_semi").isEmpty() and links.groupBy("fraud").count().where("count > 1").isEmpty():
            return links


def fraud_incidents(history: DataFrame, directory: DataFrame, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Flagged frauds in incidents: those at most ``gap`` apart with the same holder, or
    the same merchant and location, belong together, and so do all that chains of such
    pairs connect.  Merchants and locations count by their name in ``directory``; a
    missing one equals nothing.  A fraud without such company is an incident of its own.
    """
    if gap <= dt.timedelta(0):
        raise ValueError("gap must be longer than nothing")
    frauds = _named(_named(history.where("is_flagged_fraud"), directory, MERCHANT), directory, LOCATION)
    fraud = F.struct(F.unix_micros("timestamp").alias("at"), F.col("transaction_id").alias("id")).alias("fraud")
    frauds = _saved(frauds.select(fraud, "timestamp", "user_id", f"{MERCHANT}_name", f"{LOCATION}_name", "amount"))
    same_holder = _bursts(frauds, ["user_id"], gap)
    same_place = _bursts(frauds, [f"{MERCHANT}_name", f"{LOCATION}_name"], gap)
    chains = _first_of_chain(same_holder.unionByName(same_place))
    incident = F.coalesce("first", "fraud").alias("incident")
    found = frauds.join(chains, "fraud", "left").select(incident, "timestamp", "user_id", "amount")
    return found.groupBy("incident").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("frauds"),
        F.count_distinct("user_id").alias("holders"),
        F.sum("amount").cast("double").alias("amount"),
    ).select(F.col("incident.id").alias("first_transaction_id"), "started_at", "ended_at", "frauds", "holders", "amount")
