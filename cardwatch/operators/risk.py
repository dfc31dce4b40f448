"""Risk scores of card holders, learned from the frauds known at each month's start."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import utc_date

#: Chance of fraud on a transaction of a holder without risk, and what full risk adds.
LEAST_CHANCE, ADDED_CHANCE = 0.005, 0.01

#: Below e to the minus this, a share of the greatest likelihood adds nothing to a double.
NEGLIGIBLE = 40.0


def expected_risk(transactions: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """Mean risk from 0 to 1, all equally likely beforehand, after so many frauds in so
    many transactions.

    The likelihood has one peak.  It is integrated on both sides of it, as far as it
    isn't negligible, however narrow millions of transactions make it.
    """
    n, k = transactions.astype(float), frauds.astype(float)

    def log_likelihood(risk: np.ndarray) -> np.ndarray:
        chance = LEAST_CHANCE + ADDED_CHANCE * risk
        return k * np.log(chance) + (n - k) * np.log1p(-chance)

    peak = np.clip((k / n - LEAST_CHANCE) / ADDED_CHANCE, 0, 1)
    top = log_likelihood(peak)
    points, weights = np.polynomial.legendre.leggauss(64)
    total, moment = np.zeros(len(n)), np.zeros(len(n))
    for border in (0.0, 1.0):
        near, far = peak.copy(), np.full(len(n), border)
        matters = log_likelihood(far) > top - NEGLIGIBLE
        for _ in range(50):
            middle = (near + far) / 2
            inside = log_likelihood(middle) > top - NEGLIGIBLE
            near, far = np.where(inside, middle, near), np.where(inside, far, middle)
        width = np.abs(np.where(matters, border, far) - peak) / 2
        for point, weight in zip(points, weights, strict=True):
            risk = peak + (1 if border else -1) * width * (1 + point)
            share = weight * width * np.exp(log_likelihood(risk) - top)
            total += share
            moment += share * risk
    return moment / total


def _scores(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for transactions, frauds in batches:
        yield pa.array(expected_risk(transactions.to_numpy(), frauds.to_numpy()))


def _next_month(instant: Column) -> Column:
    """The first day of the month after that of ``instant``, in UTC."""
    return F.add_months(F.trunc(utc_date(instant), "month"), 1)


def monthly_risk_scores(landings: DataFrame) -> DataFrame:
    """Each holder's transactions, frauds and risk score as known when each month begins.

    A landing is known from the month after both its transaction and its arrival.  The
    latest one known counts, so a later one takes its predecessor's place: a transaction
    adds a row where its state changes, and the sums of these rows give all months.
    """
    landing = F.struct("ingested_at", "user_id", F.coalesce("is_flagged_fraud", F.lit(False)).alias("fraud"))
    known = _next_month(F.greatest("timestamp", "ingested_at")).alias("known")
    states = landings.groupBy("transaction_id", known).agg(F.max(landing).alias("_landing"))
    in_order = Window.partitionBy("transaction_id").orderBy("known")
    latest = F.max("_landing").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("_landing").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = states.select("known", latest.alias("_new"), before.alias("_old")).where(~F.col("_new").eqNullSafe(F.col("_old")))
    signed = F.array(F.struct(F.lit(1).alias("n"), F.col("_new").alias("row")), F.struct(F.lit(-1).alias("n"), F.col("_old").alias("row")))
    changes = changes.select("known", F.inline(signed)).where("row IS NOT NULL")
    changes = changes.groupBy("known", "row.user_id").agg(F.sum("n").alias("_n"), F.sum(F.col("n") * F.col("row.fraud").cast("int")).alias("_k"))
    # One row with as many entries as there are months.
    months = landings.agg(F.collect_set(_next_month(F.col("timestamp"))).alias("_months"))
    later = F.explode(F.filter("_months", lambda month: month >= F.col("known"))).alias("month")
    sums = changes.crossJoin(F.broadcast(months)).select(later, "user_id", "_n", "_k").groupBy("month", "user_id")
    counts = sums.agg(F.sum("_n").alias("transactions"), F.sum("_k").alias("frauds")).where("transactions > 0")
    return counts.withColumn("risk_score", F.arrow_udf(_scores, "double")("transactions", "frauds"))
