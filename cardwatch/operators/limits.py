"""The best amount limit of the high-amount rule for each spending pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import split_bucket
from cardwatch.functions.rules import HIGH_AMOUNT


def _f1(hits: Column, alerts: Column, frauds: Column) -> Column:
    return F.coalesce(F.try_divide(2.0 * hits, (alerts + frauds).cast("double")), F.lit(0.0))


def tuned_amount_limits(history: DataFrame, profiles: DataFrame, fixed_limit: float = HIGH_AMOUNT) -> DataFrame:
    """For each spending pattern the amount above which an alert has the best F1 in the
    training split, and how it and ``fixed_limit`` do in the test split.

    Transactions are counted by holder and amount before they meet the profiles, then
    by pattern and amount.  What lies above an amount is the sum of the whole units of
    money above its own, plus what its own unit has above it, so that no task has to put
    all amounts of a pattern in order.
    """
    fraud, train = F.coalesce("is_flagged_fraud", F.lit(False)), split_bucket("transaction_id") < 80
    sums = ("train_rows", "train_frauds", "test_rows", "test_frauds")
    counted = history.groupBy("user_id", "amount").agg(
        *[F.count_if(condition).alias(name) for name, condition in zip(sums, (train, train & fraud, ~train, ~train & fraud), strict=True)]
    )
    pattern = profiles.select("user_id", F.lower("spending_pattern").alias("spending_pattern"))
    amounts = counted.join(pattern, "user_id", "left").groupBy("spending_pattern", "amount").agg(*[F.sum(name).alias(name) for name in sums])

    unit = F.floor("amount").alias("_unit")
    priced = amounts.where("amount IS NOT NULL AND train_rows > 0").select("*", unit)
    units = priced.groupBy("spending_pattern", "_unit").agg(F.sum("train_rows").alias("_rows"), F.sum("train_frauds").alias("_frauds"))
    higher = Window.partitionBy("spending_pattern").orderBy(F.desc("_unit")).rowsBetween(Window.unboundedPreceding, -1)
    units = units.select(
        F.col("spending_pattern").alias("_pattern"), F.col("_unit").alias("_whole"),
        F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_rows"), F.coalesce(F.sum("_frauds").over(higher), F.lit(0)).alias("_frauds"),
    )
    above = Window.partitionBy("spending_pattern", "_unit").orderBy(F.desc("amount")).rowsBetween(Window.unboundedPreceding, -1)
    own = [F.coalesce(F.sum(name).over(above), F.lit(0)) for name in ("train_rows", "train_frauds")]
    within = priced.select("spending_pattern", "_unit", "amount", own[0].alias("_own_rows"), own[1].alias("_own_frauds"))
    # Frauds without an amount count too: no limit catches them.
    frauds = amounts.groupBy(F.col("spending_pattern").alias("_group")).agg(F.sum("train_frauds").alias("_all"))
    candidates = within.join(units, F.col("spending_pattern").eqNullSafe(F.col("_pattern")) & (F.col("_unit") == F.col("_whole")))
    candidates = candidates.join(frauds, F.col("spending_pattern").eqNullSafe(F.col("_group")))
    f1 = _f1(F.col("_frauds") + F.col("_own_frauds"), F.col("_rows") + F.col("_own_rows"), F.col("_all"))
    limits = candidates.groupBy(F.col("spending_pattern").alias("_tuned")).agg(F.max(F.struct(f1.alias("f1"), "amount"))["amount"].alias("amount_limit"))

    tested = amounts.join(limits, F.col("spending_pattern").eqNullSafe(F.col("_tuned")))

    def caught(limit: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("amount") > limit, F.col(name))), F.lit(0))

    fixed = F.lit(fixed_limit)
    result = tested.groupBy("spending_pattern", "amount_limit").agg(
        F.sum("test_rows").alias("test_rows"),
        F.sum("test_frauds").alias("frauds"),
        caught(F.col("amount_limit"), "test_rows").alias("alerts"),
        caught(F.col("amount_limit"), "test_frauds").alias("hits"),
        _f1(caught(fixed, "test_frauds"), caught(fixed, "test_rows"), F.sum("test_frauds")).alias("f1_at_1000"),
    )
    return result.select(
        "spending_pattern", F.col("amount_limit").cast("decimal(18,2)").alias("amount_limit"), "test_rows", "frauds", "alerts", "hits",
        _f1(F.col("hits"), F.col("alerts"), F.col("frauds")).alias("f1"), "f1_at_1000",
    )
