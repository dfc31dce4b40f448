"""Per-holder behaviour features.

For a row of holder ``u`` at time ``t`` the N-day frame is ``u``'s rows with
timestamp in ``[t - N days, t]``, both ends inclusive, so rows tied at ``t``
all count.  The previous-row features follow the sequence (timestamp,
transaction_id).

Layout for scale
----------------
Holders whose rows fit into one task are computed whole, see
:mod:`cardwatch.operators.whole_holders`.  The rest of this text is about busier ones.

A holder may own a large share of all rows, so no window is partitioned by
holder alone, and no partition needs a whole frame of a holder's rows.
Time is cut into short blocks (one day by default) and every frame quantity
is written as a value *at an instant*, computed from a running value inside
the instant's (holder, block) partition plus an offset from a small
per-(holder, block) summary:

* counts, exact decimal sums and sums of squares, card-not-present counts:
  running totals; a frame total is the total at ``t`` minus the total of
  rows before ``t - N``, read by a probe row placed just before that
  instant;
* distinct merchants and locations: a value is present in a frame when ``t``
  lies in the union of ``[s, s + N]`` over its occurrences ``s``; merging
  those intervals gives islands, and the distinct count is the number of
  islands opened by ``t`` minus those closed before ``t - N`` (two running
  totals).  Opening and closing need the previous and next occurrence of the
  value, taken within the block or from neighbouring blocks' summaries;
* maxima: time is cut into sub-blocks of N; the frame of ``t`` is the head
  of its sub-block up to ``t`` (a running max, plus earlier blocks of the
  sub-block) and the tail of the previous sub-block from ``t - N`` (a
  descending running max read by the same probe, plus later blocks);
* the previous row: the last earlier row of the block, or the last row of
  the holder's latest earlier block.

All windows run on narrow rows after one exchange on (holder, block) and
are checkpointed once (the call runs that part eagerly); the results meet
the full rows in one join on the transaction id.  Work per
task is bounded by a block of one holder, and every frame grows one row at
a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.config import ensure_checkpoint_dir
from cardwatch.functions import day_of_week, epoch_micros, hour_of_day, is_weekend
from cardwatch.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR
from cardwatch.operators.whole_holders import holder_features

SHORT_DAYS = 7
LONG_DAYS = 30

BEHAVIOUR_COLUMNS = (
    "transactions_last_7days",
    "transactions_last_30days",
    "avg_amount_last_7days",
    "avg_amount_last_30days",
    "max_amount_last_7days",
    "max_amount_last_30days",
    "total_amount_last_7days",
    "total_amount_last_30days",
    "stddev_amount_last_30days",
    "amount_vs_avg_ratio",
    "unique_merchants_last_30days",
    "same_as_prev_location",
    "unique_locations_last_30days",
    "card_not_present_last_30days",
    "card_not_present_ratio",
)

CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "is_weekend")

FEATURE_COLUMNS = (
    CALENDAR_COLUMNS
    + ("prev_transaction_amount", "amount_diff_from_prev")
    + BEHAVIOUR_COLUMNS
)

USER_MERCHANT_COLUMNS = (
    "user_merchant_txn_count",
    "user_merchant_avg_amount",
    "user_merchant_max_amount",
    "user_merchant_stddev_amount",
)


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Hour, day of week (1 Sunday .. 7 Saturday) and weekend flag, in UTC."""
    return df.withColumns(
        {
            "hour_of_day": hour_of_day(ts),
            "day_of_week": day_of_week(ts),
            "is_weekend": is_weekend(ts),
        }
    )


# Row kinds in the windowed stream.
# A probe for frame N sits one microsecond before ``t - N``, in the block of
# ``t - N``: running totals read there cover rows before ``t - N``, and the
# descending max one microsecond after it covers rows from ``t - N`` on.
_OWN, _PROBE_SHORT, _PROBE_LONG, _SUM_MERCHANT, _SUM_LOCATION, _SUM_PREV = range(6)
_TOTALS = ("_n", "_na", "_s", "_q", "_cnp", "_open_merchant", "_close_merchant", "_open_location", "_close_location")


def _value_summary(own: DataFrame, col: str, kind: int) -> DataFrame:
    """Per (holder, value, block): the previous block's last and the next
    block's first occurrence of the value."""
    per_block = (
        own.filter(F.col(col).isNotNull())
        .groupBy("user_id", col, "_b")
        .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    )
    w = Window.partitionBy("user_id", col).orderBy("_b")
    return per_block.select(
        "user_id",
        col,
        "_b",
        F.lag("_last").over(w).alias("_prev_last"),
        F.lead("_first").over(w).alias("_next_first"),
        F.lit(kind).alias("_kind"),
    )


def _previous_row_summary(own: DataFrame) -> DataFrame:
    """Per (holder, block): the last row of the holder's latest earlier block."""
    last = own.groupBy("user_id", "_b").agg(
        F.max(F.struct("_us", "transaction_id", "amount", "location")).alias("_last")
    )
    w = Window.partitionBy("user_id").orderBy("_b")
    carried = F.struct(F.col("_last.amount").alias("a"), F.col("_last.location").alias("l"))
    return last.select("user_id", "_b", F.lag(carried).over(w).alias("_carried"), F.lit(_SUM_PREV).alias("_kind"))


def _islands(rows: DataFrame, part: list[str], col: str, kind: int, frame_us: int) -> DataFrame:
    """Island open/close flags of ``col`` for own rows."""
    own = F.col("_kind") == F.lit(_OWN)
    seq = Window.partitionBy(*part, col).orderBy(F.col("_us").asc_nulls_first(), "transaction_id")
    group = Window.partitionBy(*part, col)
    prev_same = F.coalesce(F.lag("_us").over(seq), F.max(F.when(F.col("_kind") == kind, F.col("_prev_last"))).over(group))
    next_same = F.coalesce(F.lead("_us").over(seq), F.max(F.when(F.col("_kind") == kind, F.col("_next_first"))).over(group))
    present = own & F.col(col).isNotNull()
    return rows.withColumns(
        {
            f"_open_{col}": F.when(
                present & (prev_same.isNull() | (F.col("_us") - prev_same > F.lit(frame_us))), F.lit(1)
            ).otherwise(F.lit(0)),
            f"_close_{col}": F.when(
                present & (next_same.isNull() | (next_same - F.col("_us") > F.lit(frame_us))), F.lit(1)
            ).otherwise(F.lit(0)),
        }
    )


def _block_offsets(rows: DataFrame, block_us: int, frames: dict[str, int]) -> DataFrame:
    """Per (holder, block): totals of all earlier blocks, and per frame the
    max over earlier and later blocks of the same sub-block."""
    totals = rows.groupBy("user_id", "_b").agg(
        *[F.sum(f"{k}_in").alias(k) for k in _TOTALS],
        F.max("_val").alias("_bmax"),
    )
    earlier = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    out = totals.select(
        "user_id",
        "_b",
        "_bmax",
        *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_off") for k in _TOTALS],
    )
    for label, frame_us in frames.items():
        sub = F.floor(F.col("_b") * F.lit(block_us) / F.lit(frame_us))
        before = Window.partitionBy("user_id", sub).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        after = Window.partitionBy("user_id", sub).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumns(
            {
                f"_head_off_{label}": F.max("_bmax").over(before),
                f"_tail_off_{label}": F.max("_bmax").over(after),
            }
        )
    return out.drop("_bmax")


def _instant_values(tx: DataFrame, short_us: int, long_us: int, block_us: int) -> DataFrame:
    """One row per transaction with every frame quantity it needs: values at
    ``t`` from the row itself, and values at ``t - N`` from its probes."""
    def blk(us: Column) -> Column:
        return F.floor(us / F.lit(block_us))

    narrow = tx.select(
        "transaction_id", "user_id", epoch_micros("timestamp").alias("_us"), "amount", "merchant", "location", "card_present"
    )
    own = narrow.withColumns({"_b": blk(F.col("_us")), "_kind": F.lit(_OWN)})
    offsets = {_PROBE_SHORT: short_us, _PROBE_LONG: long_us}
    rows = own
    for kind, offset in offsets.items():
        start = F.col("_us") - F.lit(offset)
        probe = narrow.select(
            "user_id",
            "transaction_id",
            (start - F.lit(1)).alias("_us"),
            blk(start).alias("_b"),
            F.lit(kind).alias("_kind"),
        )
        rows = rows.unionByName(probe, allowMissingColumns=True)
    for col, kind in (("merchant", _SUM_MERCHANT), ("location", _SUM_LOCATION)):
        rows = rows.unionByName(_value_summary(own, col, kind), allowMissingColumns=True)
    rows = rows.unionByName(_previous_row_summary(own), allowMissingColumns=True)

    part = ["user_id", "_b"]
    rows = rows.repartition(*part)
    rows = _islands(rows, part, "merchant", _SUM_MERCHANT, long_us)
    rows = _islands(rows, part, "location", _SUM_LOCATION, long_us)

    is_own = F.col("_kind") == F.lit(_OWN)
    inputs = {
        "_n": F.when(is_own, F.lit(1)).otherwise(F.lit(0)),
        "_na": F.when(is_own & F.col("amount").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        "_s": F.when(is_own, F.col("amount")),
        "_q": F.when(is_own, F.col("amount") * F.col("amount")),
        "_cnp": F.when(is_own & (F.col("card_present") == F.lit(False)), F.lit(1)).otherwise(F.lit(0)),
        **{f"_{e}_{c}": F.col(f"_{e}_{c}") for e in ("open", "close") for c in ("merchant", "location")},
    }
    rows = rows.withColumns({f"{k}_in": v for k, v in inputs.items()}).withColumn(
        "_val", F.when(is_own, F.col("amount"))
    )
    in_order = Window.partitionBy(*part).orderBy(F.col("_us").asc_nulls_first(), "transaction_id")
    before_row = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(
        {
            "_prev_in": F.last(
                F.when(is_own, F.struct(F.col("amount").alias("a"), F.col("location").alias("l"))), ignorenulls=True
            ).over(before_row),
            "_carried_in": F.max(F.when(F.col("_kind") == F.lit(_SUM_PREV), F.col("_carried"))).over(
                Window.partitionBy(*part)
            ),
        }
    )
    running = Window.partitionBy(*part).orderBy(F.col("_us").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns(
        {**{f"{k}_run": F.sum(f"{k}_in").over(running) for k in _TOTALS}, "_max_run": F.max("_val").over(running)}
    )
    # Descending time: rows from one microsecond after the current row on.
    falling = Window.partitionBy(*part).orderBy(F.col("_us").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_fall", F.max("_val").over(falling))
    # The block totals are aggregated from these rows and joined back to
    # them; a reliable checkpoint (in the shared checkpoint folder, kept
    # across executor loss) stops Spark from computing the windows twice
    # and keeps the (holder, block) partitioning for both uses.
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)

    frames = {"short": short_us, "long": long_us}
    joined = rows.join(_block_offsets(rows, block_us, frames), part, "left")

    def at(k: str) -> Column:
        return F.coalesce(F.col(f"{k}_run"), F.lit(0)) + F.col(f"{k}_off")

    kind = F.col("_kind")
    values = joined.select(
        "transaction_id",
        kind,
        *[at(k).alias(k) for k in _TOTALS],
        F.greatest(F.col("_max_run"), F.col("_head_off_short")).alias("_head_short"),
        F.greatest(F.col("_max_run"), F.col("_head_off_long")).alias("_head_long"),
        F.greatest(F.col("_max_fall"), F.col("_tail_off_short")).alias("_tail_short"),
        F.greatest(F.col("_max_fall"), F.col("_tail_off_long")).alias("_tail_long"),
        F.coalesce(F.col("_prev_in"), F.col("_carried_in")).alias("_prev"),
    ).filter(kind.isin(_OWN, _PROBE_SHORT, _PROBE_LONG))

    def pick(k: int, c: str) -> Column:
        return F.max(F.when(kind == F.lit(k), F.col(c)))

    picked = [
        *[pick(_OWN, k).alias(f"{k}_now") for k in _TOTALS],
        *[pick(_PROBE_SHORT, k).alias(f"{k}_short") for k in ("_n", "_na", "_s")],
        *[pick(_PROBE_LONG, k).alias(f"{k}_long") for k in ("_n", "_na", "_s", "_q", "_cnp", "_close_merchant", "_close_location")],
        pick(_OWN, "_head_short").alias("_head_short"),
        pick(_OWN, "_head_long").alias("_head_long"),
        pick(_PROBE_SHORT, "_tail_short").alias("_tail_short"),
        pick(_PROBE_LONG, "_tail_long").alias("_tail_long"),
        F.max(F.when(kind == F.lit(_OWN), F.col("_prev"))).alias("_prev"),
    ]
    return values.groupBy("transaction_id").agg(*picked)


def transaction_features(
    tx: DataFrame,
    short_days: int = SHORT_DAYS,
    long_days: int = LONG_DAYS,
    block_hours: int = 24,
    merchant_history: bool = False,
    whole_rows: int = 200_000,
    merchant_totals: bool = False,
) -> DataFrame:
    """Adds the calendar, previous-row and short/long-frame behaviour
    features (7 and 30 days by default) and, with ``merchant_history``, those of
    :func:`cumulative_user_merchant_stats` or, with ``merchant_totals``, those of
    :func:`user_merchant_stats` (NULL without a merchant).

    All input columns are kept; one output row per input row, which must be
    unique on ``transaction_id``.  ``block_hours`` must divide both frames.
    ``tx`` is read more than once.

    Holders with up to ``whole_rows`` rows are computed whole, many to a task; the
    time of busier ones is cut into blocks.  Both give the same values.
    """
    def whole(rows: DataFrame) -> DataFrame:
        merchants = "so far" if merchant_history else "all" if merchant_totals else None
        return _whole_holder_features(rows, short_days, long_days, merchants)

    def divided(rows: DataFrame) -> DataFrame:
        if merchant_history:
            rows = cumulative_user_merchant_stats(rows)
        elif merchant_totals:
            rows = rows.join(user_merchant_stats(rows), ["user_id", "merchant"], "left")
        return _divided_holder_features(rows, short_days, long_days, block_hours)

    if not whole_rows:
        return divided(tx)
    counts = tx.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    # At most one holder for every ``whole_rows`` rows.
    busy = [row.user_id for row in counts.where(F.col("_rows") > whole_rows).select("user_id").collect()]
    if not busy:
        return whole(tx)
    is_busy = F.coalesce(F.col("user_id").isin(busy), F.lit(False))
    # Dividing holders reads their rows many times, so these are set apart once.
    ensure_checkpoint_dir(tx.sparkSession)
    return whole(tx.where(~is_busy)).unionByName(divided(tx.where(is_busy).checkpoint()))


def _whole_holder_features(tx: DataFrame, short_days: int, long_days: int, merchants: str | None) -> DataFrame:
    """One exchange and sort by holder, then one pass over the rows."""
    names = {
        c.replace("30days", f"{long_days}days").replace("7days", f"{short_days}days"): c
        for c in FEATURE_COLUMNS + (USER_MERCHANT_COLUMNS if merchants else ())
        if c not in CALENDAR_COLUMNS
    }
    schema = T.StructType(list(tx.schema.fields))
    for name, column in names.items():
        counted = column.startswith(("transactions", "card_not_present_last")) or column.endswith("txn_count")
        kind = T.LongType() if counted else T.IntegerType() if column.startswith(("unique", "same")) else T.DoubleType()
        schema = schema.add(name, kind)
    short, long = ((days, days * MICROS_PER_DAY) for days in (short_days, long_days))
    ordered = tx.repartition("user_id").sortWithinPartitions("user_id", "timestamp", "transaction_id")
    return calendar_features(ordered.mapInArrow(holder_features(short, long, merchants, list(names)), schema))


def _divided_holder_features(tx: DataFrame, short_days: int, long_days: int, block_hours: int) -> DataFrame:
    short_us, long_us = short_days * MICROS_PER_DAY, long_days * MICROS_PER_DAY
    block_us = block_hours * MICROS_PER_HOUR
    if short_days > long_days or short_us % block_us or long_us % block_us:
        raise ValueError("frames must be ordered and whole multiples of the block")
    values = _instant_values(tx, short_us, long_us, block_us)
    framed = tx.join(values, "transaction_id", "left")

    def diff(k: str, label: str) -> Column:
        return F.col(f"{k}_now") - F.coalesce(F.col(f"{k}_{label}"), F.lit(0))

    n = {lab: diff("_n", lab) for lab in ("short", "long")}
    na = {lab: diff("_na", lab) for lab in ("short", "long")}
    total = {lab: diff("_s", lab) for lab in ("short", "long")}
    q30 = diff("_q", "long")
    cnp30 = diff("_cnp", "long")

    def avg(lab: str) -> Column:
        return F.try_divide(total[lab].cast("double"), na[lab].cast("double"))

    variance_num = na["long"] * q30 - total["long"] * total["long"]
    stddev = F.when(
        na["long"] >= 2,
        F.sqrt(F.greatest(variance_num.cast("double"), F.lit(0.0)) / (na["long"] * (na["long"] - 1)).cast("double")),
    )
    features = {
        "prev_transaction_amount": F.col("_prev.a").cast("double"),
        "amount_diff_from_prev": (F.col("amount") - F.col("_prev.a")).cast("double"),
        f"transactions_last_{short_days}days": n["short"].cast("bigint"),
        f"transactions_last_{long_days}days": n["long"].cast("bigint"),
        f"avg_amount_last_{short_days}days": avg("short"),
        f"avg_amount_last_{long_days}days": avg("long"),
        f"max_amount_last_{short_days}days": F.greatest("_head_short", "_tail_short").cast("double"),
        f"max_amount_last_{long_days}days": F.greatest("_head_long", "_tail_long").cast("double"),
        f"total_amount_last_{short_days}days": F.when(na["short"] > 0, total["short"].cast("double")),
        f"total_amount_last_{long_days}days": F.when(na["long"] > 0, total["long"].cast("double")),
        f"stddev_amount_last_{long_days}days": stddev,
        "amount_vs_avg_ratio": F.try_divide(F.col("amount").cast("double"), avg("long")),
        f"unique_merchants_last_{long_days}days": (
            F.col("_open_merchant_now") - F.coalesce(F.col("_close_merchant_long"), F.lit(0))
        ).cast("int"),
        "same_as_prev_location": F.when(F.col("location") == F.col("_prev.l"), F.lit(1)).otherwise(F.lit(0)),
        f"unique_locations_last_{long_days}days": (
            F.col("_open_location_now") - F.coalesce(F.col("_close_location_long"), F.lit(0))
        ).cast("int"),
        f"card_not_present_last_{long_days}days": cnp30.cast("bigint"),
        "card_not_present_ratio": F.try_divide(cnp30.cast("double"), n["long"].cast("double")),
    }
    return calendar_features(framed).withColumns(features).select(*tx.columns, *CALENDAR_COLUMNS, *features)


def user_merchant_stats(tx: DataFrame) -> DataFrame:
    """Per holder and exact merchant (NULL merchants form one group per
    holder), over all rows: count, mean, max and sample deviation."""
    return tx.groupBy("user_id", "merchant").agg(
        F.count(F.lit(1)).alias("user_merchant_txn_count"),
        F.try_divide(F.sum("amount").cast("double"), F.count("amount").cast("double")).alias(
            "user_merchant_avg_amount"
        ),
        F.max("amount").cast("double").alias("user_merchant_max_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("user_merchant_stddev_amount"),
    )


def cumulative_user_merchant_stats(tx: DataFrame, block_days: int = 1) -> DataFrame:
    """Adds, per row, the count, mean, max and sample deviation of the
    amounts of the same holder and exact merchant with timestamp no later
    than the row's own (ties included).  Rows with a NULL merchant get NULLs.
    All input columns are kept.

    The running aggregates are split by time block: each block's rows are
    aggregated in their own partition and the totals of earlier blocks are
    added from a small per-(holder, merchant, block) summary, so one busy
    holder-merchant pair is spread over many tasks.
    """
    block_us = block_days * MICROS_PER_DAY
    keyed = tx.filter(F.col("merchant").isNotNull()).withColumn("_us", epoch_micros("timestamp"))
    keyed = keyed.withColumn("_blk", F.floor(F.col("_us") / F.lit(block_us)))
    part = ["user_id", "merchant", "_blk"]
    running = Window.partitionBy(*part).orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    parts = {
        "_n": F.count(F.lit(1)),
        "_na": F.count("amount"),
        "_s": F.sum("amount"),
        "_q": F.sum(F.col("amount") * F.col("amount")),
        "_m": F.max("amount"),
    }
    within = keyed.withColumns({k: agg.over(running) for k, agg in parts.items()})
    totals = keyed.groupBy(*part).agg(*[agg.alias(k) for k, agg in parts.items()])
    earlier = Window.partitionBy("user_id", "merchant").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part,
        *[(F.max(k) if k == "_m" else F.sum(k)).over(earlier).alias(f"{k}_before") for k in parts],
    )
    joined = within.join(offsets, part, "left")

    def plus(k: str) -> Column:
        return F.coalesce(F.col(k), F.lit(0)) + F.coalesce(F.col(f"{k}_before"), F.lit(0))

    n, na, s, q = plus("_n"), plus("_na"), plus("_s"), plus("_q")
    variance_num = na * q - s * s
    stats = joined.withColumns(
        {
            "user_merchant_txn_count": n.cast("bigint"),
            "user_merchant_avg_amount": F.when(na > 0, s.cast("double") / na.cast("double")),
            "user_merchant_max_amount": F.greatest(F.col("_m"), F.col("_m_before")).cast("double"),
            "user_merchant_stddev_amount": F.when(
                na >= 2,
                F.sqrt(
                    F.greatest(variance_num.cast("double"), F.lit(0.0)) / (na * (na - 1)).cast("double")
                ),
            ),
        }
    ).select(*tx.columns, *USER_MERCHANT_COLUMNS)
    no_merchant = tx.filter(F.col("merchant").isNull()).withColumns(
        {c: F.lit(None).cast("bigint" if c.endswith("count") else "double") for c in USER_MERCHANT_COLUMNS}
    )
    return stats.unionByName(no_merchant)
