"""Rolling features on rows built here, against hand-worked values and a
brute-force computation."""

import datetime as dt
import math
import random
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.functions import additive_score, first_match_reason, first_match_score
from cardwatch.operators import feature_store
from cardwatch.operators.features import USER_MERCHANT_COLUMNS, transaction_features, user_merchant_stats
from cardwatch.operators.feature_store import point_in_time_features
from cardwatch.operators.whole_holders import frame_starts, whole_groups
from cardwatch.schemas import TRANSACTION_SCHEMA

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def _tx(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def _row(tid, user, ts, amount, merchant, location, present):
    return (tid, user, ts, None if amount is None else Decimal(amount), merchant, location, present, "visa")


# Made-up rows for one holder, chosen to sit on frame edges.
FRAME_ROWS = [
    _row("t1", "u", dt.datetime(2024, 1, 1, tzinfo=UTC), "10", "A", "X", True),
    _row("t2", "u", dt.datetime(2024, 1, 8, tzinfo=UTC), "20", "A", "X", False),
    _row("t3", "u", dt.datetime(2024, 1, 8, 0, 0, 0, 1, tzinfo=UTC), "30", "B", "Y", True),
    _row("t4", "u", dt.datetime(2024, 1, 31, tzinfo=UTC), "40", "B", "Y", None),
    _row("t5", "u", dt.datetime(2024, 1, 31, tzinfo=UTC), "50", None, None, False),
    _row("t6", "u", dt.datetime(2024, 3, 15, tzinfo=UTC), "0", "A", "X", True),
    # Months later, after empty blocks: the previous row is carried in.
    _row("t7", "u", dt.datetime(2024, 6, 1, tzinfo=UTC), "5", "A", "X", True),
]

# id: (7d count, 30d count, 30d total, 30d stddev, ratio, merchants, prev amount, same location, card not present)
EXPECTED = {
    "t1": (1, 1, 10.0, None, 1.0, 1, None, 0, 0),
    "t2": (2, 2, 30.0, 7.0711, 1.3333, 1, 10.0, 1, 1),
    "t3": (2, 3, 60.0, 10.0, 1.5, 2, 20.0, 0, 1),
    "t4": (2, 5, 150.0, 15.8114, 1.3333, 2, 30.0, 1, 2),
    "t5": (2, 5, 150.0, 15.8114, 1.6667, 2, 40.0, 0, 2),
    "t6": (1, 1, 0.0, None, None, 1, 50.0, 0, 0),
    "t7": (1, 1, 5.0, None, 1.0, 1, 0.0, 1, 0),
}


def _close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


#: Holders with more rows than this are divided over several tasks.
WHOLE_ROWS = pytest.mark.parametrize("whole_rows", [0, 100, 200_000])


@WHOLE_ROWS
def test_frame_edges(spark, whole_rows):
    got = {r["transaction_id"]: r for r in transaction_features(_tx(spark, FRAME_ROWS), whole_rows=whole_rows).collect()}
    for tid, want in EXPECTED.items():
        r = got[tid]
        have = (
            r["transactions_last_7days"],
            r["transactions_last_30days"],
            r["total_amount_last_30days"],
            r["stddev_amount_last_30days"],
            r["amount_vs_avg_ratio"],
            r["unique_merchants_last_30days"],
            r["prev_transaction_amount"],
            r["same_as_prev_location"],
            r["card_not_present_last_30days"],
        )
        for a, b in zip(have, want):
            assert _close(a, b), (tid, have, want)


def _brute(rows):
    """Every feature by scanning all rows of the holder for every row."""
    out = {}
    for r in rows:
        tid, user, ts, amount, merchant, location, present, _ = r
        mine = [x for x in rows if x[1] == user]
        seq = sorted(mine, key=lambda x: (x[2], x[0]))
        i = seq.index(r)
        prev = seq[i - 1] if i > 0 else None

        def frame(days):
            return [x for x in mine if ts - dt.timedelta(days=days) <= x[2] <= ts]

        f7, f30 = frame(7), frame(30)
        a7 = [float(x[3]) for x in f7 if x[3] is not None]
        a30 = [float(x[3]) for x in f30 if x[3] is not None]
        avg30 = sum(a30) / len(a30) if a30 else None
        sd = None
        if len(a30) >= 2:
            m = sum(a30) / len(a30)
            sd = math.sqrt(sum((v - m) ** 2 for v in a30) / (len(a30) - 1))
        cnp = sum(1 for x in f30 if x[6] is False)
        out[tid] = {
            "transactions_last_7days": len(f7),
            "transactions_last_30days": len(f30),
            "avg_amount_last_7days": sum(a7) / len(a7) if a7 else None,
            "avg_amount_last_30days": avg30,
            "max_amount_last_7days": max(a7) if a7 else None,
            "max_amount_last_30days": max(a30) if a30 else None,
            "total_amount_last_7days": sum(a7) if a7 else None,
            "total_amount_last_30days": sum(a30) if a30 else None,
            "stddev_amount_last_30days": sd,
            "amount_vs_avg_ratio": None if amount is None or not avg30 else float(amount) / avg30,
            "unique_merchants_last_30days": len({x[4] for x in f30 if x[4] is not None}),
            "unique_locations_last_30days": len({x[5] for x in f30 if x[5] is not None}),
            "same_as_prev_location": 1 if prev is not None and location is not None and prev[5] == location else 0,
            "prev_transaction_amount": None if prev is None or prev[3] is None else float(prev[3]),
            "card_not_present_last_30days": cnp,
            "card_not_present_ratio": cnp / len(f30),
        }
        same = [x for x in mine if merchant is not None and x[4] == merchant and x[2] <= ts]
        amts = [float(x[3]) for x in same if x[3] is not None]
        out[tid]["user_merchant_txn_count"] = len(same) if merchant is not None else None
        out[tid]["user_merchant_max_amount"] = max(amts) if amts else None
        out[tid]["user_merchant_avg_amount"] = sum(amts) / len(amts) if amts else None
    return out


def _random_rows(seed, n):
    """Made-up transactions for the test: random times, amounts and text."""
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    times = []
    for i in range(n):
        # One heavy holder, a few light ones; some timestamps repeat.
        user = "heavy" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        if times and rnd.random() < 0.1:
            ts = rnd.choice(times)
        else:
            ts = start + dt.timedelta(seconds=rnd.randint(0, 150 * 86400))
        times.append(ts)
        amount = None if rnd.random() < 0.05 else f"{rnd.uniform(-50, 3000):.2f}"
        merchant = None if rnd.random() < 0.05 else rnd.choice(["M1", "M2", "M3", "m1", "M1 "])
        location = None if rnd.random() < 0.05 else rnd.choice(["X", "Y", "FOREIGN", "foreign"])
        present = rnd.choice([True, False, None])
        rows.append(_row(f"r{i:04d}", user, ts, amount, merchant, location, present))
    return rows


@WHOLE_ROWS
@pytest.mark.parametrize("seed", [1, 2])
def test_features_match_brute_force(spark, seed, whole_rows):
    rows = _random_rows(seed, 400)
    want = _brute(rows)
    df = transaction_features(_tx(spark, rows), merchant_history=True, whole_rows=whole_rows)
    got = {r["transaction_id"]: r.asDict() for r in df.collect()}
    assert len(got) == len(rows)
    for tid, w in want.items():
        for col, value in w.items():
            assert _close(got[tid][col], value, 1e-9), (tid, col, got[tid][col], value)


@WHOLE_ROWS
def test_all_input_columns_are_kept(spark, whole_rows):
    rows = _tx(spark, _random_rows(3, 200)).withColumn("_sent", F.col("merchant"))
    found = transaction_features(rows, merchant_history=True, whole_rows=whole_rows).select(*rows.columns)
    assert found.count() == 200 and rows.exceptAll(found).isEmpty()


@WHOLE_ROWS
def test_merchant_totals_cover_later_rows(spark, whole_rows):
    rows = _tx(spark, _random_rows(6, 300))
    found = transaction_features(rows, merchant_totals=True, whole_rows=whole_rows)
    totals = {(r.user_id, r.merchant): r for r in user_merchant_stats(rows).collect()}
    for row in found.collect():
        for name in USER_MERCHANT_COLUMNS:
            expected = None if row.merchant is None else totals[row.user_id, row.merchant][name]
            assert row[name] == (None if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-6)), name


def test_busy_holders_are_set_apart_without_a_join(spark):
    found = transaction_features(_tx(spark, _random_rows(4, 300)), whole_rows=100)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "LeftAnti" not in plan and "LeftSemi" not in plan


RULE_ROWS = [
    ("1000.00", "X", 5.0, 0.1, 0.1),
    ("1000.01", "X", 5.0, 0.7, 0.4),
    ("1000.00", "FOREIGN", 5.01, 0.6, 0.5),
    ("1000.01", "FOREIGN", 5.01, 0.7, 0.8),
    ("10.00", "foreign", 1.0, 0.1, 0.1),
    (None, None, None, 0.1, 0.1),
]


def test_rules(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(None if a is None else Decimal(a), loc, ratio) for a, loc, ratio, _, _ in RULE_ROWS],
        "amount decimal(18,2), location string, ratio double",
    )
    out = df.select(
        first_match_score().alias("plain"),
        first_match_reason().alias("reason"),
        additive_score(F.col("amount") > 1000, F.col("ratio") > 5).alias("additive"),
    ).collect()
    for r, (_, _, _, plain, additive) in zip(out, RULE_ROWS):
        assert r["plain"] == plain and r["additive"] == additive
    assert [r["reason"] for r in out][:3] == ["Normal transaction", "High amount transaction", "Foreign transaction"]


def test_trailing_hour_matches_brute_force(spark):
    from cardwatch.operators.velocity import trailing_activity

    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1, 22, tzinfo=UTC)
    rows = []
    for i in range(300):
        # Dense activity around day boundaries so frames cross blocks.
        ts = start + dt.timedelta(seconds=rnd.randint(0, 3 * 3600)) + DAY * rnd.randint(0, 2)
        amount = None if rnd.random() < 0.1 else f"{rnd.uniform(1, 500):.2f}"
        rows.append(_row(f"v{i:03d}", rnd.choice(["p", "q"]), ts, amount, "M", "X", True))
    got = {r["transaction_id"]: r for r in trailing_activity(_tx(spark, rows)).collect()}
    for r in rows:
        frame = [x for x in rows if x[1] == r[1] and r[2] - dt.timedelta(hours=1) <= x[2] <= r[2]]
        amounts = [float(x[3]) for x in frame if x[3] is not None]
        assert got[r[0]]["frame_transactions"] == len(frame)
        assert _close(got[r[0]]["frame_amount"], sum(amounts) if amounts else None, 1e-9)


@WHOLE_ROWS
def test_features_at_sub_block_boundaries(spark, whole_rows):
    # Made-up rows around 2024-01-18 00:00 UTC, a multiple of both 7 and 30
    # days since the epoch, where a frame's maximum switches sub-blocks.
    edge = dt.datetime(2024, 1, 18, tzinfo=UTC)
    offsets = [-30 * DAY, -30 * DAY + dt.timedelta(microseconds=1), -7 * DAY, -DAY, dt.timedelta(0),
               dt.timedelta(0), dt.timedelta(microseconds=1), 7 * DAY, 30 * DAY, 37 * DAY]
    amounts = ["900.00", "5.00", "700.00", "3.00", "1.00", "2.00", "4.00", "6.00", "8.00", None]
    rows = [
        _row(f"e{i}", "u", edge + off, amt, "M" if i % 2 else "N", "X" if i % 3 else "Y", i % 2 == 0)
        for i, (off, amt) in enumerate(zip(offsets, amounts))
    ]
    want = _brute(rows)
    found = transaction_features(_tx(spark, rows), merchant_history=True, whole_rows=whole_rows)
    got = {r["transaction_id"]: r.asDict() for r in found.collect()}
    for tid, w in want.items():
        for col, value in w.items():
            assert _close(got[tid][col], value, 1e-9), (tid, col, got[tid][col], value)


def test_whole_groups_are_never_divided():
    batches = [pa.record_batch([pa.array(list(text))], names=["user_id"]) for text in ("aab", "bb", "", "bcc", "d", "deee", "e")]
    found = ["".join(table.column("user_id").to_pylist()) for table in whole_groups(iter(batches), "user_id", 4)]
    assert "".join(found) == "aabbbbccddeeee" and len(found) > 2
    assert all(left[-1] != right[0] for left, right in zip(found, found[1:]))


def test_frames_of_times_far_apart():
    group = np.array([0, 0, 0, 1, 1, 2])
    time = np.array([-(10**17), 0, 5, -(10**17), 3 * 10**18, 7])
    assert frame_starts(group, time, 5).tolist() == [0, 1, 1, 3, 4, 5]


def test_new_row_stored_under_another_holder(spark):
    # Made-up rows: t1 is stored under a holder without new rows, and sent again under u.
    stored = _tx(spark, [_row("t1", "v", dt.datetime(2024, 1, 1, tzinfo=UTC), "10", "A", "X", True)])
    new = _tx(spark, [_row(t, "u", dt.datetime(2024, 1, 2, tzinfo=UTC), "20", "A", "X", True) for t in ("t1", "t2")])
    profiles = spark.createDataFrame([], "user_id string, risk_score double, spending_pattern string")
    found = {r.transaction_id: (r.user_id, r.transactions_last_30days) for r in point_in_time_features(new, stored, profiles).collect()}
    assert found == {"t1": ("v", 1), "t2": ("u", 1)}


@pytest.mark.parametrize("whole_rows", [0, 200_000])
def test_point_in_time_features_return_further_columns(spark, monkeypatch, whole_rows):
    monkeypatch.setattr(feature_store, "transaction_features", partial(transaction_features, whole_rows=whole_rows))
    # Made-up rows of one holder, one of them without a merchant.
    flags = {"a": True, "b": False, "c": None}
    rows = [_row(t, "u", dt.datetime(2024, 1, 2, tzinfo=UTC), "20", None if t == "a" else "A", "X", True) for t in flags]
    flag = F.when(F.col("transaction_id") == "a", True).when(F.col("transaction_id") == "b", False)
    new = _tx(spark, rows).withColumn("is_flagged_fraud", flag)
    profiles = spark.createDataFrame([], "user_id string, risk_score double, spending_pattern string")
    found = point_in_time_features(new, new.limit(0), profiles, ("is_flagged_fraud",))
    assert found.columns == [*feature_store.MODEL_INPUT_COLUMNS, "is_flagged_fraud"]
    assert {r.transaction_id: r.is_flagged_fraud for r in found.collect()} == flags
