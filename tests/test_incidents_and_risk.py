"""Incidents, tuned limits and monthly risk scores."""

import datetime as dt

import numpy as np
import pytest

from cardwatch.operators.incidents import fraud_incidents
from cardwatch.operators.places import spelling_directory
from cardwatch.operators.risk import expected_risk, monthly_risk_scores
from cardwatch.plans import monitoring, places
from cardwatch.plans.sql import statement
from tests.compare import assert_same

JOBS = {
    "fraud_incidents": places.fraud_incidents,
    "monthly_risk_scores": monitoring.monthly_risk_scores,
    "tune_amount_limits": monitoring.tune_amount_limits,
}
START = dt.datetime(2025, 1, 1, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_statement(spark, sf_dir, duck, name):
    assert_same(JOBS[name](spark, sf_dir), duck, statement(name), rel=1e-7)


def test_a_long_chain_is_one_incident(spark):
    # Made-up frauds: each shares its holder with the one before and its shop with the next.
    rows = [(f"t{i:02}", START + dt.timedelta(hours=20 * i), f"u{(i + 1) // 2}", f"SHOP {i // 2}" if i % 2 else f"shop  {i // 2}", "x", True) for i in range(30)]
    # Without a merchant or location only the holder counts.
    rows += [("n1", START, "v1", None, "x", True), ("n2", START, "v2", None, "x", True), ("n3", START, "v1", None, None, True), ("ok", START, "v1", "shop 0", "x", False)]
    history = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, user_id string, merchant string, location string, is_flagged_fraud boolean")
    history = history.selectExpr("*", "CAST(NULL AS DECIMAL(18,2)) AS amount")
    found = {r.first_transaction_id: (r.frauds, r.holders, r.amount) for r in fraud_incidents(history, spelling_directory(history)).collect()}
    assert found == {"t00": (30, 16, None), "n1": (2, 1, None), "n2": (1, 1, None)}
    apart = fraud_incidents(history, spelling_directory(history), dt.timedelta(hours=19))
    assert apart.count() == 32


def test_expected_risk():
    few = expected_risk(np.array([1, 1, 100, 100]), np.array([0, 1, 0, 5]))
    assert few[0] < 0.5 < few[1] and few[2] < few[0] and few[3] > few[1]
    # With very many transactions only the share of frauds counts.
    many = expected_risk(np.array([10**10, 10**10, 10**10]), np.array([10**8, 0, 10**9]))
    assert np.allclose(many, [0.5, 0, 1], atol=1e-3)


def test_scores_know_only_what_had_landed(spark):
    def day(month, number):
        return dt.datetime(2025, month, number, tzinfo=dt.timezone.utc)

    rows = [
        ("a", day(1, 5), day(1, 6), "u", False),
        ("a", day(1, 5), day(2, 6), "u", True),  # flagged a month later
        ("b", day(1, 7), day(2, 1), "u", None),  # landed as February begins
        ("c", day(1, 8), day(1, 9), "v", False),
        ("c", day(1, 8), day(2, 9), "u", False),  # found to be another holder's
        ("d", day(2, 3), day(2, 3), "w", True),
    ]
    landings = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, ingested_at timestamp, user_id string, is_flagged_fraud boolean")
    found = sorted((r.month.month, r.user_id, r.transactions, r.frauds) for r in monthly_risk_scores(landings).collect())
    assert found == [(2, "u", 1, 0), (2, "v", 1, 0), (3, "u", 3, 1), (3, "w", 1, 1)]
