"""Review, profile, evaluation, sketch and split jobs."""

import math

import pytest

from cardwatch.plans import monitoring

JOBS = {
    "latest_review_per_transaction": monitoring.latest_review_per_transaction,
    "review_queue": monitoring.review_queue,
    "review_backlog": monitoring.review_backlog,
    "reviewer_workload": monitoring.reviewer_workload,
    "alert_review_outcomes": monitoring.alert_review_outcomes,
    "apply_cardholder_updates": monitoring.apply_cardholder_updates,
    "profile_as_of_transaction": monitoring.profile_as_of_transaction,
    "rule_auc": monitoring.rule_auc,
    "rule_f1": monitoring.rule_f1,
    "score_threshold_sweep": monitoring.score_threshold_sweep,
    "split_train_test": monitoring.split_train_test,
}


CUR = """WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER
 (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn FROM card_txn_history) WHERE rn = 1)"""


def test_approx_unique_users_within_bound(spark, sf_dir, duck):
    got = {r["merchant"]: r for r in monitoring.approx_merchant_unique_users(spark, sf_dir).collect()}
    exact = duck.sql(f"{CUR} SELECT merchant, count(*), count(DISTINCT user_id) FROM cur GROUP BY merchant").fetchall()
    assert len(got) == len(exact)
    for merchant, n, users in exact:
        row = got[merchant]
        assert row["transaction_count"] == n
        assert row["approx_unique_users"] >= 1
        assert abs(row["approx_unique_users"] - users) <= 0.05 * users


def test_approx_quantiles_within_rank_bound(spark, sf_dir, duck):
    got = {r["spending_pattern"]: r for r in monitoring.approx_amount_quantiles(spark, sf_dir).collect()}
    groups = duck.sql(
        f"""{CUR} SELECT p.spending_pattern, list(CAST(c.amount AS DOUBLE) ORDER BY c.amount) FILTER (WHERE c.amount IS NOT NULL)
        FROM cur c LEFT JOIN cardholders p USING (user_id) GROUP BY p.spending_pattern"""
    ).fetchall()
    assert len(got) == len(groups)
    for pattern, amounts in groups:
        amounts = amounts or []
        row = got[pattern]
        assert row["transactions"] == len(amounts)
        n = len(amounts)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert row[col] is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
            assert positions, f"{col} is not an amount of the group"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9 or (
                positions[0] <= target <= positions[-1]
            )
