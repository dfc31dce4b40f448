"""Report and rule jobs against their DuckDB statements at sf0.01."""

import pytest

from cardwatch.plans import reporting
from cardwatch.plans.sql import statement
from tests.compare import assert_same

JOBS = {
    "user_statistics": reporting.user_statistics,
    "merchant_statistics": reporting.merchant_statistics,
    "fraud_statistics": reporting.fraud_statistics,
    "rule_score_reason": reporting.rule_score_reason,
    "additive_rule_alerts": reporting.additive_rule_alerts,
    "batch_rescore_history": reporting.batch_rescore_history,
    "run_summary": reporting.run_summary,
    "batch_reports": reporting.batch_reports,
    "location_metrics": reporting.location_metrics,
    "merchant_metrics": reporting.merchant_metrics,
    "user_activity_metrics": reporting.user_activity_metrics,
    "unusual_activity_top_users": reporting.unusual_activity_top_users,
    "merchant_fraud_rate_top": reporting.merchant_fraud_rate_top,
    "daily_alert_rate": reporting.daily_alert_rate,
    "transactions_without_profile": reporting.transactions_without_profile,
    "card_type_conflicts": reporting.card_type_conflicts,
    "first_seen_locations": reporting.first_seen_locations,
    "rule_confusion_by_reason": reporting.rule_confusion_by_reason,
    "land_history_deduplicated": reporting.land_history_deduplicated,
    "landing_replay_report": reporting.landing_replay_report,
    "latest_transactions_per_user": reporting.latest_transactions_per_user,
    "layout_transactions_by_day": reporting.layout_transactions_by_day,
    "layout_transactions_by_user": reporting.layout_transactions_by_user,
}


@pytest.mark.parametrize("name", ["holder_velocity_alerts", "new_location_transactions"])
def test_activity_checks(spark, sf_dir, duck, name):
    assert_same(getattr(reporting, name)(spark, sf_dir), duck, statement(name))
