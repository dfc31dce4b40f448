"""The lasting keyed tables and the jobs that merge into them."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardwatch.config import table_home
from cardwatch.plans import common, monitoring, reporting
from cardwatch.plans.sql import statement
from cardwatch.schemas import MESSAGE_TABLE_SCHEMA
from cardwatch.sources.messages import parse_records
from cardwatch.sources.stored import current_table
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


def _files(folder):
    paths = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.path.getmtime(path) for path in paths}


@pytest.fixture
def growing_tables(spark, tmp_path):
    """A folder of tables whose landing log lacks its last month."""
    folder, source = str(tmp_path / "tables"), os.path.join(data_root(), "sf0.001")
    os.makedirs(folder)
    for name in ("card_txn_messages", "txn_reviews"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    early = "SELECT * FROM card_txn_history WHERE ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'"
    duck_for(source).execute(f"COPY ({early}) TO '{folder}/card_txn_history.parquet'")
    return folder


def test_verdicts_close_the_review_loop(spark, sf_dir, duck):
    for _ in range(2):
        assert_same(monitoring.apply_review_verdicts(spark, sf_dir), duck, statement("apply_review_verdicts"))
    unmatched = current_table(spark, table_home(spark, sf_dir), "unmatched_verdicts")
    want = "SELECT * FROM txn_reviews WHERE is_confirmed_fraud IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM card_txn_history)"
    assert_same(unmatched, duck, want)


def test_alerts_of_all_runs_are_kept_once(spark, sf_dir):
    first = reporting.fraud_alert_records(spark, sf_dir).count()
    reporting.batch_rescore_history(spark, sf_dir)
    home = table_home(spark, sf_dir)
    alerts = common.stored_alerts(spark, sf_dir).read()
    assert first == alerts.count() == alerts.select("alert_id").distinct().count() > 0
    run = spark.read.parquet(f"{home}/rescoring_runs").where("scorer = 'rules'").orderBy(F.desc("run_at")).first()
    assert run.alerts_raised == first and run.rows_processed == current_table(spark, home, "predictions/rules").count()


def test_a_repeated_key_does_not_reject_a_record(spark):
    # Made-up payload of a valid transaction that has its amount twice.
    payload = '{"transaction_id": "t", "user_id": "u", "timestamp": "2025-05-01T00:00:00", "amount": 1, "amount": 2.5}'
    record = spark.createDataFrame([(0, 1, None, "topic", None, payload)], MESSAGE_TABLE_SCHEMA)
    parsed = parse_records(record).first()
    assert parsed.reason is None and float(parsed.amount) == 2.5
