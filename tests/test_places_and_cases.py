"""Spellings, purchase points, learned profiles, alert cases and analysts' SQL."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardwatch.config import table_home
from cardwatch.operators.places import spelling_directory
from cardwatch.operators.reviews import alert_cases
from cardwatch.plans import common, monitoring, places, reporting
from cardwatch.plans.sql import statement
from cardwatch.sources.stored import current_table
from tests.compare import assert_same

JOBS = {
    "alert_cases": monitoring.alert_cases,
    "analyst_sql_report": reporting.analyst_sql_report,
    "common_purchase_points": places.common_purchase_points,
    "learn_holder_profiles": places.learn_holder_profiles,
    "spelling_directory": places.spelling_directory,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_statement(spark, sf_dir, duck, name):
    assert_same(JOBS[name](spark, sf_dir), duck, statement(name))


def test_spellings_of_one_place(spark):
    # Made-up names; the second is the first with its accent as a character of its own.
    names = ["Malmö", "Malmö", " MALMÖ ", "Malmö", "Malmo", "New\t York", "new york", "", "  ", None]
    rows = spark.createDataFrame([(name, None) for name in names], "merchant string, location string")
    found = {r.spelling: (r.name, r.transactions, r.name_transactions) for r in spelling_directory(rows).collect()}
    assert found == {
        "Malmö": ("Malmö", 2, 4), "Malmö": ("Malmö", 1, 4), " MALMÖ ": ("Malmö", 1, 4), "Malmo": ("Malmo", 1, 1),
        "New\t York": ("New\t York", 1, 2), "new york": ("New\t York", 1, 2), "": ("", 1, 2), "  ": ("", 1, 2),
    }


def test_cases_continue_across_days(spark):
    # Made-up alerts: hours since the start, for one holder.
    hours = [0, 23, 47, 71, 95.0001, 119.0001, 200, 224.0003]
    start = dt.datetime(2025, 1, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(f"t{i}", "u", start + dt.timedelta(hours=h), 0.6, None) for i, h in enumerate(hours)]
    queue = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp timestamp, fraud_score double, verdict boolean")
    cases = alert_cases(queue.withColumn("amount", F.lit(None).cast("decimal(18,2)")), dt.timedelta(hours=24))
    assert sorted((r.first_transaction_id, r.alerts, r.alerted_amount) for r in cases.collect()) == [
        ("t0", 4, None), ("t4", 2, None), ("t6", 1, None), ("t7", 1, None)
    ]


def test_learned_profiles_complete_the_known_ones(spark, sf_dir):
    learned, known = places.learn_holder_profiles(spark, sf_dir), common.profiles(spark, sf_dir)
    stored = current_table(spark, table_home(spark, sf_dir), "all_profiles")
    assert known.exceptAll(stored.select(*known.columns)).isEmpty()
    assert stored.count() == known.count() + learned.where("NOT has_profile").count()


def test_analysts_write_their_own_sql(spark, sf_dir):
    spark.range(3).createOrReplaceTempView("alerts")
    count = reporting.analyst_sql_report(spark, sf_dir, "SELECT count(*) AS n FROM transactions WHERE transaction_id IN (SELECT transaction_id FROM alerts)")
    assert count.first().n == reporting.fraud_statistics(spark, sf_dir).first().alert_count
    assert spark.table("alerts").count() == 3 and not spark.catalog.tableExists("transactions")
    for wrong in ("SELEC 1", "SELECT missing FROM transactions", "SELECT * FROM reviews"):
        with pytest.raises(AnalysisException):
            reporting.analyst_sql_report(spark, sf_dir, wrong)
    spark.catalog.dropTempView("alerts")
