"""Tables that last from run to run."""

import datetime as dt
import os
import shutil

import pytest

from cardwatch.config import table_home
from cardwatch.plans import features, reporting
from cardwatch.plans.sql import statement
from cardwatch.sources import stored
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


def test_a_new_version_replaces_the_old_one(spark, tmp_path):
    home = str(tmp_path)
    assert stored.current_table(spark, home, "numbers") is None
    first = stored.replace_table(spark, home, "numbers", spark.range(3))
    second = stored.replace_table(spark, home, "numbers", first.where("id > 0"))
    assert second.count() == 2
    assert stored.current_table(spark, home, "numbers").count() == 2
    assert first.count() == 3


def test_reports_replace_their_snapshots(spark, sf_dir):
    home = table_home(spark, sf_dir)
    reporting.batch_reports(spark, sf_dir)
    before = stored.current_path(spark, home, "user_statistics")
    reporting.batch_reports(spark, sf_dir)
    assert stored.current_path(spark, home, "user_statistics") != before


@pytest.fixture
def growing_tables(tmp_path):
    """A folder of tables whose landing log ends with March 2025."""
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    source = os.path.join(data_root(), "sf0.001")
    shutil.copy(os.path.join(source, "cardholders.parquet"), folder)
    early = "SELECT * FROM card_txn_history WHERE ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'"
    duck_for(source).execute(f"COPY ({early}) TO '{folder}/card_txn_history.parquet'")
    return folder


def test_refresh_brings_an_older_store_up_to_date(spark, growing_tables, monkeypatch):
    older = features.build_feature_store(spark, growing_tables).count()
    log = os.path.join(data_root(), "sf0.001", "card_txn_history.parquet")
    shutil.copy(log, growing_tables)
    spark.catalog.refreshByPath(growing_tables)
    # The refresh must not fall back to a full build.
    monkeypatch.setattr(features, "build_feature_store", None)
    refreshed = features.feature_store_refresh_by_holder(
        spark, growing_tables, since=dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    )
    store = stored.current_table(spark, table_home(spark, growing_tables), features.FEATURE_STORE)
    assert 0 < refreshed.count() <= store.count()
    assert store.count() > older
    assert_same(store, duck_for(growing_tables), statement("build_feature_store"), rel=1e-7)
