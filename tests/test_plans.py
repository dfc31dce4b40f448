"""Plans stay on the JVM and the rolling features keep their exchange budget."""

import contextlib
import io
import os
import re

import pytest

from cardwatch.operators import feature_store
from cardwatch.operators.features import transaction_features
from cardwatch.plans import common, features


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_rolling_features_move_rows_once(spark, small_dir):
    plan = _plan(transaction_features(common.history_snapshot(spark, small_dir)))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_divided_holders_keep_their_exchange_budget(spark, small_dir):
    plan = _plan(transaction_features(common.history_snapshot(spark, small_dir), whole_rows=0))
    exchanges = re.findall(r"^\(\d+\) Exchange", plan, re.M)
    # Windows run after one exchange on (holder, block); the rest move
    # small summaries, the block offsets, and the final join on the id.
    assert len(exchanges) <= 8
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\), REPARTITION", plan)


def test_feature_rows_are_not_exchanged_again(spark, small_dir):
    history, profiles = common.history_snapshot(spark, small_dir), common.profiles(spark, small_dir)
    new = history.where("amount > 100")
    for found in (
        feature_store.build_feature_store(history, profiles),
        feature_store.point_in_time_features(new, history, profiles),
    ):
        after_features, before = _plan(found).split("MapInArrow", 1)
        assert "Exchange" not in after_features
        assert "Exchange" in before
