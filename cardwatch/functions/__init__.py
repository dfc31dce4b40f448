"""Column expressions used across the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and needs no Python at run time.
"""

from cardwatch.functions.calendar import (
    age_in_days,
    day_of_week,
    epoch_micros,
    hour_of_day,
    is_weekend,
    utc_date,
)
from cardwatch.functions.labels import (
    boolean_feature,
    classify_score,
    fraud_label,
    split_bucket,
)
from cardwatch.functions.rules import (
    additive_score,
    first_match_reason,
    first_match_score,
    serving_amount_ratio,
)

__all__ = [
    "additive_score",
    "age_in_days",
    "boolean_feature",
    "classify_score",
    "day_of_week",
    "epoch_micros",
    "first_match_reason",
    "first_match_score",
    "fraud_label",
    "hour_of_day",
    "is_weekend",
    "serving_amount_ratio",
    "split_bucket",
    "utc_date",
]
