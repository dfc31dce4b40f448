"""The two rule scorers, as native column expressions.

Plain rules, first match wins:
  amount > 1000          -> 0.7, 'High amount transaction'
  location == 'FOREIGN'  -> 0.6, 'Foreign transaction'
  otherwise              -> 0.1, 'Normal transaction'

Additive rules: 0.1, plus 0.3 when amount > 1000, plus 0.4 when the amount
is more than five times the holder's average, capped at 0.99.  A NULL input
never fires a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_AMOUNT = 1000
FOREIGN_LOCATION = "FOREIGN"
RATIO_LIMIT = 5
SCORE_CAP = 0.99

# Plain-rule scores and reasons.
HIGH_AMOUNT_SCORE, HIGH_AMOUNT_REASON = 0.7, "High amount transaction"
FOREIGN_SCORE, FOREIGN_REASON = 0.6, "Foreign transaction"
NORMAL_SCORE, NORMAL_REASON = 0.1, "Normal transaction"

# Additive-rule parts.
BASE_SCORE, AMOUNT_PART, RATIO_PART = 0.1, 0.3, 0.4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _high_amount(amount: Column, limit: float) -> Column:
    return F.coalesce(amount > F.lit(limit), F.lit(False))


def _foreign(location: Column, foreign: str) -> Column:
    return F.coalesce(location == F.lit(foreign), F.lit(False))


def first_match_score(
    amount: Column | str = "amount",
    location: Column | str = "location",
    high_amount: float = HIGH_AMOUNT,
    foreign: str = FOREIGN_LOCATION,
) -> Column:
    a, loc = _col(amount), _col(location)
    return (
        F.when(_high_amount(a, high_amount), F.lit(HIGH_AMOUNT_SCORE))
        .when(_foreign(loc, foreign), F.lit(FOREIGN_SCORE))
        .otherwise(F.lit(NORMAL_SCORE))
    )


def first_match_reason(
    amount: Column | str = "amount",
    location: Column | str = "location",
    high_amount: float = HIGH_AMOUNT,
    foreign: str = FOREIGN_LOCATION,
) -> Column:
    a, loc = _col(amount), _col(location)
    return (
        F.when(_high_amount(a, high_amount), F.lit(HIGH_AMOUNT_REASON))
        .when(_foreign(loc, foreign), F.lit(FOREIGN_REASON))
        .otherwise(F.lit(NORMAL_REASON))
    )


def additive_score(high_amount_fires: Column, ratio_fires: Column) -> Column:
    """Sum of the parts that fire, capped at 0.99.

    The four reachable sums are written as literals (0.1, 0.4, 0.5, 0.8) so
    that no floating-point addition can move a score across a threshold.
    """
    h = F.coalesce(high_amount_fires, F.lit(False))
    r = F.coalesce(ratio_fires, F.lit(False))
    total = (
        F.when(h & r, F.lit(round(BASE_SCORE + AMOUNT_PART + RATIO_PART, 10)))
        .when(h, F.lit(round(BASE_SCORE + AMOUNT_PART, 10)))
        .when(r, F.lit(round(BASE_SCORE + RATIO_PART, 10)))
        .otherwise(F.lit(BASE_SCORE))
    )
    return F.least(total, F.lit(SCORE_CAP))


def serving_amount_ratio(amount: Column | str, average: Column | str) -> Column:
    """Amount over the history mean, or 1.0 when the mean is NULL or 0."""
    a, avg = _col(amount), _col(average)
    return F.when(avg.isNull() | (avg == F.lit(0)), F.lit(1.0)).otherwise(
        a.cast("double") / avg
    )
