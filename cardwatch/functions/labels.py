"""Labels, decisions, model inputs and the fixed train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fraud_label(flag: Column | str = "is_flagged_fraud") -> Column:
    """1.0 for a flagged fraud, 0.0 when false or NULL."""
    return F.when(_col(flag), F.lit(1.0)).otherwise(F.lit(0.0))


def classify_score(score: Column | str = "score", threshold: float = 0.5) -> Column:
    """1.0 when the score is strictly above ``threshold``, otherwise 0.0."""
    return F.when(_col(score) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def boolean_feature(flag: Column | str) -> Column:
    """A boolean as 1 or 0; NULL becomes 0."""
    return F.coalesce(_col(flag).cast("int"), F.lit(0))


def split_bucket(transaction_id: Column | str = "transaction_id", seed: int = 42) -> Column:
    """0-99 from the first 8 hex digits of md5('<seed>:<id>').

    Depends only on the id, so the split is the same for any partitioning
    or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(transaction_id)))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100)).cast("int")
