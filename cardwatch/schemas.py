"""Column lists and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a transaction message, in message order.
MESSAGE_FIELDS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "merchant",
    "location",
    "card_present",
    "card_type",
)

MONEY = T.DecimalType(18, 2)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("amount", MONEY),
        T.StructField("merchant", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("card_present", T.BooleanType()),
        T.StructField("card_type", T.StringType()),
    ]
)

# Columns of the landing log and of the current history, in stored order.
HISTORY_COLUMNS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "merchant",
    "location",
    "amount",
    "card_type",
    "card_present",
    "is_flagged_fraud",
    "is_confirmed_fraud",
    "ingested_at",
)

# Raw topic records as a broker hands them over.
MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PROFILE_COLUMNS = (
    "user_id",
    "name",
    "spending_pattern",
    "usual_merchants",
    "usual_locations",
    "card_type",
    "risk_score",
    "created_at",
    "last_updated",
)

# Scored rows: the eight message fields, then the score, the decision and
# the rule reason (NULL for model and additive scores).
SCORED_COLUMNS = MESSAGE_FIELDS + ("score", "is_fraud", "reason")
