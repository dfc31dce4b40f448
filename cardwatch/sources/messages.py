"""Decoding the raw transaction topic.

Each record carries one JSON object.  A record is accepted when the payload
is an object whose ``transaction_id`` and ``user_id`` are strings, whose
``amount`` is a JSON number and whose ``timestamp`` is a string
``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction naming a real
date and time, read as UTC.  Other records are rejects with the first
failing check: ``corrupt``, ``missing_field``, ``bad_amount``, ``bad_time``.

Parsing uses Spark's VARIANT type, which keeps each JSON value's own type,
so a quoted number can be told apart from a number.  Everything runs as
native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.schemas import MESSAGE_FIELDS, MONEY

RECORD_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts", "payload")

CORRUPT, MISSING_FIELD, BAD_AMOUNT, BAD_TIME = "corrupt", "missing_field", "bad_amount", "bad_time"

# ISO-8601 local date-time without zone: date, 'T', time, optional fraction.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def from_kafka(raw: DataFrame) -> DataFrame:
    """Records from Spark's Kafka source in the topic-table layout."""
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def kafka_records(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """The topic through Spark's Kafka connector (needs its jar)."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return from_kafka(raw)


def _type_of(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _utc_time(text: Column) -> Column:
    """The instant that ``text`` names in UTC; NULL if it has another form or names no
    real date and time."""
    return F.when(text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _with_json(records: DataFrame) -> DataFrame:
    """Adds the payload as a variant ``_v``, NULL if it isn't JSON.  Of repeated keys
    the last one counts.  Spark fixes how it treats them when the column is added,
    so the session's own setting returns afterwards."""
    conf, setting = records.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return records.withColumn("_v", F.try_parse_json(F.col("payload")))
    finally:
        conf.set(setting, before)


def parse_records(records: DataFrame) -> DataFrame:
    """Adds the eight typed message fields and ``reason`` (NULL when the
    record is accepted) to each record."""
    parsed = _with_json(records).withColumn("_top", F.schema_of_variant("_v"))
    types = {f: _type_of(F.col("_v"), f) for f in ("transaction_id", "user_id", "timestamp", "amount", "card_present")}
    parsed = parsed.withColumns({f"_t_{k}": t for k, t in types.items()})
    ts_text = F.when(F.col("_t_timestamp") == "STRING", F.variant_get("_v", "$.timestamp", "string"))
    parsed = parsed.withColumn("_ts", _utc_time(ts_text))

    def present(field: str) -> Column:
        t = F.col(f"_t_{field}")
        return t.isNotNull() & (t != "VOID")

    is_number = F.col("_t_amount").isin(*_NUMBER_TYPES) | F.col("_t_amount").startswith("DECIMAL")
    reason = (
        F.when(F.col("_v").isNull() | ~F.coalesce(F.col("_top").startswith("OBJECT"), F.lit(False)), F.lit(CORRUPT))
        .when(
            ~(present("transaction_id") & present("user_id") & present("timestamp") & present("amount"))
            | (F.col("_t_transaction_id") != "STRING")
            | (F.col("_t_user_id") != "STRING"),
            F.lit(MISSING_FIELD),
        )
        .when(~is_number, F.lit(BAD_AMOUNT))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIME))
    )
    fields = {
        "transaction_id": F.variant_get("_v", "$.transaction_id", "string"),
        "user_id": F.variant_get("_v", "$.user_id", "string"),
        "timestamp": F.col("_ts"),
        "amount": F.when(is_number, F.try_variant_get("_v", "$.amount", str(MONEY.simpleString()))),
        "merchant": F.try_variant_get("_v", "$.merchant", "string"),
        "location": F.try_variant_get("_v", "$.location", "string"),
        "card_present": F.when(
            F.col("_t_card_present") == "BOOLEAN", F.variant_get("_v", "$.card_present", "boolean")
        ),
        "card_type": F.try_variant_get("_v", "$.card_type", "string"),
    }
    out = parsed.withColumns(fields).withColumn("reason", reason)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected records with their reason, copied unchanged."""
    return parsed.filter(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")


def delivery_order() -> list[Column]:
    """Earliest broker time first, then lowest partition, then offset."""
    return [F.col("kafka_ts").asc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]


def first_delivery(acc: DataFrame) -> DataFrame:
    """One accepted record per transaction id: the earliest by
    (kafka_ts, kafka_partition, kafka_offset)."""
    w = Window.partitionBy("transaction_id").orderBy(*delivery_order())
    return acc.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_accepted_delivery(parsed: DataFrame) -> DataFrame:
    """:func:`first_delivery` of the accepted records of ``parsed``.

    Accepted records are ranked ahead of rejects within each id and the
    acceptance test is applied after the ranking.  A filter placed before
    the ranking would be moved under the projection by the optimizer and
    would decode each payload once per reference to it.
    """
    accepted_first = F.when(F.col("reason").isNull(), F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy("transaction_id").orderBy(accepted_first, *delivery_order())
    ranked = parsed.withColumn("_rank", F.row_number().over(w))
    return ranked.filter((F.col("_rank") == 1) & F.col("reason").isNull()).drop("_rank")


def spread(records: DataFrame) -> DataFrame:
    """Records spread over all cores when the scan yields fewer partitions
    than there are cores (one small file is one partition); decoding is
    CPU-bound, so it is worth one exchange of the raw records then."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records


def land_transactions(records: DataFrame) -> DataFrame:
    """Typed transactions, one per id, from raw topic records."""
    return first_accepted_delivery(parse_records(spread(records))).select(*MESSAGE_FIELDS)
