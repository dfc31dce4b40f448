"""Reading and writing stored tables.

Tables are Parquet by default; any Spark data source can be named with
``fmt`` and ``options`` (for example a Cassandra or JDBC connector when its
jars are on the classpath).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TRANSACTION_LOG = "card_txn_history"
MESSAGES = "card_txn_messages"
PROFILES = "cardholders"
PROFILE_UPDATES = "cardholder_updates"
REVIEWS = "txn_reviews"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full scan of one table; filters and projections applied later are
    pushed into the scan by the optimizer."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if fmt == "parquet":
        return reader.load(table_path(tables_dir, name))
    return reader.option("table", name).load()


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to ``path``; ``overwrite`` replaces the previous version."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.format(fmt).load(path)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing is there."""
    reader = spark.read.option("basePath", path)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames of the session to ``spark.sql`` under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
