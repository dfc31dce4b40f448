"""Tables and models that last from run to run.

A home is a folder of named tables.  Every version of a table is a folder of its
own, and the table's list of versions tells which one is current.  A version is
listed once it has been written in full, so a reader sees the old table or the
new one, never a part, and results read from earlier versions stay readable.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_back, read_if_present, write_table

VERSIONS = "path string, written_at bigint"


def new_version(home: str, name: str) -> str:
    """A folder for the next version of ``name``."""
    return f"{home}/{name}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, home: str, name: str, path: str) -> None:
    """Make what was written to ``path`` the current version of ``name``."""
    entry = spark.range(1, numPartitions=1).select(F.lit(path).alias("path"), F.lit(time.time_ns()).alias("written_at"))
    write_table(entry, f"{home}/{name}/versions", mode="append")


def current_path(spark: SparkSession, home: str, name: str) -> str | None:
    """Where the current version of ``name`` lies; ``None`` if there is none."""
    versions = read_if_present(spark, f"{home}/{name}/versions", VERSIONS)
    if versions is None:
        return None
    return versions.agg(F.max_by("path", F.struct("written_at", "path"))).first()[0]


def replace_table(spark: SparkSession, home: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the new current version of ``name`` and read it back.
    ``df`` may read the version that it replaces."""
    path = new_version(home, name)
    write_table(df, path)
    publish(spark, home, name, path)
    return read_back(spark, path)


def current_table(spark: SparkSession, home: str, name: str) -> DataFrame | None:
    """The current version of ``name``; ``None`` if none was written yet."""
    path = current_path(spark, home, name)
    return None if path is None else read_back(spark, path)
