"""Intermediate tables of operators that read a result more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.config import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in shared storage and read back, so that
    it is computed once and survives lost executors."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
