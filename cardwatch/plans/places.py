"""Jobs on merchants, locations and what holders usually do there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import table_home
from cardwatch.operators import incidents, places
from cardwatch.plans import common
from cardwatch.schemas import PROFILE_COLUMNS
from cardwatch.sources.stored import replace_table


def spelling_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the directory of merchant and location spellings and return it."""
    directory = places.spelling_directory(common.history(spark, tables_dir))
    return replace_table(spark, table_home(spark, tables_dir), "spelling_directory", directory)


def common_purchase_points(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Merchants where card data may have been stolen: victims of fraud used them
    shortly before their first one."""
    directory = spelling_directory(spark, tables_dir)
    return places.common_purchase_points(common.history_snapshot(spark, tables_dir), directory, days)


def fraud_incidents(spark: SparkSession, tables_dir: str, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Frauds that hang together across holders, for one investigation each."""
    return incidents.fraud_incidents(common.history(spark, tables_dir), spelling_directory(spark, tables_dir), gap)


def learn_holder_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn every holder's profile from the stored transactions, and store all
    profiles: the existing ones as they are, learned ones for holders without."""
    home, known = table_home(spark, tables_dir), common.profiles(spark, tables_dir)
    history = common.history_snapshot(spark, tables_dir)
    learned = places.learned_profiles(history, spelling_directory(spark, tables_dir))
    has_profile = known.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    learned = learned.join(has_profile, "user_id", "left").fillna(False, ["has_profile"])
    learned = replace_table(spark, home, "learned_profiles", learned)
    new = learned.where(~F.col("has_profile")).drop("has_profile")
    replace_table(spark, home, "all_profiles", known.select(*PROFILE_COLUMNS).unionByName(new, allowMissingColumns=True))
    return learned.select("user_id", "has_profile", "spending_pattern", "usual_merchants", "usual_locations")
