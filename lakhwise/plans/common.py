"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakhwise.operators.dedup import feature_table
from lakhwise.session import written
from lakhwise.sources.tables import read_table


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: the feed without copies plus Car_Age."""
    return feature_table(listings(spark, data_dir))


def materialized_features(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The feature table, or some ``columns`` of it, computed once and written to the shared folder.

    For jobs that read it several times (model fits, multi-chart jobs): one
    de-duplication shuffle instead of one per use, and a short lineage that
    survives the loss of an executor.
    """
    ft = features(spark, data_dir)
    return written(ft.select(*columns) if columns else ft, "features")


# The feature table in SQL: copies collapse to their smallest row_id, plus the age.
# Timestamps come out as plain UTC timestamps, as Spark returns them.
FEATURE_TABLE_CTE = """ft AS (
  SELECT min(row_id) AS row_id, timezone('UTC', listed_at) AS listed_at, Car_Name, Year,
         Selling_Price, Present_Price,
         Driven_kms, Fuel_Type, Selling_type, Transmission, Owner, 2026 - Year AS Car_Age
  FROM car_listings
  GROUP BY listed_at, Car_Name, Year, Selling_Price, Present_Price, Driven_kms,
           Fuel_Type, Selling_type, Transmission, Owner)"""

# Training rows of the hash split (seed 42, 20% test).
TRAIN_FILTER = "(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100) >= 20"
