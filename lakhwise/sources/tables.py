"""Declared schemas of the valuation tables and a parquet reader that uses them.

Reading with a declared schema (never inference) keeps column types stable when
the feed's writer changes, and lets Catalyst push filters and column pruning
into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "car_listings": _schema(
        ("row_id", _L), ("listed_at", _TS), ("Car_Name", _S), ("Year", _L),
        ("Selling_Price", _D), ("Present_Price", _D), ("Driven_kms", _L),
        ("Fuel_Type", _S), ("Selling_type", _S), ("Transmission", _S), ("Owner", _L)),
    "score_requests": _schema(
        ("request_id", _L), ("requested_at", _TS), ("Present_Price", _D),
        ("Driven_kms", _L), ("Owner", _L), ("Car_Age", _L), ("Fuel_Type", _S),
        ("Selling_type", _S), ("Transmission", _S), ("asking_price", _D)),
    "model_runs": _schema(
        ("run_id", _L), ("experiment_id", _L), ("Model", _S), ("trained_at", _TS),
        ("train_rows", _L), ("test_rows", _L), ("MAE", _D), ("RMSE", _D), ("R2", _D)),
    "model_terms": _schema(
        ("term_id", _L), ("run_id", _L), ("Feature", _S), ("Coefficient", _D),
        ("Importance", _D)),
    "price_predictions": _schema(
        ("pred_id", _L), ("run_id", _L), ("row_id", _L), ("scored_at", _TS),
        ("Actual_Selling_Price", _D), ("Predicted_Selling_Price", _D)),
    "request_sales": _schema(
        ("sale_id", _L), ("request_id", _L), ("sold_at", _TS), ("sold_price", _D)),
    "listing_files": _schema(("file_id", _L), ("received_at", _TS), ("content", _S)),
}


class MissingColumns(ValueError):
    """An input lacks columns that its reader needs."""


def require_columns(stored: list[str], schema: T.StructType, source: str) -> None:
    """Raise ``MissingColumns``, naming them, if ``stored`` lacks columns of ``schema``."""
    if missing := [c for c in schema.names if c not in stored]:
        raise MissingColumns(f"{source} lacks the column {', '.join(missing)}; it has {', '.join(stored)}")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, from any store that Spark reads.

    A table without one of the declared columns is refused: Spark would read nulls there.
    """
    path = table_path(base_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path).columns, SCHEMAS[name], path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with the columns and types that its files have."""
    return spark.read.parquet(table_path(base_dir, name))
