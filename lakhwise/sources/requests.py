"""Valuation requests from form records.

A request table is built in the fixed column order of the request schema, so a
record with fields in any order, or with fields left out (unanswered, NULL),
lands in the right typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakhwise.sources.tables import SCHEMAS

REQUEST_FIELDS = ["request_id", "Present_Price", "Driven_kms", "Owner", "Car_Age",
                  "Fuel_Type", "Selling_type", "Transmission", "asking_price"]


def request_schema() -> T.StructType:
    full = SCHEMAS["score_requests"]
    return T.StructType([full[f] for f in REQUEST_FIELDS])


def requests_from_records(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Typed request table; a record without ``request_id`` takes its 1-based position."""
    unknown = {k for r in records for k in r} - set(REQUEST_FIELDS)
    if unknown:
        raise ValueError(f"unknown request fields: {sorted(unknown)}")
    rows = []
    for i, r in enumerate(records, start=1):
        values = {**r, "request_id": r.get("request_id", i)}
        rows.append(tuple(_typed(values.get(f), request_schema()[f].dataType) for f in REQUEST_FIELDS))
    return spark.createDataFrame(rows, request_schema())


def _typed(v, dt: T.DataType):
    if v is None:
        return None
    if isinstance(dt, T.DoubleType):
        return float(v)
    if isinstance(dt, T.LongType):
        return int(v)
    return str(v)
