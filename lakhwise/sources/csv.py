"""Headed CSV folders that round-trip exactly.

Spark's CSV defaults lose data here: the writer trims white space, timestamps
keep only milliseconds, and backslash escaping breaks on text that holds both
backslashes and quotes. These options keep leading, trailing and doubled
spaces, microseconds, quotes, commas and line breaks; an empty cell reads as
NULL and a quoted empty string as an empty string. Reads always use a declared
schema, never inference, and find its columns by their names in the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakhwise.sources.tables import require_columns

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


# A quoted empty cell is read as this marker and turned back into '' (an unquoted
# empty cell is NULL); the reader would otherwise make both NULL.
_EMPTY_MARK = "\u0001empty\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, bad_row_col: str | None = None) -> DataFrame:
    """Read a headed CSV folder with a declared schema.

    Columns may stand in any order, further ones are left out, and a missing one is refused
    with ``MissingColumns``. All files of the folder must have the same header. A row that
    does not fit the schema ends the job; with ``bad_row_col`` it is kept, unchanged, in that
    column, which is null for all other rows.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    header = reader.csv(path).columns
    require_columns(header, schema, path)
    stored = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header])
    reader = reader.option("emptyValue", _EMPTY_MARK).option("enforceSchema", "false")
    if bad_row_col:
        stored = stored.add(bad_row_col, T.StringType())
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad_row_col)
    else:
        reader = reader.option("mode", "FAILFAST")
    # Without pruning, a row is bad or not whichever columns are read later.
    df = reader.option("columnPruning", "false").schema(stored).csv(path)
    value = lambda f: F.when(F.col(f.name) != _EMPTY_MARK, F.col(f.name)).when(F.col(f.name) == _EMPTY_MARK, "")
    fields = [value(f).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    if bad_row_col:
        fields = [F.when(F.col(bad_row_col).isNull(), c).alias(n) for c, n in zip(fields, schema.names)] + [F.col(bad_row_col)]
    return df.select(*fields)
