"""One dictionary of label codes for all tables that hold the same text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.operators.profile import long_values
from lakhwise.operators.running import running_totals

#: The code of a null and of a label that the dictionary lacks.
UNKNOWN = -1


def label_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(``name``, ``label``, ``code``): the distinct labels of each column, numbered from 0 in code-point
    order. The numbering is spread over ranges of labels, so a column may hold any number."""
    labels = (long_values(df, cols, "string").dropna(subset=["value"]).distinct()
              .select("name", F.col("value").alias("label"), F.lit(1).cast("long").alias("code")))
    return running_totals(labels, ["name"], ["label"], ["code"]).withColumn("code", F.col("code") - 1)


def encode_labels(df: DataFrame, cols: list[str], dictionary: DataFrame) -> DataFrame:
    """``df`` with each of ``cols`` replaced by its label's code.

    The dictionary is never repeated: a column may have millions of labels."""
    for c in cols:
        codes = dictionary.filter(F.col("name") == c).select(F.col("label").alias(c), F.col("code").alias("__code"))
        df = df.join(codes, c, "left").withColumn(c, F.coalesce("__code", F.lit(UNKNOWN).cast("long"))).drop("__code").select(*df.columns)
    return df
