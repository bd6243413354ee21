"""Listings delivered as CSV files of differing layout, one file per row of a table.

Every line is cut into cells by one expression, so a large file is parsed like any other
rows once its lines are apart. A line that cannot be used keeps its text and gets a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakhwise.sources.tables import SCHEMAS

#: What a delivered file must have: the feed's columns but those that arrival adds.
FILE_SCHEMA = T.StructType([f for f in SCHEMAS["car_listings"] if f.name not in ("row_id", "listed_at")])

#: A cell in quotes, in which a comma is text and two quotes are one, or one that starts otherwise.
#: Possessive throughout, so that Java neither backtracks nor recurses on long lines.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_NUMBERS = {T.LongType(): (r"\A-?[0-9]+\z", "bigint"), T.DoubleType(): (r"\A-?[0-9]+(?:\.[0-9]+)?\z", "double")}


def _cells(line: Column) -> Column:
    """The line's cells; a quoted one without its quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"), F.lit(1))
    return F.transform(found, lambda c: F.when(
        c.startswith('"'), F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def _whole(line: Column) -> Column:
    """Whether the line consists of well-formed cells."""
    return F.concat(F.lit(","), line).rlike(rf"\A(?:,{_CELL})++\z")


def parse_listing_files(files: DataFrame, schema: T.StructType = FILE_SCHEMA, id_col: str = "file_id",
                        content_col: str = "content") -> DataFrame:
    """One row per non-empty line after the header: the file's id, ``line`` (its number in the file,
    from 1), the typed columns of ``schema``, ``problem`` and the line's ``text``.

    Columns are found by their names in the header; the first of equal names counts, and
    unknown ones are left out. An empty cell and ``NA`` are null. ``problem`` is null for a usable
    line, else ``missing <column>`` (the file lacks it), ``cells`` (broken quotes, or not as many cells as
    the header) or ``value`` (a number column holds something else), and all columns are null.
    A null or empty file has no lines.
    """
    # A line feed ends a line, together with a carriage return before it.
    lines = F.split(F.col(content_col), r"\r?\n")
    header = _cells(F.element_at(lines, 1))
    missing = F.coalesce(*[F.when(~F.array_contains("header", f.name), F.lit(f"missing {f.name}")) for f in schema])
    rows = (files.select(id_col, lines.alias("lines"), header.alias("header"))
            .select(id_col, F.size("header").alias("width"), missing.alias("missing"),
                    *[F.array_position("header", f.name).cast("int").alias(f"at_{i}") for i, f in enumerate(schema)],
                    F.posexplode("lines").alias("line", "text"))
            .filter("line > 0 and text != ''"))
    rows = rows.withColumn("cells", F.when(F.col("missing").isNull() & _whole(F.col("text")), _cells(F.col("text"))))
    read = rows.select(id_col, (F.col("line") + 1).cast("long").alias("line"), "text", "missing",
                       (F.size("cells") == F.col("width")).alias("fits"),
                       *[F.when(~cell.isin("", "NA"), cell).alias(f.name) for i, f in enumerate(schema)
                         for cell in [F.try_element_at("cells", F.nullif(F.col(f"at_{i}"), F.lit(0)))]])
    typed, wrong = {}, []
    for f in schema:
        cell = F.col(f.name)
        if f.dataType in _NUMBERS:
            pattern, kind = _NUMBERS[f.dataType]
            value = F.when(cell.rlike(pattern), cell.try_cast(kind))
            wrong.append(cell.isNotNull() & value.isNull())
            cell = value
        typed[f.name] = cell
    problem = (F.when(F.col("missing").isNotNull(), F.col("missing"))
               .when(~F.coalesce("fits", F.lit(False)), "cells")
               .when(reduce(Column.__or__, wrong, F.lit(False)), "value"))
    return read.withColumn("problem", problem).select(
        id_col, "line", *[F.when(F.col("problem").isNull(), value).alias(name) for name, value in typed.items()], "problem", "text")
