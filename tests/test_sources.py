"""Inputs that lack something, and CSV files in layouts of their own."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql.types import StructType

from lakhwise.operators.quality import quality_verdict
from lakhwise.plans import listing_jobs
from lakhwise.sources.csv import read_csv
from lakhwise.sources.listing_files import FILE_SCHEMA, parse_listing_files
from lakhwise.sources.tables import SCHEMAS, MissingColumns, read_table


def test_a_table_without_a_declared_column_is_refused(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "car_listings").drop("Selling_Price").write.parquet(str(tmp_path / "car_listings.parquet"))
    with pytest.raises(MissingColumns, match="lacks the column Selling_Price;"):
        listing_jobs.build_feature_table(spark, str(tmp_path))


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "x.csv").write_text('b,more,a\n1,x,"two, three"\n4,,\n5,y,""\n')
    rows = read_csv(spark, str(tmp_path), StructType.fromDDL("a string, b long")).collect()
    assert [tuple(r) for r in rows] == [("two, three", 1), (None, 4), ("", 5)]
    with pytest.raises(MissingColumns, match="lacks the column c;"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a string, c long"))


def test_csv_rows_that_do_not_fit_are_kept_apart(spark, tmp_path):
    (tmp_path / "x.csv").write_text("b,a\n1,x\nmany,y\n3,z,w\n")
    rows = read_csv(spark, str(tmp_path), StructType.fromDDL("a string, b long"), bad_row_col="refused").collect()
    assert [tuple(r) for r in rows] == [("x", 1, None), (None, None, "many,y"), (None, None, "3,z,w")]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a string, b long")).collect()


def test_a_future_year_is_no_negative_value(spark):
    rows = [(1, 5.0, 6.0, 10, 2027), (2, 5.0, 6.0, 10, 2020)]
    df = spark.createDataFrame(rows, "row_id long, Selling_Price double, Present_Price double, Driven_kms long, Year long")
    row = quality_verdict(df).first()
    assert (row.negative_values, row.future_rows, row.unusual_found) == (0, 1, True)


def cells(line):
    """A line's cells, read character by character; None where quotes are broken."""
    out, i = [], 0
    while True:
        if line[i:i + 1] == '"':
            cell, i = "", i + 1
            while True:
                if i >= len(line):
                    return None
                if line[i:i + 2] == '""':
                    cell, i = cell + '"', i + 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    cell, i = cell + line[i], i + 1
            if i < len(line) and line[i] != ",":
                return None
        else:
            end = line.find(",", i)
            end = len(line) if end < 0 else end
            cell, i = line[i:end], end
        out.append(cell)
        if i >= len(line):
            return out
        i += 1


def plain(content):
    """(line, values, problem) of every line of a file."""
    lines, out = content.replace("\r\n", "\n").split("\n"), []
    header = cells(lines[0]) or []
    for n, line in enumerate(lines[1:], 2):
        if not line:
            continue
        missing = [f.name for f in FILE_SCHEMA if f.name not in header]
        found = cells(line)
        values, problem = [], f"missing {missing[0]}" if missing else None
        if not problem and (found is None or len(found) != len(header)):
            problem = "cells"
        for f in FILE_SCHEMA if not problem else ():
            cell = found[header.index(f.name)]
            value = None if cell in ("", "NA") else cell
            kind = f.dataType.simpleString()
            if value is not None and kind != "string":
                good = re.fullmatch(r"-?[0-9]+" + r"(\.[0-9]+)?" * (kind == "double"), value)
                value = (float(value) if kind == "double" else int(value)) if good else "?"
                if value == "?" or kind == "bigint" and not -2 ** 63 <= value < 2 ** 63:
                    problem = "value"
            values.append(value)
        out.append((n, tuple([None] * len(FILE_SCHEMA) if problem else values), problem))
    return out


def parsed(spark, contents):
    files = spark.createDataFrame([(i, None, c) for i, c in enumerate(contents)], SCHEMAS["listing_files"])
    out = [[] for _ in contents]
    for r in parse_listing_files(files).orderBy("file_id", "line").collect():
        out[r.file_id].append((r.line, tuple(r[f.name] for f in FILE_SCHEMA), r.problem))
    return out


NAMES = FILE_SCHEMA.names
# The cells below are made up: some are deliberately not plain numbers or have broken quotes.
CELL = st.sampled_from(["", "NA", '"NA"', "5", "-3", "2.5", "3.5 lakh", '"12,500"', "2O15", '"a ""b"" c"', 'x"y', '"open', '"a"b',
                        " 7", "9223372036854775808", "é", "\r"])


@given(st.lists(st.tuples(st.permutations([*NAMES, "Colour"]), st.lists(st.lists(CELL, min_size=9, max_size=11), max_size=4),
                          st.sampled_from(["\n", "\r\n"]), st.integers(9, 10)), min_size=1, max_size=8))
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_files_equal_a_reader_of_single_characters(spark, drawn):
    contents = [end.join([",".join(names[:width]), *(",".join(r) for r in rows)]) + end for names, rows, end, width in drawn]
    assert parsed(spark, contents) == [plain(c) for c in contents]


def test_files_of_the_table_and_odd_ones(spark, small_dir):
    contents = [r.content for r in read_table(spark, small_dir, "listing_files").collect()]
    header = ",".join(NAMES)
    contents += ["", header, "\n" + header, f"{header}\n\n\n" + "x,1,2,3,4,5,6,7,8", f'{header}\n"' + 'a""' * 20_000 + '",1,2,3,4,5,6,7,8']
    found = parsed(spark, contents)
    assert found == [plain(c) for c in contents]
    assert found[-2][0][0] == 4 and found[-1][0][2] is None
