"""Splitting of export lines into fields. All lines are made up for the tests."""

import csv

from sparklots.schemas import LINES
from sparklots.sources.exports import parse_export_lines, split_fields, unquote


def test_fields_match_a_csv_reader(spark):
    lines = ["a,b,,", ",", "plain", '"a,b",c', 'x,"y ""quoted"", z",', '"",","', '"a","b,,b",,"c"']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {r.line: r.fields for r in df.select("line", split_fields(df.line).alias("fields")).collect()}
    for line in lines:
        one = spark.createDataFrame([(f,) for f in found[line]], "f string")
        assert [r[0] for r in one.select(unquote(one.f)).collect()] == next(csv.reader([line]))


def test_a_line_with_thousands_of_quotes_is_refused(spark):
    rows = [("a.csv", 2, 1, '"' * 10_000), ("a.csv", 3, 1, '"x",' * 10_000), ("a.csv", 4, 1, '"' * 9_999 + ",")]
    parsed = parse_export_lines(spark.createDataFrame(rows, LINES)).collect()
    assert [r.format_error for r in parsed] == ["field_count"] * 3
