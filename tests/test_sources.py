"""Readers and writers: split and CSV fields, file round trips, refusal to overwrite.

The lines below, quotes and junk included, are made up for the test.
"""

import pytest

from helpers import make_line, rows_of
from nearmark.layout import CURRENT
from nearmark.sources.extracts import csv_fields, read_delimited_files, read_extract_lines, split_fields
from nearmark.sources.sinks import write_csv, write_text_lines

ODD_LINES = [
    make_line(record_no="R1", facility_code="F1 ", note='"a | b"', lat_dms=" 37:0.0/0 ", module_id="M1"),
    make_line(record_no="R2", sector="s1", note="plain", module_id="M2") + "|extra",
    "R3|short|line",
    "",
    "#comment line",
    'R4||"quoted"|' + "|" * 33 + "M4",
]


def test_csv_fields_equal_the_file_reader(spark, scratch):
    path = scratch / "extract.txt"
    path.write_text("\n".join(ODD_LINES) + "\n", encoding="utf-8")
    from_files = read_delimited_files(spark, str(path), CURRENT)
    from_lines = csv_fields(read_extract_lines(spark, str(path), "text"), CURRENT)
    assert from_lines.columns == list(CURRENT.fields)
    assert rows_of(from_files) == rows_of(from_lines)
    assert from_lines.count() == len(ODD_LINES) - 1


def test_csv_quotes_and_padding(spark):
    df = spark.createDataFrame([(l,) for l in ODD_LINES[:3]], "line string")
    rows = {r.record_no: r for r in csv_fields(df, CURRENT).collect()}
    assert rows["R1"].note == "a | b" and rows["R1"].facility_code == "F1 " and rows["R1"].lat_dms == " 37:0.0/0 "
    assert rows["R1"].module_id == "M1"
    assert rows["R2"].module_id == "M2"
    assert rows["R3"].facility_code == "line" and rows["R3"].module_id is None


def test_split_fields_never_null(spark):
    df = spark.createDataFrame([(l,) for l in ODD_LINES], "line string")
    rows = split_fields(df, CURRENT).collect()
    assert len(rows) == len(ODD_LINES)
    assert all(v is not None for r in rows for v in r)
    r1 = [r for r in rows if r.record_no == "R1"][0]
    # No quote handling: the quoted pipe shifts the later fields by one.
    assert r1.note == '"a ' and r1.module_id == ""


def test_csv_round_trip_keeps_bytes(spark, scratch):
    df = spark.createDataFrame([("a, b", " x ", ""), ('q"q', "", "z")], "c1 string, c2 string, c3 string")
    path = str(scratch / "out")
    write_csv(df, path)
    back = spark.read.schema(df.schema).options(sep=",", header="false", ignoreLeadingWhiteSpace="false",
                                                ignoreTrailingWhiteSpace="false").csv(path).na.fill("")
    assert rows_of(back) == rows_of(df)
    with pytest.raises(Exception):
        write_csv(df, path)


def test_text_lines_refuse_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "x string, y int")
    path = str(scratch / "lines")
    write_text_lines(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a|1", "b|2"]
    with pytest.raises(Exception):
        write_text_lines(df, path)
