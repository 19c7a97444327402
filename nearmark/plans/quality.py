"""Data-quality reports over the extracts: copies and coordinate problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.functions.dms import coordinate_problem, dms_is_valid, strip_spaces
from nearmark.functions.text import plain_decimal_text
from nearmark.layout import CURRENT, LAT_DMS, LON_DMS, Layout
from nearmark.operators.cleaning import copy_counts, filter_has_coordinates
from nearmark.plans.points import with_degrees
from nearmark.sources.extracts import split_fields


def repeated_lines(lines: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Line texts occurring at least twice: ``line, n_copies, record_no``."""
    reps = copy_counts(lines).where(F.col("n_copies") >= 2)
    return split_fields(reps, layout, names=("record_no",), keep=("line", "n_copies"))


def lines_with_coordinates(lines: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Distinct lines whose two coordinate fields are non-empty: ``line``."""
    fields = split_fields(lines.select("line").distinct(), layout, names=(LAT_DMS, LON_DMS), keep=("line",))
    return filter_has_coordinates(fields).select("line")


def labelled_problems(lines: DataFrame, source: str, layout: Layout = CURRENT) -> DataFrame:
    """Distinct lines of one extract with their coordinate problem:
    ``source, line, problem`` (``ok`` when both coordinates are valid)."""
    fields = split_fields(lines.select("line").distinct(), layout, names=(LAT_DMS, LON_DMS), keep=("line",))
    return fields.select(F.lit(source).alias("source"), "line", coordinate_problem(LAT_DMS, LON_DMS).alias("problem"))


def invalid_coordinate_lines(extracts: dict[str, DataFrame], layout: Layout = CURRENT) -> DataFrame:
    """Distinct lines, per extract, with an unreadable coordinate:
    ``source, line, problem``; the quarantine of the pairing jobs."""
    parts = [labelled_problems(df, name, layout).where(F.col("problem") != "ok") for name, df in extracts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def problem_counts(extracts: dict[str, DataFrame], layout: Layout = CURRENT) -> DataFrame:
    """Distinct lines per extract and problem: ``source, problem, n_lines``."""
    parts = [labelled_problems(df, name, layout) for name, df in extracts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source", "problem").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))


def normalized_coordinates(lines: DataFrame, layout: Layout = CURRENT, sign: str = "degrees") -> DataFrame:
    """Distinct lines with trimmed DMS text and decimal degrees:
    ``line, lat_dms, lon_dms, lat, lon`` (null degrees when invalid)."""
    fields = split_fields(lines.select("line").distinct(), layout, names=(LAT_DMS, LON_DMS), keep=("line",))
    return with_degrees(fields, sign=sign).select(
        "line", strip_spaces(LAT_DMS).alias(LAT_DMS), strip_spaces(LON_DMS).alias(LON_DMS), "lat", "lon"
    )


def decimal_point_text(lines: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Distinct lines with valid coordinates and their position as
    ``lat|lon`` plain decimal text: ``line, point_text``."""
    fields = split_fields(lines.select("line").distinct(), layout, names=(LAT_DMS, LON_DMS), keep=("line",))
    located = with_degrees(fields.where(dms_is_valid(LAT_DMS) & dms_is_valid(LON_DMS)))
    return located.select(
        "line", F.concat(plain_decimal_text("lat"), F.lit("|"), plain_decimal_text("lon")).alias("point_text")
    )
