"""Versions of the same record, and its or its unit's positions in different versions and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.functions.geo import haversine_m
from nearmark.layout import CURRENT, LEGACY, Layout
from nearmark.plans.points import with_degrees
from nearmark.sources.extracts import csv_fields


def moved_records(records: DataFrame) -> DataFrame:
    """Record numbers seen at more than one position: ``record_no, n_positions, from_lat, from_lon, to_lat, to_lon, distance_m``.

    The first and last positions are those of the earliest and latest
    ``modified_at`` (missing as empty text), then of the smallest and greatest
    latitude and longitude.  The distance is 0 for a record that moved away and back.
    """
    points = with_degrees(records, on_invalid="drop").where("record_no <> ''")
    version = F.struct(F.coalesce("modified_at", F.lit("")).alias("at"), "lat", "lon")
    # One row for each position first, so that a record with very many lines is a few rows here.
    positions = points.groupBy("record_no", "lat", "lon").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    moved = positions.groupBy("record_no").agg(F.count("*").alias("n_positions"), F.min("first").alias("a"), F.max("last").alias("b")).where("n_positions > 1")
    return moved.select(
        "record_no", "n_positions", F.col("a.lat").alias("from_lat"), F.col("a.lon").alias("from_lon"), F.col("b.lat").alias("to_lat"), F.col("b.lon").alias("to_lon"),
        haversine_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("distance_m"),
    )


def positions_then_and_now(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Each legacy record with every current position of its unit, and the distance between the two.

    The current records become one row per unit and position before the join, as one unit can have very many.
    """
    now = with_degrees(current, on_invalid="drop").where("unit_id <> ''").groupBy("unit_id", F.col("lat").alias("current_lat"), F.col("lon").alias("current_lon"))
    now = now.agg(F.count("*").alias("n_current_lines"))
    then = with_degrees(legacy, on_invalid="drop").select(F.col("record_no").alias("legacy_record_no"), "unit_id", F.col("lat").alias("legacy_lat"), F.col("lon").alias("legacy_lon"))
    distance = haversine_m(F.col("legacy_lat"), F.col("legacy_lon"), F.col("current_lat"), F.col("current_lon"))
    return then.join(now, "unit_id").select("legacy_record_no", "unit_id", "legacy_lat", "legacy_lon", "current_lat", "current_lon", "n_current_lines", distance.alias("distance_m"))


def split_off_records(lines: DataFrame, record_no: str = r"^R[0-9]{13}\z", layout: Layout = CURRENT) -> tuple[DataFrame, DataFrame]:
    """The lines whose record number has the form ``record_no``, as ``record_no, modified_at, line``, and all other lines.

    The other lines are comments, trailers, headers, empty lines and damaged records.
    """
    is_record = F.col("record_no").rlike(record_no)
    fields = csv_fields(lines, layout, keep=("line",)).select("record_no", F.coalesce("modified_at", F.lit("")).alias("modified_at"), "line")
    others = fields.where(~F.coalesce(is_record, F.lit(False))).select("line")
    return fields.where(is_record), others.unionAll(lines.where("line = ''").select("line"))


def latest_versions(records: DataFrame) -> DataFrame:
    """The current line of each record: ``record_no, modified_at, n_versions, line``.

    It is the one with the greatest ``modified_at``, then the greatest text.
    ``n_versions`` counts the record's distinct lines.
    """
    version = F.max(F.struct("modified_at", "line")).alias("last")
    latest = records.distinct().groupBy("record_no").agg(F.count("*").alias("n_versions"), version)
    return latest.select("record_no", "last.modified_at", "n_versions", "last.line")


def merge_extracts(current_lines: DataFrame, legacy_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest version of every record of both extracts as fields of the current layout, and the lines that are no records.

    A record of the older extract takes part only if no current record has its
    ``unit_id``; one without a unit always does.  Fields that the current layout lacks are dropped.
    """
    current, current_rest = split_off_records(current_lines)
    legacy, legacy_rest = split_off_records(legacy_lines, r"^L[0-9]{13}\z", LEGACY)
    now = csv_fields(latest_versions(current), CURRENT)
    known = now.select("unit_id").where("unit_id is not null").distinct()
    only_then = csv_fields(latest_versions(legacy), LEGACY).join(known, "unit_id", "left_anti")
    return now.unionByName(only_then.select(*CURRENT.fields)), current_rest.unionAll(legacy_rest)
