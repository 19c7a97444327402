"""Comparing equipment lines with GPS survey points.

Sites are the distinct lines of an extract (split fields, DMS
coordinates); anchors are survey points with both decimal coordinates
present.  A line and a point are a hit when the line's coordinates are
valid and they lie more than ``min_m`` and less than ``max_m`` apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.functions.geo import haversine_m
from nearmark.layout import CURRENT, K6, Layout
from nearmark.operators.keys import flag_counts, neighbor_counts
from nearmark.operators.materialize import materialize
from nearmark.operators.radius import neighbour_weights, position_pairs, weighted_positions
from nearmark.plans.points import line_points, with_degrees
from nearmark.sources.survey import survey_anchor_points


def survey_key_flags(lines: DataFrame, points: DataFrame, layout: Layout = CURRENT, keys: tuple[str, ...] = K6,
                     max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """Per key of the distinct lines: ``<keys>, n_hits, flag`` where
    ``n_hits`` counts (distinct line of the key, survey point) hits."""
    sites = materialize(line_points(lines.select("line").distinct(), layout, keys, carry=()), "survey_sites")
    anchors = weighted_positions(survey_anchor_points(points))
    hits = neighbour_weights(weighted_positions(sites).select("lat", "lon"), anchors, max_m=max_m, min_m=min_m)
    return flag_counts(neighbor_counts(sites, keys, hits), keep_count=True)


def survey_hit_pairs(lines: DataFrame, points: DataFrame, layout: Layout = CURRENT,
                     max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """(distinct line, survey point) hits: ``record_no, point_id, distance_m``."""
    sites = materialize(line_points(lines.select("line").distinct(), layout, ("record_no",), extra=(), carry=()),
                        "survey_sites")
    anchor_points = materialize(survey_anchor_points(points), "survey_points")
    pairs = position_pairs(weighted_positions(sites).select("lat", "lon"), weighted_positions(anchor_points),
                           max_m=max_m, min_m=min_m)
    recs = (
        sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", "record_no").agg(F.count(F.lit(1)).cast("int").alias("c"))
    )
    pts = anchor_points.select(F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"), "point_id")
    out = pairs.join(recs, ["lat", "lon"]).join(pts, ["anchor_lat", "anchor_lon"])
    return out.select(
        "record_no", "point_id", "distance_m", F.explode(F.array_repeat(F.lit(0), F.col("c"))).alias("_r")
    ).drop("_r")


def unit_errors(records: DataFrame, points: DataFrame, targets: DataFrame) -> DataFrame:
    """How far survey points lie from the unit they were taken for: ``unit_id, n_points, nearest_m, mean_m, farthest_m``.

    A point's error is its distance to the nearest recorded position of its
    unit.  The distances are null for a unit without a recorded position.  A
    unit's lines become its distinct positions before the join: a unit may have
    very many lines, but they lie at a few positions.
    """
    positions = with_degrees(records, on_invalid="drop").select("unit_id", F.col("lat").alias("unit_lat"), F.col("lon").alias("unit_lon")).distinct()
    taken = survey_anchor_points(points).join(targets.where("unit_id <> ''"), "point_id")
    error = F.min(haversine_m("lat", "lon", "unit_lat", "unit_lon")).alias("error_m")
    errors = taken.join(positions, "unit_id", "left").groupBy("unit_id", "point_id").agg(error)
    return errors.groupBy("unit_id").agg(
        F.count("*").alias("n_points"), F.min("error_m").alias("nearest_m"), F.avg("error_m").alias("mean_m"), F.max("error_m").alias("farthest_m")
    )
