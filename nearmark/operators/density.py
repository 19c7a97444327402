"""Density clustering: areas where points lie close together, however the points are spread over them.

Points are dealt into cells so small that any two points of a cell are near each other.  A cell
with enough points therefore needs no comparison inside it, and links are sought between cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.functions.geo import haversine_m, is_finite, unit_xyz_m
from nearmark.operators.components import components
from nearmark.operators.keys import join_large_keys
from nearmark.operators.materialize import materialize, temporary_tables
from nearmark.operators.radius import radius_join

SMALLEST_SIDE_M = 1e-3


def _cube(side: float) -> Column:
    """The cube of that side a position lies in; below a millimetre, the position itself."""
    if side < SMALLEST_SIDE_M:
        return F.struct("lat", "lon")
    return F.struct(*(F.floor(v / side).alias(axis) for axis, v in zip("xyz", unit_xyz_m("lat", "lon"))))


def _groups(positions: DataFrame, side: float, *by: Column) -> DataFrame:
    """Positions by cube: one of them (``at``), and how far any other can be from it (``width``)."""
    width = F.when(F.count("*") > 1, side * 3**0.5 + SMALLEST_SIDE_M).otherwise(0.0)
    return positions.groupBy(*by, _cube(side).alias("cube")).agg(F.min(F.struct("lat", "lon")).alias("at"), width.alias("width"))


def _side(groups: DataFrame, name: str) -> DataFrame:
    return groups.select(*(F.col(c).alias(f"{name}_{c}") for c in groups.columns))


def linked_cells(positions: DataFrame, side: float, near_m: float) -> DataFrame:
    """Pairs of cells (a, b) with two ``positions`` (``lat, lon, cell``) less than ``near_m`` apart, one in each.

    Each cell is first judged by one position.  Where that leaves the answer open, its
    cubes are split into smaller ones, and only those that can still hold the closest pair
    are compared, so the work doesn't grow with the product of two cells' positions.
    """
    cells = materialize(_groups(positions, side, F.col("cell")), "cells")
    reach = near_m + 2 * (side * 3**0.5 + SMALLEST_SIDE_M)
    located = cells.select("*", "at.lat", "at.lon")
    others = _side(cells, "b").select("*", F.col("b_at.lat").alias("anchor_lat"), F.col("b_at.lon").alias("anchor_lon"))
    pairs = radius_join(_side(located, "a").withColumnsRenamed({"a_lat": "lat", "a_lon": "lon"}), others, max_m=reach, min_m=-1.0).where("a_cell < b_cell")
    links = None
    while True:
        distance = haversine_m("a_at.lat", "a_at.lon", "b_at.lat", "b_at.lon")
        columns = [f"{name}_{c}" for name in "ab" for c in ("cell", "cube", "width")]
        pairs = materialize(pairs.select(*columns, distance.alias("distance")).where(F.col("distance") < near_m + F.col("a_width") + F.col("b_width")), "cube_pairs")
        found = pairs.where(F.col("distance") < near_m).select("a_cell", "b_cell").distinct()
        links = found if links is None else links.unionAll(found)
        unsure = materialize(pairs.join(found, ["a_cell", "b_cell"], "left_anti").select("a_cell", "b_cell", "a_cube", "b_cube"), "unsure")
        if unsure.isEmpty():
            return links.toDF("a", "b")
        smaller = materialize(_groups(positions, side / 4, F.col("cell"), _cube(side).alias("whole")), "cubes")
        a, b = (_side(smaller, name).withColumnRenamed(f"{name}_whole", f"{name}_cube_of") for name in "ab")
        pairs = unsure.withColumnsRenamed({"a_cube": "a_cube_of", "b_cube": "b_cube_of"}).join(a, ["a_cell", "a_cube_of"]).join(b, ["b_cell", "b_cube_of"])
        side /= 4


def dense_areas(points: DataFrame, key: str = "point_id", near_m: float = 200.0, least: int = 3) -> DataFrame:
    """The points of dense areas: ``<key>, area_id, is_core``.

    A point is a core if at least ``least`` points, itself included, are less than
    ``near_m`` away.  Cores that a chain of near cores connects form an area, named by
    the smallest key among them.  Any other point near a core belongs to the area of its
    nearest core, of equally near ones that with the smallest key.  Points near no core, and
    points without finite ``lat`` and ``lon``, are left out.
    """
    side = near_m / 3**0.5 * 0.999
    with temporary_tables(points.sparkSession):
        usable = points.where(is_finite("lat") & is_finite("lon")).select(key, "lat", "lon")
        positions = usable.groupBy("lat", "lon").agg(F.count("*").alias("n"), F.min(key).alias("first"))
        positions = materialize(positions.withColumn("cell", _cube(side)), "positions")
        sizes = positions.groupBy("cell").agg(F.sum("n").alias("cell_n"))

        # Only points of cells with few points need their neighbours counted, and there are few such points around any cell.
        few = join_large_keys(positions, sizes.where(F.col("cell_n") < least), ["cell"]).select("lat", "lon")
        around = positions.withColumnsRenamed({"lat": "anchor_lat", "lon": "anchor_lon"})
        near = materialize(radius_join(few, around, max_m=near_m, min_m=-1.0), "near")
        loose = materialize(near.groupBy("lat", "lon").agg(F.sum("n").alias("n")).where(F.col("n") < least).select("lat", "lon"), "loose")
        cores = materialize(positions.join(loose, ["lat", "lon"], "left_anti").select("lat", "lon", "cell", "first"), "cores")

        named = components(linked_cells(cores, side, near_m)).withColumnRenamed("node", "cell")
        cells = cores.groupBy("cell").agg(F.min("first").alias("first")).join(named, "cell", "left").withColumn("component", F.coalesce("component", "cell"))
        cells = materialize(cells, "core_cells")
        areas = cells.join(cells.groupBy("component").agg(F.min("first").alias("area_id")), "component").select("cell", "area_id")

        beside = near.join(loose, ["lat", "lon"]).join(loose.toDF("anchor_lat", "anchor_lon"), ["anchor_lat", "anchor_lon"], "left_anti")
        beside = beside.groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "first", "cell")).alias("core"))
        members = cores.select("lat", "lon", "cell", F.lit(True).alias("is_core")).unionAll(beside.select("lat", "lon", "core.cell", F.lit(False)))
        members = materialize(join_large_keys(members, areas, ["cell"]), "members")
        return materialize(join_large_keys(usable, members, ["lat", "lon"]).select(key, "area_id", "is_core"), "dense_areas", keep=True)
