"""The k nearest anchors of every site, at any distance.

Positions lie in cubes of a grid around the Earth, which are cut into smaller
ones step by step.  At each step a cube of sites keeps only those cubes of
anchors that can hold one of its k nearest: the cubes that are surely near
enough to hold k anchors set a bound, and cubes that lie wholly beyond it are
left out.  A cube of sites is cut no further once few anchors are left for it;
then its sites are compared with each of them.  So a site in the middle of
nowhere is compared with few anchors, and so is one in a city.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearmark.functions.geo import EARTH_RADIUS_M, haversine_m, is_finite, unit_xyz_m
from nearmark.operators.materialize import materialize

#: Sides of the cubes, as powers of two in metres; one cube of the first size holds everything.
SIZES = (24, 20, 18, 16, 14, *reversed(range(14)))
#: Sites of a cube are compared with the anchors left for it once these are at most so many for each neighbour wanted, and the pairs at most so many.
FEW_ANCHORS, FEW_PAIRS = 64, 1_000_000
SLACK_M = 0.01  # for rounding
AXES = ("x", "y", "z")


def _names(side: str) -> list[str]:
    return [side + axis for axis in AXES]


def _cells(positions: DataFrame, lat: str, lon: str) -> DataFrame:
    half = 2.0 ** (SIZES[0] - 1)
    return positions.select("*", *(F.floor(v + half).cast("int").alias(axis) for axis, v in zip(AXES, unit_xyz_m(lat, lon))))


def _cubes(size: int, side: str) -> list[Column]:
    return [F.shiftright(axis, size).alias(name) for axis, name in zip(AXES, _names(side))]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(Column.__add__, (part * part for part in parts)))


def _nearer(pairs: DataFrame, sites: DataFrame, anchors: DataFrame, outer: int, size: int, k: int) -> DataFrame:
    """Cut the cubes of each pair and keep the pairs of smaller ones that can hold a site and one of its k nearest anchors.

    ``few`` tells whether few enough anchors are left for the cube of sites,
    ``reach`` how far off its sites' k nearest anchors can be.
    """
    cut = lambda cells, side: cells.groupBy(*_cubes(outer, f"{side}_outer_"), *_cubes(size, side)).agg(F.count("*").alias(f"{side}_n"))
    outer_pairs = pairs.toDF(*_names("s_outer_"), *_names("a_outer_"), "reach")
    # Sites come last, so that rows already lie by their outer cube when the windows below need them together.
    near = outer_pairs.join(cut(anchors, "a"), _names("a_outer_")).join(cut(sites, "s"), _names("s_outer_"))
    side = F.lit(2.0**size)
    apart = [F.abs(F.col(x) - F.col(y)) * side for x, y in zip(_names("s"), _names("a"))]
    near = near.withColumn("least", _length([F.greatest(d - side, F.lit(0.0)) for d in apart])).where(F.col("least") <= F.col("reach") + SLACK_M)
    near = near.withColumn("most", _length([d + side for d in apart]))
    cube = Window.partitionBy(*_names("s_outer_"), *_names("s"))
    near = near.withColumn("held", F.sum("a_n").over(cube.orderBy("most")))
    near = near.withColumn("bound", F.min(F.when(F.col("held") > k, F.col("most"))).over(cube))  # one of them may be on the site itself
    near = near.withColumn("reach", F.least("reach", "bound"))
    can_hold = F.col("least") <= F.col("reach") + SLACK_M
    left = F.sum(F.when(can_hold, F.col("a_n"))).over(cube)
    few = (left <= FEW_ANCHORS * (k + 1)) & (left * F.col("s_n") <= FEW_PAIRS)
    return near.withColumn("few", few).where(can_hold).select(*_names("s"), *_names("a"), "reach", "few")


def _compared(pairs: DataFrame, sites: DataFrame, anchors: DataFrame, size: int, k: int) -> DataFrame:
    """The k nearest anchors of the sites in these pairs of cubes."""
    own = lambda cells, side: cells.select("*", *_cubes(size, f"{side}_cube_")).withColumnsRenamed(dict(zip(AXES, _names(side))))
    pairs = pairs.toDF(*_names("s_cube_"), *_names("a_cube_"), "reach")
    close = pairs.join(own(anchors, "a"), _names("a_cube_")).join(own(sites, "s"), _names("s_cube_"))
    # Whole metres rule out most pairs cheaply; each of the two points is off by less than one metre on each axis.
    close = close.where(_length([F.abs(F.col(x) - F.col(y)).cast("double") for x, y in zip(_names("s"), _names("a"))]) <= F.col("reach") + 2)
    distance = haversine_m("lat", "lon", "anchor_lat", "anchor_lon", EARTH_RADIUS_M)
    close = close.select("lat", "lon", "anchor_lat", "anchor_lon", F.nullif(distance, F.lit(0.0)).alias("distance_m"))
    order = Window.partitionBy("lat", "lon").orderBy(F.asc_nulls_last("distance_m"), "anchor_lat", "anchor_lon")
    ranked = close.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= k) & F.col("distance_m").isNotNull())
    return ranked.select("lat", "lon", "rank", "anchor_lat", "anchor_lon", "distance_m")


def nearest_positions(sites: DataFrame, anchors: DataFrame, k: int = 3) -> DataFrame:
    """``lat, lon, rank, anchor_lat, anchor_lon, distance_m`` for the ``k`` nearest anchors of each site that aren't exactly on it.

    Both tables hold distinct positions in decimal degrees, ``lat, lon`` and
    ``anchor_lat, anchor_lon``.  Equal distances are ranked by latitude, then
    longitude.  Positions that are null or not finite are left out.
    """
    sites = materialize(_cells(sites.where(is_finite("lat") & is_finite("lon")).select("lat", "lon"), "lat", "lon"), "site_cells")
    anchors = materialize(_cells(anchors.where(is_finite("anchor_lat") & is_finite("anchor_lon")).select("anchor_lat", "anchor_lon"), "anchor_lat", "anchor_lon"), "anchor_cells")

    found = []
    pairs = sites.sparkSession.range(1).select(*[F.lit(0)] * 6, F.lit(float("inf")))
    for outer, size in zip(SIZES, SIZES[1:]):
        near = _nearer(pairs, sites, anchors, outer, size, k)
        near = materialize(near if size else near.withColumn("few", F.lit(True)), "near_cubes")
        kinds = {row.few for row in near.select("few").distinct().collect()}
        if True in kinds or not kinds:
            found.append(_compared(near.where("few").drop("few"), sites, anchors, size, k))
        if False not in kinds:
            break
        pairs = near.where("not few").drop("few")
    return reduce(DataFrame.union, found)
