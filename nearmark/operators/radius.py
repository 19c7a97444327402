"""Radius join on a 3-D grid, and its position-level building blocks.

Points are matched by equi-joining grid cells instead of comparing every
pair.  Each point is placed in 3-D Earth-centred coordinates; cells are
cubes of side ``2 * reach`` where ``reach`` is the search radius plus a
millimetre of slack for rounding.  A site gets its one cell; an anchor is
copied into every cell its ``reach``-cube touches (at most 2 per axis, so at
most 8).  A chord is never longer than its arc, so every pair closer than
the radius shares a cell, and because a site has a single cell no pair
appears twice.  The exact haversine band is applied after the join.

Positions come first: the jobs collapse records that share an exact point
into one weighted position before the join.  Records on the same point are
never neighbours (their distance is 0), so a point that holds a large share
of all records costs one row, not a quadratic block of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.functions.geo import EARTH_RADIUS_M, haversine_m, is_finite, unit_xyz_m

# Slack added to the search radius when building cells, in metres.
CELL_SLACK_M = 1e-3

_CELL = ("_cx", "_cy", "_cz")


def _own_cells(lat: Column, lon: Column, side: float) -> list[Column]:
    return [F.floor(v / side).alias(n) for v, n in zip(unit_xyz_m(lat, lon), _CELL)]


def _reach_cells(lat: Column, lon: Column, reach: float, side: float) -> Column:
    axes = [F.sequence(F.floor((v - reach) / side), F.floor((v + reach) / side)) for v in unit_xyz_m(lat, lon)]
    return F.flatten(
        F.transform(
            axes[0],
            lambda cx: F.flatten(
                F.transform(
                    axes[1],
                    lambda cy: F.transform(axes[2], lambda cz: F.struct(cx.alias("_cx"), cy.alias("_cy"), cz.alias("_cz"))),
                )
            ),
        )
    )


def radius_join(
    sites: DataFrame,
    anchors: DataFrame,
    max_m: float = 200.0,
    min_m: float = 0.0,
    lat: str = "lat",
    lon: str = "lon",
    anchor_lat: str = "anchor_lat",
    anchor_lon: str = "anchor_lon",
    distance_col: str = "distance_m",
    radius_m: float = EARTH_RADIUS_M,
    equal: tuple[tuple[str, str], ...] = (),
) -> DataFrame:
    """Pairs of sites and anchors with ``min_m < distance < max_m``.

    ``sites`` carries decimal-degree columns ``lat``/``lon`` and ``anchors``
    carries ``anchor_lat``/``anchor_lon``; all other columns of both pass
    through, so their names must not clash.  Rows whose coordinates are null,
    NaN or infinite never match and are left out.  One row per matching pair,
    with the distance in metres.  ``equal`` adds (site column, anchor column)
    pairs that must also be equal, as extra equi-join keys.
    """
    if max_m <= 0:
        raise ValueError("max_m must be positive")
    pairs = _grid_join(sites, anchors, max_m, lat, lon, anchor_lat, anchor_lon, equal)
    d = haversine_m(F.col(lat), F.col(lon), F.col(anchor_lat), F.col(anchor_lon), radius_m)
    return pairs.withColumn(distance_col, d).where(
        (F.col(distance_col) > F.lit(float(min_m))) & (F.col(distance_col) < F.lit(float(max_m)))
    )


def _grid_join(sites, anchors, max_m, lat, lon, anchor_lat, anchor_lon, equal=()):
    reach = float(max_m) + CELL_SLACK_M
    side = 2.0 * reach
    s = sites.where(is_finite(lat) & is_finite(lon))
    s = s.select("*", *_own_cells(F.col(lat), F.col(lon), side))
    a = anchors.where(is_finite(anchor_lat) & is_finite(anchor_lon))
    a = a.select("*", F.explode(_reach_cells(F.col(anchor_lat), F.col(anchor_lon), reach, side)).alias("_cell"))
    a = a.select(*anchors.columns, *[F.col("_cell").getField(n).alias("_a" + n) for n in _CELL])
    cond = [F.col(n) == F.col("_a" + n) for n in _CELL] + [F.col(x) == F.col(y) for x, y in equal]
    return s.join(a, cond, "inner").drop(*_CELL, *["_a" + n for n in _CELL])


def candidate_pairs(
    sites: DataFrame,
    anchors: DataFrame,
    max_m: float = 200.0,
    lat: str = "lat",
    lon: str = "lon",
    anchor_lat: str = "anchor_lat",
    anchor_lon: str = "anchor_lon",
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Every site-anchor pair sharing a grid cell, with its distance.

    This is the grid join without the distance band: it keeps all pairs that
    could be within ``max_m`` (and some that are not), which is what a
    labelling step needs.  Pairs outside it are farther than ``max_m``.
    """
    pairs = _grid_join(sites, anchors, max_m, lat, lon, anchor_lat, anchor_lon)
    d = haversine_m(F.col(lat), F.col(lon), F.col(anchor_lat), F.col(anchor_lon), radius_m)
    return pairs.withColumn("distance_m", d)


def pair_distances(pairs: DataFrame, lat: str = "lat", lon: str = "lon", anchor_lat: str = "anchor_lat",
                   anchor_lon: str = "anchor_lon", distance_col: str = "distance_m",
                   radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Add the great-circle distance in metres to a table of point pairs."""
    return pairs.withColumn(distance_col, haversine_m(F.col(lat), F.col(lon), F.col(anchor_lat), F.col(anchor_lon), radius_m))


def label_pairs(pairs: DataFrame, min_m: float = 0.0, max_m: float = 200.0, distance_col: str = "distance_m",
                label_col: str = "hit") -> DataFrame:
    """Keep every pair and add a 1/0 label for ``min_m < distance < max_m``."""
    d = F.col(distance_col)
    return pairs.withColumn(label_col, F.when((d > F.lit(float(min_m))) & (d < F.lit(float(max_m))), 1).otherwise(0))


def filter_hits(pairs: DataFrame, label_col: str = "hit") -> DataFrame:
    """Keep the pairs labelled as hits."""
    return pairs.where(F.col(label_col) == 1)


def weighted_positions(points: DataFrame, lat: str = "lat", lon: str = "lon", weight: str = "w") -> DataFrame:
    """Distinct usable positions with the number of rows at each.

    The aggregation combines map-side, so a point shared by a large share of
    all rows leaves each task as one row.
    """
    return (
        points.where(is_finite(lat) & is_finite(lon))
        .groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
        .agg(F.count(F.lit(1)).alias(weight))
    )


def neighbour_weights(
    site_positions: DataFrame,
    anchor_positions: DataFrame,
    max_m: float = 200.0,
    min_m: float = 0.0,
) -> DataFrame:
    """For each site position, the total anchor weight inside the band.

    ``site_positions`` has ``lat, lon``, each position once; ``anchor_positions`` has
    ``lat, lon, w``.  Returns ``lat, lon, n`` for site positions with at
    least one anchor in the band.
    """
    pairs = position_pairs(site_positions, anchor_positions, max_m, min_m)
    return pairs.groupBy("lat", "lon").agg(F.sum("anchor_w").alias("n"))


def position_pairs(
    site_positions: DataFrame,
    anchor_positions: DataFrame,
    max_m: float = 200.0,
    min_m: float = 0.0,
) -> DataFrame:
    """Pairs of distinct positions in the band.

    ``site_positions`` must hold each position once.  Returns
    ``lat, lon, anchor_lat, anchor_lon, anchor_w, distance_m``.
    """
    sites = site_positions.select("lat", "lon")
    anchors = anchor_positions.select(
        F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"), F.col("w").alias("anchor_w")
    )
    return radius_join(sites, anchors, max_m=max_m, min_m=min_m)
