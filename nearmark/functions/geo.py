"""Great-circle distance and 3-D grid cells as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of the extracts' distance rule, in metres.
EARTH_RADIUS_M = 6372800.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points in decimal degrees.

    ``a = sin^2(dlat/2) + cos(lat1)*cos(lat2)*sin^2(dlon/2)`` and
    ``d = 2R*asin(sqrt(a))``, differences taken in degrees and then turned
    into radians.  The product ``cos(lat1)*cos(lat2)`` is formed first, so
    the result is exactly symmetric in its two points.
    """
    lat1, lon1, lat2, lon2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    s_lat = F.sin(F.radians(lat2 - lat1) / 2.0)
    s_lon = F.sin(F.radians(lon2 - lon1) / 2.0)
    a = s_lat * s_lat + (F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))) * (s_lon * s_lon)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def unit_xyz_m(lat, lon, radius_m: float = EARTH_RADIUS_M) -> tuple[Column, Column, Column]:
    """Earth-centred 3-D coordinates in metres of a point in decimal degrees.

    The straight-line (chord) distance between two such points is never
    longer than their great-circle distance, which makes a cubic grid over
    these coordinates a loss-free filter for a radius search, with no
    special case at the poles or the antimeridian.
    """
    rlat, rlon = F.radians(_c(lat)), F.radians(_c(lon))
    return (
        F.lit(radius_m) * F.cos(rlat) * F.cos(rlon),
        F.lit(radius_m) * F.cos(rlat) * F.sin(rlon),
        F.lit(radius_m) * F.sin(rlat),
    )


def is_finite(col: Column | str) -> Column:
    """True for a non-null, non-NaN, finite double."""
    c = _c(col)
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))
