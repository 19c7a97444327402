"""Column expressions used by the jobs; all run inside Spark's JVM."""

from nearmark.functions.dms import coordinate_problem, dms_degrees, dms_is_valid, strip_spaces
from nearmark.functions.geo import EARTH_RADIUS_M, haversine_m, unit_xyz_m
from nearmark.functions.text import fixed3_text

__all__ = [
    "EARTH_RADIUS_M",
    "coordinate_problem",
    "dms_degrees",
    "dms_is_valid",
    "fixed3_text",
    "haversine_m",
    "strip_spaces",
    "unit_xyz_m",
]
