"""GPS survey points as proximity anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survey_anchor_points(points: DataFrame) -> DataFrame:
    """Survey points usable as anchors: both decimal coordinates present.

    Returns ``point_id, lat, lon`` with the coordinates as stored.
    """
    return points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("point_id", "lat", "lon")
