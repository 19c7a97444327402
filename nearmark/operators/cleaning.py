"""Copy removal, blank filling, coordinate presence and ordered limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """Remove exact copies of rows (byte-for-byte equal values)."""
    return df.distinct()


def fill_blanks(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace null strings with empty text."""
    return df.na.fill("", subset=columns) if columns else df.na.fill("")


def filter_has_coordinates(df: DataFrame, lat: str = "lat_dms", lon: str = "lon_dms") -> DataFrame:
    """Keep rows whose two coordinate fields are non-empty text."""
    return df.where((F.coalesce(F.col(lat), F.lit("")) != "") & (F.coalesce(F.col(lon), F.lit("")) != ""))


def copy_counts(lines: DataFrame, line_col: str = "line", count_col: str = "n_copies") -> DataFrame:
    """Each distinct value with the number of rows carrying it."""
    return lines.groupBy(line_col).agg(F.count(F.lit(1)).cast("long").alias(count_col))
