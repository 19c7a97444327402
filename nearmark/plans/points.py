"""Turning extract records into located points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.functions.dms import dms_degrees, dms_degrees_of_trimmed, strip_spaces
from nearmark.layout import LAT_DMS, LON_DMS, Layout
from nearmark.sources.extracts import split_fields


def with_degrees(df: DataFrame, lat_dms: str = LAT_DMS, lon_dms: str = LON_DMS, sign: str = "degrees",
                 on_invalid: str = "null") -> DataFrame:
    """Add decimal ``lat``/``lon``.

    ``on_invalid``: ``"null"`` leaves null where the DMS text is invalid,
    ``"drop"`` removes such rows, ``"error"`` fails the query at the first
    one.  The text is trimmed, matched and split once per value in staged
    projections, so the parse is not repeated for every use.
    """
    if on_invalid == "error":
        return df.withColumn("lat", dms_degrees(lat_dms, sign=sign, on_invalid="error")).withColumn(
            "lon", dms_degrees(lon_dms, sign=sign, on_invalid="error"))
    staged = df.select(
        "*",
        strip_spaces(lat_dms).alias("_lat_t"),
        strip_spaces(lon_dms).alias("_lon_t"),
    )
    parsed = staged.select(
        *df.columns,
        dms_degrees_of_trimmed("_lat_t", sign).alias("lat"),
        dms_degrees_of_trimmed("_lon_t", sign).alias("lon"),
    )
    if on_invalid == "drop":
        return parsed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if on_invalid != "null":
        raise ValueError("on_invalid must be 'null', 'drop' or 'error'")
    return parsed


def line_points(
    lines: DataFrame,
    layout: Layout,
    keys: tuple[str, ...],
    extra: tuple[str, ...] = ("record_no",),
    carry: tuple[str, ...] = ("line",),
    sign: str = "degrees",
) -> DataFrame:
    """Key fields, extra fields and decimal coordinates of each line (split fields)."""
    names = tuple(dict.fromkeys(keys + extra + (LAT_DMS, LON_DMS)))
    df = split_fields(lines, layout, names=names, keep=carry)
    return with_degrees(df, sign=sign).drop(*[c for c in (LAT_DMS, LON_DMS) if c not in keys + extra])
