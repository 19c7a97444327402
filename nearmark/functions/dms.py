"""Degree/minute/second coordinate text as column expressions.

A coordinate is written ``D:M.S/ms``: whole degrees, minutes, seconds and a
count of milliarcseconds.  The dot and the slash are separators, not decimal
points, so ``37:33.59/250`` is 37 deg 33 min 59.250 sec.  Its value in degrees
is ``((D + M/60) + S/3600) + ms/3600/1000``, added in that order in double
precision.  ``D`` may carry a sign; by default it applies to ``D`` alone, so
``-32:1.8/235`` is about -31.981.  No range check is made: 75 minutes are
accepted.  Spaces around the text are ignored; anything else that does not
fit the pattern, the empty text included, is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D (optional sign), M, S, ms (optionally with a decimal fraction).
DMS_PATTERN = r"^([+-]?[0-9]+):([0-9]+)\.([0-9]+)/([0-9]+(?:\.[0-9]+)?)$"

SIGN_MODES = ("degrees", "whole")
INVALID_MODES = ("null", "error")


def strip_spaces(col: Column | str) -> Column:
    """Remove spaces around a text value (other characters are kept)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def dms_is_valid(col: Column | str) -> Column:
    """True when the text, spaces around it removed, is a DMS coordinate."""
    text = strip_spaces(col)
    return F.coalesce(text.rlike(DMS_PATTERN), F.lit(False))


def dms_degrees(col: Column | str, sign: str = "degrees", on_invalid: str = "null", trimmed: bool = False) -> Column:
    """Decimal degrees of a DMS text column.

    ``sign="degrees"`` applies a minus sign to the degrees only, as the
    extracts were produced; ``sign="whole"`` negates the whole value.
    ``on_invalid="null"`` yields null for invalid text, ``"error"`` fails
    the query at the first invalid value.  ``trimmed`` skips removing
    spaces for text that has none around it.
    """
    if sign not in SIGN_MODES:
        raise ValueError(f"sign must be one of {SIGN_MODES}")
    if on_invalid not in INVALID_MODES:
        raise ValueError(f"on_invalid must be one of {INVALID_MODES}")
    text = (F.col(col) if isinstance(col, str) else col) if trimmed else strip_spaces(col)
    # Once the pattern has matched, the first three separators are ":", "."
    # and "/" in that order, so a split with a limit of 4 yields D, M, S and
    # ms (which may itself hold a decimal point).
    parts = F.split(text, "[:./]", 4)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("double")

    d, m, s, ms = part(0), part(1), part(2), part(3)
    if sign == "degrees":
        value = ((d + m / 60.0) + s / 3600.0) + ms / 3600.0 / 1000.0
    else:
        magnitude = ((F.abs(d) + m / 60.0) + s / 3600.0) + ms / 3600.0 / 1000.0
        value = F.when(text.startswith("-"), -magnitude).otherwise(magnitude)
    valid = F.coalesce(text.rlike(DMS_PATTERN), F.lit(False))
    if on_invalid == "null":
        return F.when(valid, value)
    return F.when(valid, value).otherwise(
        F.raise_error(F.concat(F.lit("invalid DMS coordinate: "), F.coalesce(text, F.lit("<null>"))))
    )


def dms_degrees_of_trimmed(text: Column | str, sign: str = "degrees") -> Column:
    """Decimal degrees of DMS text that has already been trimmed of spaces.

    Null for invalid text.  The match and the split each appear once.
    """
    return dms_degrees(text, sign=sign, on_invalid="null", trimmed=True)


def coordinate_problem(lat: Column | str, lon: Column | str) -> Column:
    """Data-quality label of a coordinate pair.

    ``ok`` when both are valid; otherwise the first invalid one, latitude
    before longitude, as ``lat_blank``/``lon_blank`` (empty once spaces
    around it are removed) or ``lat_malformed``/``lon_malformed``.
    """
    lat_text = F.coalesce(strip_spaces(lat), F.lit(""))
    lon_text = F.coalesce(strip_spaces(lon), F.lit(""))
    return (
        F.when(~dms_is_valid(lat), F.when(lat_text == "", "lat_blank").otherwise("lat_malformed"))
        .when(~dms_is_valid(lon), F.when(lon_text == "", "lon_blank").otherwise("lon_malformed"))
        .otherwise("ok")
    )
