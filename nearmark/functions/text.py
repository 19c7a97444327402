"""Number-to-text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed3_text(col: Column | str) -> Column:
    """A double rounded half up to 3 decimals, written with exactly 3 of them."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,3)").cast("string")


def plain_decimal_text(col: Column | str) -> Column:
    """The shortest plain decimal that reads back as the same double.

    ``37.5`` gives ``"37.5"``, ``127`` gives ``"127.0"``, and small or large
    values are written without an exponent.  Null for null, NaN and infinity.
    Spark's own cast of a double switches to exponent form and, on some JVMs, isn't
    always the shortest.  So digits are taken off the longest form for as long as
    the text still reads back as the same value.  Of several equally short ones,
    which only values far beyond any coordinate have, it may not be the nearest.
    """
    value = F.col(col) if isinstance(col, str) else col
    form = lambda digits: F.format_string(f"%.{digits}e", value)
    shortest = F.when(form(15).cast("double") != value, form(16))
    for digits in range(15, 0, -1):
        shortest = shortest.when(form(digits - 1).cast("double") != value, form(digits))
    shortest = F.when(F.abs(value) < float("inf"), shortest.otherwise(form(0)))

    def plain(text: Column) -> Column:
        digits = F.regexp_replace(F.substring_index(text, "e", 1), "[-.]", "")
        point = F.substring_index(text, "e", -1).cast("int") + 1  # digits before the decimal point
        size = F.length(digits)
        whole = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, "0")).otherwise("0")
        rest = F.when(point > 0, F.substring(digits, point + 1, size)).otherwise(F.concat(F.repeat(F.lit("0"), -point), digits))
        return F.concat(F.when(text.startswith("-"), "-").otherwise(""), whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))

    # The transform binds the text to a name, so that it isn't worked out again for each use.
    return F.get(F.transform(F.array(shortest), plain), F.lit(0))
