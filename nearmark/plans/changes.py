"""What changed between the older extract and the current one, key by key and field by field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.layout import CURRENT, K6, LAT_DMS, LEGACY, LON_DMS, Layout
from nearmark.operators.cleaning import distinct_records, fill_blanks
from nearmark.plans.points import with_degrees
from nearmark.sources.extracts import csv_fields


def _latest_of_each_key(lines: DataFrame, layout: Layout, side: str) -> DataFrame:
    """The fields of each key's latest line, named ``<side>_<field>`` but for the key, and ``n_<side>_lines``.

    Only keys, times and lines are compared at first, so that a key with very many
    lines leaves each task as one row; the other fields are read from the line that is left.
    """
    records = fill_blanks(csv_fields(distinct_records(lines), layout, keep=("line",)).select("line", *K6, "modified_at"))
    last = records.groupBy(*K6).agg(F.count("*").alias("n_lines"), F.max(F.struct("modified_at", "line"))["line"].alias("line"))
    fields = with_degrees(fill_blanks(csv_fields(last, layout, keep=("n_lines",))))
    others = [c for c in (*layout.fields, "lat", "lon") if c not in K6]
    return fields.select(*K6, F.col("n_lines").alias(f"n_{side}_lines"), *(F.col(c).alias(f"{side}_{c}") for c in others))


def _differs(field: str) -> Column:
    unlike = F.col(f"legacy_{field}") != F.col(f"current_{field}")
    degrees = {LAT_DMS: "lat", LON_DMS: "lon"}.get(field)
    return unlike if degrees is None else unlike & ~F.coalesce(F.col(f"legacy_{degrees}") == F.col(f"current_{degrees}"), F.lit(False))


def changed_keys(legacy_lines: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Each six-field key of either extract: ``<keys>, change, changed_fields, n_legacy_lines, n_current_lines``.

    A key is ``added``, ``removed``, ``changed`` or the ``same``.  Its latest lines by
    ``modified_at``, then text, are compared in the fields that both layouts have, apart from the record number.
    Coordinates written differently but of equal value haven't changed.  The counts are
    those of distinct lines and add up to all lines of both extracts.
    """
    both = _latest_of_each_key(legacy_lines, LEGACY, "legacy").join(_latest_of_each_key(current_lines, CURRENT, "current"), list(K6), "full")
    shared = [f for f in CURRENT.fields if f in LEGACY.fields and f not in (*K6, "record_no")]
    fields = F.array_compact(F.array(*(F.when(_differs(f), F.lit(f)) for f in shared)))
    missing = reduce(Column.__or__, (F.col(f"n_{side}_lines").isNull() for side in ("legacy", "current")))
    compared = both.withColumn("changed_fields", F.when(missing, F.array().cast("array<string>")).otherwise(fields))
    change = (F.when(F.col("n_legacy_lines").isNull(), "added").when(F.col("n_current_lines").isNull(), "removed")
              .when(F.size("changed_fields") > 0, "changed").otherwise("same"))
    counts = [F.coalesce(f"n_{side}_lines", F.lit(0)).cast("long").alias(f"n_{side}_lines") for side in ("legacy", "current")]
    return compared.select(*K6, change.alias("change"), "changed_fields", *counts)
