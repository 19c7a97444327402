"""Physical sites: equipment linked by chains of short distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.layout import CURRENT, Layout
from nearmark.operators.components import components
from nearmark.operators.materialize import materialize
from nearmark.operators.radius import radius_join
from nearmark.plans.points import with_degrees
from nearmark.sources.extracts import csv_fields


def group_into_sites(unit_lines: DataFrame, anchor_lines: DataFrame, max_m: float = 200.0, layout: Layout = CURRENT) -> DataFrame:
    """Each distinct located line with its site: ``line, site_lat, site_lon, n_unit_lines, n_anchor_lines``.

    Lines less than ``max_m`` apart belong to one site, and so do all lines
    that a chain of such steps connects.  The site is named by its position of
    smallest latitude, then longitude.  The counts are those of its distinct
    lines in either extract.  Links are sought between distinct positions,
    so equipment that shares a point is one node of the graph.
    """
    both = unit_lines.select("line", F.lit(1).alias("unit"), F.lit(0).alias("anchor")).unionAll(anchor_lines.select("line", F.lit(0), F.lit(1)))
    distinct = both.groupBy("line").agg(F.max("unit").alias("unit"), F.max("anchor").alias("anchor"))
    located = with_degrees(csv_fields(distinct, layout, keep=("line", "unit", "anchor")), on_invalid="drop")
    located = materialize(located.select("line", "unit", "anchor", "lat", "lon"), "located_lines")

    positions = materialize(located.groupBy("lat", "lon").agg(F.sum("unit").alias("units"), F.sum("anchor").alias("anchors")), "positions")
    others = positions.select(F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"))
    pairs = radius_join(positions.select("lat", "lon"), others, max_m=max_m, min_m=-1.0)
    links = pairs.select(F.struct("lat", "lon").alias("a"), F.struct(F.col("anchor_lat").alias("lat"), F.col("anchor_lon").alias("lon")).alias("b"))
    named = components(links).select("node.lat", "node.lon", F.col("component").alias("site"))

    sites = positions.join(named, ["lat", "lon"], "left").withColumn("site", F.coalesce("site", F.struct("lat", "lon")))
    sites = materialize(sites, "position_sites")
    totals = sites.groupBy("site").agg(F.sum("units").alias("n_unit_lines"), F.sum("anchors").alias("n_anchor_lines"))
    sites = sites.select("lat", "lon", "site").join(totals, "site")
    return located.join(sites, ["lat", "lon"]).select("line", F.col("site.lat").alias("site_lat"), F.col("site.lon").alias("site_lon"), "n_unit_lines", "n_anchor_lines")
