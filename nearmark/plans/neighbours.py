"""Anchor positions around equipment positions: the nearest at any distance, and all within the radius."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.operators.cleaning import distinct_records
from nearmark.operators.materialize import materialize, temporary_tables
from nearmark.operators.nearest import nearest_positions
from nearmark.operators.radius import radius_join, weighted_positions
from nearmark.plans.points import with_degrees


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def nearest_anchor_positions(site_records: DataFrame, anchor_records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest anchor positions of each site position, however far away.

    ``site_lat, site_lon, rank, anchor_lat, anchor_lon, n_anchor_records,
    distance_m``.  An anchor exactly on the site doesn't count.
    ``n_anchor_records`` counts distinct record numbers.
    """
    with temporary_tables(site_records.sparkSession):
        sites = with_degrees(site_records, on_invalid="drop").select("lat", "lon").distinct()
        anchors = with_degrees(anchor_records, on_invalid="drop").select(F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"), "record_no").distinct()
        anchors = materialize(anchors.groupBy("anchor_lat", "anchor_lon").agg(F.count("record_no").alias("n_anchor_records")), "anchor_positions")
        near = nearest_positions(sites, anchors, k).join(anchors, ["anchor_lat", "anchor_lon"])
        near = near.select("lat", "lon", "rank", "anchor_lat", "anchor_lon", "n_anchor_records", "distance_m")
        return materialize(_named(near), "nearest_anchor_positions", keep=True)


def near_position_pairs(site_records: DataFrame, anchor_records: DataFrame, max_m: float = 200.0) -> DataFrame:
    """Site and anchor positions less than ``max_m`` apart.

    ``site_lat, site_lon, anchor_lat, anchor_lon, n_site_records,
    n_anchor_records, distance_m, hit``; ``hit`` is 0 for the same point, else 1.
    """
    # A record is compared as one array: grouping by some forty columns makes code that is too long for the JVM to compile.
    located = lambda records: with_degrees(records, on_invalid="drop").select("lat", "lon", F.array(*records.columns).alias("record"))
    positions = lambda records: weighted_positions(distinct_records(located(records)))
    sites = positions(site_records).withColumnRenamed("w", "n_site_records")
    anchors = positions(anchor_records).toDF("anchor_lat", "anchor_lon", "n_anchor_records")
    pairs = _named(radius_join(sites, anchors, max_m=max_m, min_m=-1.0))
    return pairs.select("site_lat", "site_lon", "anchor_lat", "anchor_lon", "n_site_records", "n_anchor_records", "distance_m", (F.col("distance_m") > 0).cast("int").alias("hit"))
