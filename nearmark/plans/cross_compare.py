"""Comparing an extract of sites with a second extract of anchors.

Both extracts are read as CSV fields.  Exact copies of records are removed
and null fields become empty text; anchor coordinates are trimmed of spaces.
A site record is near an anchor record when both have valid coordinates and
lie more than ``min_m`` and less than ``max_m`` apart.  A seven-field key is
flagged when any of its distinct site records is near any anchor record,
and the flag is attached to every record of the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.layout import CURRENT, K7, LAT_DMS, LON_DMS, PROJECTED_CURRENT, Layout
from nearmark.operators.cleaning import distinct_records, fill_blanks
from nearmark.operators.keys import attach_flags, attach_position_hits, flag_counts, key_position_counts, near_key_flags
from nearmark.operators.materialize import materialize
from nearmark.operators.radius import candidate_pairs, neighbour_weights, position_pairs, radius_join, weighted_positions
from nearmark.plans.points import with_degrees

def clean_records(records: DataFrame) -> DataFrame:
    """Remove exact copies of records, then fill nulls with empty text."""
    return fill_blanks(distinct_records(records))


def project_anchor_fields(anchor_records: DataFrame, fields: tuple[str, ...] = ("record_no",) + PROJECTED_CURRENT) -> DataFrame:
    """Key and coordinate fields of anchor records, coordinates trimmed."""
    cols = []
    for f in fields:
        c = F.col(f)
        cols.append(F.trim(c).alias(f) if f in (LAT_DMS, LON_DMS) else c)
    return anchor_records.select(*cols)


@dataclass(frozen=True)
class CrossComparison:
    sites: DataFrame            # cleaned distinct site records, all fields, lat, lon
    site_points: DataFrame      # <keys>, record_no, lat, lon per site record
    anchor_points: DataFrame    # record_no, lat, lon per anchor record
    anchor_positions: DataFrame  # lat, lon, w
    position_hits: DataFrame    # lat, lon, n
    keys: tuple[str, ...]
    max_m: float
    min_m: float


def compare_across(
    site_records: DataFrame,
    anchor_records: DataFrame,
    layout: Layout = CURRENT,
    keys: tuple[str, ...] = K7,
    max_m: float = 200.0,
    min_m: float = 0.0,
    keep_records: bool = True,
) -> CrossComparison:
    """Set up the comparison of site records (CSV fields) with anchor records.

    Copies of site records are removed, blanks filled and coordinates
    parsed once; that table is written and every later step reads it.
    ``keep_records=False`` keeps only key, record number and position in
    it, for jobs that do not return whole records.
    """
    cleaned = with_degrees(clean_records(site_records))
    if not keep_records:
        cleaned = cleaned.select(*keys, "record_no", "lat", "lon")
    sites = materialize(cleaned, "cross_sites")
    anchors = project_anchor_fields(clean_records(anchor_records), ("record_no", LAT_DMS, LON_DMS))
    site_points = sites.select(*keys, "record_no", "lat", "lon")
    anchor_points = materialize(with_degrees(anchors).drop(LAT_DMS, LON_DMS), "cross_anchors")
    anchor_positions = weighted_positions(anchor_points)
    hits = neighbour_weights(weighted_positions(site_points).select("lat", "lon"), anchor_positions,
                             max_m=max_m, min_m=min_m)
    return CrossComparison(sites, site_points, anchor_points, anchor_positions, hits, tuple(keys), max_m, min_m)


def neighbor_counts(cmp: CrossComparison) -> DataFrame:
    """``<keys>, n_hits``: site-anchor record pairs in the band per key."""
    kp = attach_position_hits(key_position_counts(cmp.site_points, cmp.keys), cmp.position_hits)
    return kp.groupBy(*cmp.keys).agg(F.sum(F.col("_c") * F.col("n")).cast("long").alias("n_hits"))


def key_flags(cmp: CrossComparison) -> DataFrame:
    """``<keys>, flag`` for every key of the distinct site records."""
    return flag_counts(neighbor_counts(cmp))


def flags_by_key(site_records: DataFrame, anchor_records: DataFrame, keys: tuple[str, ...] = K7, max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """``<keys>, flag`` of the site records, from keys and positions alone.

    Copies of a record have the same key and position, so whole records needn't be shuffled to remove them.
    """
    points = lambda records, names: with_degrees(fill_blanks(records.select(*names, LAT_DMS, LON_DMS))).select(*names, "lat", "lon").distinct()
    return near_key_flags(materialize(points(site_records, keys), "key_points"), points(anchor_records, ()), keys, max_m, min_m)


def enrich_records(cmp: CrossComparison, layout: Layout = CURRENT) -> DataFrame:
    """Every distinct site record with its key's flag.

    Columns: the key fields, the other fields in position order, ``flag``.
    """
    others = [f for f in layout.fields if f not in cmp.keys]
    return attach_flags(cmp.sites.drop("lat", "lon"), key_flags(cmp).where("flag = 'Y'"), cmp.keys).select(*cmp.keys, *others, "flag")


def hit_pairs(cmp: CrossComparison) -> DataFrame:
    """Site-anchor record pairs in the band:
    ``site_record_no, anchor_record_no, distance_m``."""
    anchor_points = cmp.anchor_points
    pairs = position_pairs(weighted_positions(cmp.site_points).select("lat", "lon"), weighted_positions(anchor_points),
                           cmp.max_m, cmp.min_m)
    site = (
        cmp.site_points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", F.col("record_no").alias("site_record_no")).agg(F.count(F.lit(1)).alias("site_c"))
    )
    anchor = (
        anchor_points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"),
                 F.col("record_no").alias("anchor_record_no"))
        .agg(F.count(F.lit(1)).alias("anchor_c"))
    )
    out = pairs.join(site, ["lat", "lon"]).join(anchor, ["anchor_lat", "anchor_lon"])
    repeat = (F.col("site_c") * F.col("anchor_c")).cast("int")
    return out.select(
        "site_record_no", "anchor_record_no", "distance_m",
        F.explode(F.array_repeat(F.lit(0), repeat)).alias("_r"),
    ).drop("_r")


def nearest_anchors(cmp: CrossComparison) -> DataFrame:
    """Each site record with the closest anchor record in the band, or nulls:
    ``record_no, facility_code, unit_id, module_id, anchor_record_no, distance_m``.

    Of equally near ones the smallest record number is taken.  The search runs
    on distinct positions, each standing for its smallest anchor record number.
    """
    anchors = cmp.anchor_points.groupBy(F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon")).agg(F.min("record_no").alias("anchor_record_no"))
    pairs = radius_join(weighted_positions(cmp.site_points).select("lat", "lon"), anchors, max_m=cmp.max_m, min_m=cmp.min_m)
    nearest = pairs.groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "anchor_record_no")).alias("nearest"))
    return cmp.site_points.join(nearest, ["lat", "lon"], "left").select(
        "record_no", "facility_code", "unit_id", "module_id", "nearest.anchor_record_no", "nearest.distance_m"
    )


def labelled_candidate_pairs(cmp: CrossComparison) -> DataFrame:
    """Site-anchor position pairs that share a grid cell, labelled 1 when
    in the band and 0 otherwise, with the number of record pairs each
    stands for: ``lat, lon, anchor_lat, anchor_lon, distance_m, hit,
    n_site_records, n_anchor_records``.

    Pairs of positions that share no cell are farther apart than the band
    and would all be labelled 0; they are not listed.
    """
    site_pos = weighted_positions(cmp.site_points)
    anchors = cmp.anchor_positions.select(
        F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"), F.col("w").alias("n_anchor_records")
    )
    pairs = candidate_pairs(site_pos.withColumnRenamed("w", "n_site_records"), anchors, max_m=cmp.max_m)
    hit = (F.col("distance_m") > cmp.min_m) & (F.col("distance_m") < cmp.max_m)
    return pairs.select(
        "lat", "lon", "anchor_lat", "anchor_lon", "distance_m",
        F.when(hit, 1).otherwise(0).alias("hit"),
        F.col("n_site_records").cast("long").alias("n_site_records"),
        F.col("n_anchor_records").cast("long").alias("n_anchor_records"),
    )


def same_latitude_matches(cmp: CrossComparison) -> DataFrame:
    """Site and anchor positions of exactly equal latitude closer than the
    band's upper bound, zero distance included, with the record pairs each
    stands for: ``lat, lon, anchor_lon, distance_m, n_site_records,
    n_anchor_records``.

    The latitude equality is an extra key of the grid join, and positions
    are aggregated first, so neither a popular latitude nor a point shared
    by many records multiplies into a block of pairs.
    """
    site_pos = weighted_positions(cmp.site_points).withColumnRenamed("w", "n_site_records")
    anchors = cmp.anchor_positions.select(
        F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"), F.col("w").alias("n_anchor_records")
    )
    pairs = radius_join(site_pos, anchors, max_m=cmp.max_m, min_m=-1.0, equal=(("lat", "anchor_lat"),))
    return pairs.select(
        "lat", "lon", "anchor_lon", "distance_m",
        F.col("n_site_records").cast("long").alias("n_site_records"),
        F.col("n_anchor_records").cast("long").alias("n_anchor_records"),
    )
