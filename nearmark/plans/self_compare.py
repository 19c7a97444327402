"""Comparing an extract with itself.

Every distinct line is both a site and an anchor.  Two lines are
neighbours when both have valid coordinates and lie more than ``min_m`` and
less than ``max_m`` apart, so lines on exactly the same point never are.
A facility key is flagged when any of its lines has a neighbour; the flag
belongs to the key, not to the line.

All functions take the table of extract lines (one ``line`` column) and a
layout, and first remove exact copies of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.layout import CURRENT, K6, Layout
from nearmark.operators.cleaning import copy_counts
from nearmark.operators.keys import (
    attach_flags,
    attach_position_hits,
    best_row_per_key,
    flag_counts,
    key_position_counts,
    near_key_flags,
)
from nearmark.operators.materialize import materialize
from nearmark.operators.radius import neighbour_weights, position_pairs, weighted_positions
from nearmark.plans.points import line_points

@dataclass(frozen=True)
class SelfComparison:
    """Distinct lines located, and the neighbour weight of each position.

    ``points``: ``record_no, <keys>, lat, lon`` per distinct line, and
    ``line`` itself when it was kept.
    ``position_hits``: ``lat, lon, n`` for every site position with ``n > 0``
    anchor lines in the band.
    """

    points: DataFrame
    position_hits: DataFrame
    anchor_positions: DataFrame
    keys: tuple[str, ...]
    max_m: float
    min_m: float


def compare_with_itself(
    lines: DataFrame,
    layout: Layout = CURRENT,
    keys: tuple[str, ...] = K6,
    max_m: float = 200.0,
    min_m: float = 0.0,
    keep_lines: bool = False,
) -> SelfComparison:
    """Set up the self comparison of an extract.

    Exact copies of lines are removed first, then each distinct line is cut
    into its key fields and located; that table is written once and every
    later step reads it.  ``keep_lines`` keeps the line text in it, for
    jobs that return lines.
    """
    distinct = lines.select("line").distinct()
    points = materialize(line_points(distinct, layout, keys, carry=("line",) if keep_lines else ()), "self_points")
    anchors = weighted_positions(points)
    hits = neighbour_weights(anchors.select("lat", "lon"), anchors, max_m=max_m, min_m=min_m)
    return SelfComparison(points, hits, anchors, tuple(keys), max_m, min_m)


def flags_by_key(lines: DataFrame, layout: Layout = CURRENT, keys: tuple[str, ...] = K6, max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """``<keys>, flag`` of an extract compared with itself, from keys and positions alone.

    Copies of a line have the same key and position, so whole lines needn't be shuffled to remove them.
    """
    points = line_points(lines.select("line"), layout, keys, extra=(), carry=()).select(*keys, "lat", "lon")
    points = materialize(points.distinct(), "key_points")
    return near_key_flags(points, points, keys, max_m, min_m)


def key_counts(cmp: SelfComparison) -> DataFrame:
    """Per key: ``<keys>, n_lines, n_hits`` (distinct lines of the key and
    ordered pairs of a key line and an anchor line in the band)."""
    kp = attach_position_hits(key_position_counts(cmp.points, cmp.keys), cmp.position_hits)
    return kp.groupBy(*cmp.keys).agg(
        F.sum("_c").cast("long").alias("n_lines"),
        F.sum(F.col("_c") * F.col("n")).cast("long").alias("n_hits"),
    )


def neighbor_counts(cmp: SelfComparison) -> DataFrame:
    """``<keys>, n_hits`` for every key of the distinct lines."""
    return key_counts(cmp).drop("n_lines")


def key_flags(cmp: SelfComparison) -> DataFrame:
    """``<keys>, flag`` for every key of the distinct lines."""
    return flag_counts(neighbor_counts(cmp))


def enrich_lines(cmp: SelfComparison) -> DataFrame:
    """Every distinct line with its key's flag: ``line, flag``."""
    flagged = key_flags(cmp).where("flag = 'Y'")
    return attach_flags(cmp.points, flagged, cmp.keys).select("line", "flag")


def flagged_lines(cmp: SelfComparison) -> DataFrame:
    """Distinct lines whose key is flagged: ``line, record_no``."""
    flagged = neighbor_counts(cmp).where(F.col("n_hits") > 0).select(*cmp.keys)
    return cmp.points.join(flagged, list(cmp.keys), "left_semi").select("line", "record_no")


def line_hits(cmp: SelfComparison) -> DataFrame:
    """Per distinct line: ``line, record_no, <keys>, lat, lon, n`` where ``n``
    is its number of neighbour lines (0 when none)."""
    located = cmp.points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    unlocated = cmp.points.where(F.col("lat").isNull() | F.col("lon").isNull())
    joined = located.join(cmp.position_hits, ["lat", "lon"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return joined.unionByName(unlocated.withColumn("n", F.lit(0).cast("long")))


def hit_pairs(cmp: SelfComparison) -> DataFrame:
    """Ordered pairs of distinct lines in the band:
    ``site_record_no, anchor_record_no, distance_m``.

    Position pairs are found first, then each side is expanded to the
    record numbers at that position; a record number shared by several
    lines at one position repeats the pair, once per line.
    """
    pairs = position_pairs(weighted_positions(cmp.points).select("lat", "lon"), cmp.anchor_positions, cmp.max_m, cmp.min_m)
    recs = (
        cmp.points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", "record_no")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    site = recs.select("lat", "lon", F.col("record_no").alias("site_record_no"), F.col("c").alias("site_c"))
    anchor = recs.select(
        F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"),
        F.col("record_no").alias("anchor_record_no"), F.col("c").alias("anchor_c"),
    )
    out = pairs.join(site, ["lat", "lon"]).join(anchor, ["anchor_lat", "anchor_lon"])
    repeat = (F.col("site_c") * F.col("anchor_c")).cast("int")
    return out.select(
        "site_record_no", "anchor_record_no", "distance_m",
        F.explode(F.array_repeat(F.lit(0), repeat)).alias("_r"),
    ).drop("_r")


def summary(lines: DataFrame, layout: Layout = CURRENT, keys: tuple[str, ...] = K6,
            max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """One-row census: ``n_lines, n_distinct, n_keys, n_flagged_keys,
    n_flagged_lines, n_hits`` (hits as ordered pairs of distinct lines)."""
    copies = copy_counts(lines, count_col="copies")
    points = materialize(line_points(copies, layout, keys, carry=("copies",)), "summary_points")
    anchors = weighted_positions(points)
    hits = neighbour_weights(anchors.select("lat", "lon"), anchors, max_m=max_m, min_m=min_m)
    kp = attach_position_hits(
        key_position_counts(points, keys, {"_raw": F.sum("copies")}), hits
    )
    per_key = kp.groupBy(*keys).agg(
        F.sum("_raw").alias("raw"),
        F.sum("_c").alias("lines"),
        F.sum(F.col("_c") * F.col("n")).alias("hits"),
    )
    flagged = F.col("hits") > 0
    return per_key.agg(
        F.coalesce(F.sum("raw"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("n_distinct"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.count(F.when(flagged, 1)).cast("long").alias("n_flagged_keys"),
        F.coalesce(F.sum(F.when(flagged, F.col("lines")).otherwise(0)), F.lit(0)).cast("long").alias("n_flagged_lines"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("n_hits"),
    )


def best_label_per_key(cmp: SelfComparison) -> DataFrame:
    """Per key: ``<keys>, hit, record_no`` -- 1 when some line of the key has
    a neighbour, and the record number of such a line (of any line when 0);
    ties go to the greatest record number."""
    kp = attach_position_hits(
        key_position_counts(cmp.points, cmp.keys, {"record_no": F.max("record_no")}), cmp.position_hits
    )
    labelled = kp.withColumn("hit", F.when(F.col("n") > 0, 1).otherwise(0).cast("int"))
    return best_row_per_key(labelled, cmp.keys, by="hit", pick="record_no")


def flag_causes(lines: DataFrame, layout: Layout = CURRENT, keys: tuple[str, ...] = K6, facility: str = "facility_code",
                max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """Why a key is flagged: ``<keys>, same_key, same_facility, other_facility, nearest_m`` for every key with a neighbour.

    The three tell whether a neighbour belongs to the same key, to another key
    of the same facility, and to another facility.  What lies at each position
    is counted instead of listed: the same facility has another key there when it
    has more keys at the position than this one.  So the rows grow with the keys
    and the positions near them, not with the pairs of keys.
    """
    points = line_points(lines.select("line"), layout, keys, extra=(), carry=()).select(*keys, "lat", "lon")
    points = materialize(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct(), "key_points")
    positions = weighted_positions(points)
    near = position_pairs(positions.select("lat", "lon"), positions, max_m, min_m).drop("anchor_w")

    def there(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"lat": "anchor_lat", "lon": "anchor_lon"})

    place = ["anchor_lat", "anchor_lon"]
    facility_keys = there(points.groupBy(facility, "lat", "lon").agg(F.count("*").alias("n_keys")))
    facilities = facility_keys.groupBy(*place).agg(F.count("*").alias("n_facilities"))
    seen = points.join(near.join(facilities, place), ["lat", "lon"]).drop("lat", "lon")
    seen = seen.join(facility_keys, [facility, *place], "left").join(there(points).withColumn("own", F.lit(1)), [*keys, *place], "left")
    own, n_keys = F.coalesce("own", F.lit(0)), F.coalesce("n_keys", F.lit(0))
    return seen.groupBy(*keys).agg(
        F.max(own > 0).alias("same_key"),
        F.max(n_keys > own).alias("same_facility"),
        F.max(F.col("n_facilities") > F.when(n_keys > 0, 1).otherwise(0)).alias("other_facility"),
        F.min("distance_m").alias("nearest_m"),
    )
