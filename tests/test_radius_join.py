"""The grid join must return exactly the pairs a brute-force comparison finds."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearmark.operators.radius import candidate_pairs, neighbour_weights, radius_join, weighted_positions

R = 6372800.0


def brute_pairs(sites, anchors, max_m=200.0, min_m=0.0):
    out = set()
    for i, la1, lo1 in sites:
        for j, la2, lo2 in anchors:
            if None in (la1, lo1, la2, lo2) or any(math.isnan(v) for v in (la1, lo1, la2, lo2)):
                continue
            s_lat = math.sin(math.radians(la2 - la1) / 2)
            s_lon = math.sin(math.radians(lo2 - lo1) / 2)
            a = s_lat * s_lat + (math.cos(math.radians(la1)) * math.cos(math.radians(la2))) * (s_lon * s_lon)
            d = 2 * R * math.asin(math.sqrt(a)) if a <= 1 else float("nan")
            if min_m < d < max_m:
                out.add((i, j))
    return out


def spark_pairs(spark, sites, anchors, **kw):
    s = spark.createDataFrame(sites, "id long, lat double, lon double")
    a = spark.createDataFrame(anchors, "anchor_id long, anchor_lat double, anchor_lon double")
    return {(r.id, r.anchor_id) for r in radius_join(s, a, **kw).select("id", "anchor_id").collect()}


def cluster(rng, n, lat, lon, spread_m):
    pts = []
    for _ in range(n):
        dlat = rng.uniform(-spread_m, spread_m) / 111000.0
        dlon = rng.uniform(-spread_m, spread_m) / 111000.0 / max(math.cos(math.radians(lat)), 1e-6)
        la = max(-90.0, min(90.0, lat + dlat))
        lo = lon + dlon
        lo = (lo + 180.0) % 360.0 - 180.0
        pts.append((la, lo))
    return pts


def test_matches_brute_force_at_hard_places(spark):
    rng = random.Random(7)
    places = [(89.9995, 0.0), (-89.9995, 45.0), (0.0, 179.9995), (0.0, -179.9995), (0.0, 0.0), (37.5, 127.0), (60.0, -30.0)]
    pts = []
    for lat, lon in places:
        pts += cluster(rng, 60, lat, lon, 400)
    pts += [pts[0], pts[1], pts[1]]  # the same point more than once
    sites = [(i, la, lo) for i, (la, lo) in enumerate(pts)]
    anchors = [(1000 + i, la, lo) for i, (la, lo) in enumerate(pts[::2])]
    sites.append((9999, None, 1.0))
    anchors.append((99999, float("nan"), 2.0))
    assert spark_pairs(spark, sites, anchors) == brute_pairs(sites, anchors)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=6),
    st.integers(0, 10_000),
    st.floats(20.0, 2000.0),
)
def test_property_equals_brute_force(spark, centres, seed, max_m):
    rng = random.Random(seed)
    pts = []
    for lat, lon in centres:
        pts += cluster(rng, 15, lat, lon, 3 * max_m)
    sites = [(i, la, lo) for i, (la, lo) in enumerate(pts)]
    anchors = [(5000 + i, la, lo) for i, (la, lo) in enumerate(pts) if i % 3 != 1]
    assert spark_pairs(spark, sites, anchors, max_m=max_m) == brute_pairs(sites, anchors, max_m=max_m)


def test_candidates_contain_every_hit(spark):
    rng = random.Random(3)
    pts = cluster(rng, 80, 45.0, 10.0, 300)
    s = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "id long, lat double, lon double")
    a = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "anchor_id long, anchor_lat double, anchor_lon double")
    cands = candidate_pairs(s, a)
    hits = radius_join(s, a)
    assert hits.select("id", "anchor_id").subtract(cands.select("id", "anchor_id")).count() == 0
    assert cands.where((F.col("distance_m") > 0) & (F.col("distance_m") < 200)).count() == hits.count()


def test_neighbour_weights_sum_copies(spark):
    # Three rows share one point; a fourth row sits 100 m north of it.
    lat0 = 37.0
    north = lat0 + 100.0 / (R * math.pi / 180.0)
    pts = spark.createDataFrame([(lat0, 127.0), (lat0, 127.0), (lat0, 127.0), (north, 127.0)], "lat double, lon double")
    pos = weighted_positions(pts)
    got = {(round(r.lat, 9), r.n) for r in neighbour_weights(pos.select("lat", "lon"), pos).collect()}
    assert got == {(round(lat0, 9), 1), (round(north, 9), 3)}


def test_same_point_never_pairs(spark):
    s = spark.createDataFrame([(1, 10.0, 20.0)], "id long, lat double, lon double")
    a = spark.createDataFrame([(2, 10.0, 20.0)], "anchor_id long, anchor_lat double, anchor_lon double")
    assert radius_join(s, a).count() == 0
    assert radius_join(s, a, min_m=-1.0).count() == 1
