"""Jobs whose rows are not fixed by a SQL statement, checked against jobs that are."""

import math

from pyspark.sql import functions as F

from nearmark.layout import CURRENT, K6
from nearmark.plans import cross_compare as cross
from nearmark.plans import table_jobs
from nearmark.sources.extracts import csv_fields, read_extract_lines

R = 6372800.0


def dist(a, b):
    s_lat = math.sin(math.radians(b[0] - a[0]) / 2)
    s_lon = math.sin(math.radians(b[1] - a[1]) / 2)
    h = s_lat * s_lat + (math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))) * (s_lon * s_lon)
    return 2 * R * math.asin(math.sqrt(min(h, 1.0)))


def test_pair_labels_weigh_up_to_the_hits(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = table_jobs.pair_hit_labels(spark, folder)
    weighted = labels.where("hit = 1").agg(F.sum(F.col("n_site_records") * F.col("n_anchor_records"))).first()[0]
    assert weighted == table_jobs.cross_radius_hits(spark, folder).count()
    assert labels.where("hit = 0 AND distance_m > 0 AND distance_m < 200").count() == 0


def test_same_latitude_matches_equal_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    read = lambda name: csv_fields(read_extract_lines(spark, f"{folder}/{name}.parquet", "parquet"), CURRENT)
    cmp = cross.compare_across(read("unit_lines"), read("anchor_lines"))
    sites = {}
    for r in cmp.site_points.where("lat IS NOT NULL AND lon IS NOT NULL").collect():
        sites[(r.lat, r.lon)] = sites.get((r.lat, r.lon), 0) + 1
    anchors = {(r.lat, r.lon): r.w for r in cmp.anchor_positions.collect()}
    want = set()
    for (la, lo), n in sites.items():
        for (bla, blo), w in anchors.items():
            if la == bla and dist((la, lo), (bla, blo)) < 200:
                want.add((la, lo, blo, n, w))
    got = {(r.lat, r.lon, r.anchor_lon, r.n_site_records, r.n_anchor_records)
           for r in table_jobs.same_latitude_matches(spark, folder).collect()}
    assert got == want and want


def test_key_hit_matches_agree_with_flags_and_counts(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = table_jobs.key_hit_matches(spark, folder).collect()
    flagged = {r.line for r in table_jobs.flagged_unit_records(spark, folder).collect()}
    assert {r.line for r in rows} == flagged
    counts = {tuple(r[k] for k in K6): r.n_hits for r in table_jobs.self_neighbor_counts(spark, folder).collect()}
    assert all(counts[tuple(r[k] for k in K6)] == r.n_key_hits > 0 for r in rows)
