"""Running values, as-of joins and nearest neighbours on small rows, most of which share one key.  All rows are made up."""

import math
import random

from pyspark.sql import functions as F

from helpers import make_line, rows_of
from nearmark.layout import CURRENT
from nearmark.operators import nearest
from nearmark.operators.materialize import materialize
from nearmark.operators.nearest import nearest_positions
from nearmark.operators.ordered import as_of_join, running
from nearmark.plans import in_force
from nearmark.sources.extracts import csv_fields


def hot_keys(rnd, n):
    return [rnd.choice("aaaaaaaabcdefgh") for _ in range(n)]


def test_running_values_of_a_key_that_fills_many_pieces(spark):
    rnd = random.Random(1)
    keys = hot_keys(rnd, 600)
    rows = [(key, i, rnd.randint(-5, 5), rnd.choice([None, None, i])) for i, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, at long, step long, seen long").repartition(3)
    for inclusive in (True, False):
        got = running(df, ["key"], ["at"], {"total": F.col("step")}, {"last": F.col("seen")}, inclusive)
        expected = []
        for key, at, step, seen in rows:
            earlier = [r for r in rows if r[0] == key and (r[1] < at or inclusive and r[1] == at)]
            expected.append((key, at, step, seen, sum(r[2] for r in earlier), max((r[3] for r in earlier if r[3] is not None), default=None)))
        assert rows_of(got) == sorted(expected, key=repr)
    assert rows_of(running(df.limit(0), ["key"], ["at"], {"total": F.col("step")})) == []


def test_as_of_join_with_one_hot_key(spark):
    rnd = random.Random(2)
    versions = {(key, rnd.randrange(300)): i for i, key in enumerate(hot_keys(rnd, 200))}
    asked = [(i, key, rnd.randrange(-10, 310)) for i, key in enumerate(hot_keys(rnd, 500))] + [(900, None, 5), (901, "a", None), (902, "none", 5)]
    found = as_of_join(
        spark.createDataFrame(asked, "id long, key string, at long").repartition(4),
        spark.createDataFrame([(*k, v) for k, v in versions.items()] + [(None, 1, 7), ("a", None, 8)], "key string, since long, version long"),
        "key", "at", "since",
    )
    in_time = lambda key, at: max(((since, v) for (k, since), v in versions.items() if k == key and at is not None and since <= at), default=(0, None))[1]
    assert rows_of(found) == sorted(((i, key, at, in_time(key, at)) for i, key, at in asked), key=repr)


def meters(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    part = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6372800 * math.asin(math.sqrt(part))


def test_nearest_positions_in_a_city_at_sea_and_at_the_date_line(spark):
    rnd = random.Random(3)
    near = lambda lat, lon, spread: (round(lat + rnd.uniform(-spread, spread), 5), round(lon + rnd.uniform(-spread, spread), 5))
    anchors = {near(37.5, 127, 0.02) for _ in range(400)} | {near(0, 0, 40) for _ in range(20)} | {(0.0, 179.9999), (0.0, -179.9999), (89.9999, 10.0), (89.9999, -170.0)}
    sites = {near(37.5, 127, 0.02) for _ in range(60)} | {near(0, 0, 80) for _ in range(40)} | set(rnd.sample(sorted(anchors), 20)) | {(0.0, 180.0), (90.0, 0.0), (-90.0, 0.0)}
    named = spark.createDataFrame([*anchors], "anchor_lat double, anchor_lon double")
    got = nearest_positions(spark.createDataFrame([*sites, (None, 1.0), (float("nan"), 1.0)], "lat double, lon double"), named, k=3).collect()
    found = {(r.lat, r.lon, r["rank"]): r for r in got}
    assert len(found) == len(got) == 3 * len(sites)
    for site in sites:
        expected = sorted(d for anchor in anchors if (d := meters(site, anchor)) > 0)[:3]
        rows = [found[(*site, place)] for place in (1, 2, 3)]
        assert all(abs(r.distance_m - d) < 1e-3 and abs(meters(site, (r.anchor_lat, r.anchor_lon)) - d) < 1e-3 for r, d in zip(rows, expected))
    few = nearest_positions(spark.createDataFrame([(1.0, 1.0)], "lat double, lon double"), named.limit(0).union(spark.createDataFrame([(1.0, 1.0), (50.0, 50.0)], "a double, b double")), k=3)
    assert [(r["rank"], r.anchor_lat) for r in few.collect()] == [(1, 50.0)]


def test_cubes_with_few_anchors_are_cut_no_further(spark, monkeypatch):
    written = []
    monkeypatch.setattr(nearest, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    rnd = random.Random(4)
    somewhere = lambda: (rnd.uniform(30, 40), rnd.uniform(0, 25))
    sites, anchors = [somewhere() for _ in range(50)], [somewhere() for _ in range(100)]
    found = nearest_positions(spark.createDataFrame(sites, "lat double, lon double"), spark.createDataFrame(anchors, "anchor_lat double, anchor_lon double"), k=3)
    got = {(r.lat, r.lon, r["rank"]): (r.anchor_lat, r.anchor_lon) for r in found.collect()}
    assert got == {(*site, place): anchor for site in sites for place, anchor in enumerate(sorted(anchors, key=lambda a: meters(site, a))[:3], 1)}
    assert written.count("near_cubes") == 1


def records(spark, lines):
    return csv_fields(spark.createDataFrame([(line,) for line in lines], "line string"), CURRENT, keep=("line",))


def test_a_survey_meets_the_record_of_its_time(spark):
    line = lambda no, at, lat="37:0.0/0": make_line(record_no=no, unit_id="U1", modified_at=at, lat_dms=lat, lon_dms="127:0.0/0")
    units = records(spark, [line("R1", "2026-01-02 00:00:00"), line("R1", "2026-01-03 00:00:00", "bad"), line("R0", "2026-01-03 00:00:00"), line("R2", "2026-01-05 00:00:00", "37:0.3/0"), line("R9", "soon")])
    times = ["2026-01-01 23:59:59.999999", "2026-01-02 00:00:00", "2026-01-04 00:00:00", "2026-01-05 00:00:00.000001"]
    points = spark.createDataFrame([(i, 37.0, 127.0, at) for i, at in enumerate([*times, times[1]])], "point_id long, lat double, lon double, at string")
    points = points.withColumn("observed_at", F.col("at").cast("timestamp_ntz"))
    targets = spark.createDataFrame([(i, "U1") for i in range(4)], "point_id long, unit_id string")
    got = {r.point_id: (r.unit_id, r.record_no, r.distance_m and round(r.distance_m, 3)) for r in in_force.record_when_surveyed(units, points, targets).collect()}
    assert got == {0: ("U1", None, None), 1: ("U1", "R1", 0.0), 2: ("U1", "R1", None), 3: ("U1", "R2", 92.689), 4: (None, None, None)}


def test_one_id_at_two_facilities(spark):
    day = lambda d: f"2026-01-{d:02} 00:00:00"
    line = lambda no, d, facility, status="ACTIVE", serial="S1": make_line(record_no=no, modified_at=day(d), facility_code=facility, status=status, serial_no=serial)
    lines = [
        line("R1", 1, "A"), line("R2", 3, "B"), line("R2", 5, "B", "SPARE"),  # A and B from the 3rd to the 5th
        line("R3", 7, "C"), line("R1", 8, "D"), line("R3", 9, "A"), line("R3", 10, "A", "SPARE"),  # A and C, C and D, D and A without a break
        line("R4", 12, "D"), line("R5", 13, "E"), line("R6", 1, "A", serial="S2"), line("R7", 2, "A", serial="S2"), line("", 1, "F"),  # D and E for good
    ]
    got = in_force.ids_at_two_facilities(records(spark, lines)).select("id", F.dayofmonth("from_time"), F.dayofmonth("to_time"), "n_facilities")
    assert rows_of(got) == sorted([("S1", 3, 5, 2), ("S1", 7, 10, 3), ("S1", 13, None, 2)], key=repr)
