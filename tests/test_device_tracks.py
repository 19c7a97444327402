"""Device tracks kept up to date over several runs. Points are made up for the test."""

import datetime as dt
import random

import duckdb
import pyarrow as pa

from nearmark.plans import table_jobs
from nearmark.streaming import device_tracks, survey_stream

START = dt.datetime(2026, 5, 1, 12, 0)


def write_points(spark, folder, rows):
    spark.createDataFrame(rows, survey_stream.SURVEY_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_late_points_take_their_place_in_whatever_order_points_arrive(spark, scratch):
    random.seed(5)
    rows = []
    for i in range(240):  # one device has most of the points, and some points share their time
        device = random.choice(["GPS-A", "GPS-A", "GPS-A", "GPS-B", "gps-a ", None])
        at = START + dt.timedelta(minutes=20 * random.randrange(400))
        lat = None if i % 40 == 7 else 40 + random.random() * random.choice([0.001, 1])
        rows.append((i, lat, 20.0, at, device, None))
    for part in (rows[:100], rows[100:110] + rows[:5], rows[110:]):
        write_points(spark, scratch / "points", part)
        device_tracks.update_tracks(spark, str(scratch / "points"), str(scratch / "tracks"))
    device_tracks.update_tracks(spark, str(scratch / "points"), str(scratch / "tracks"))  # nothing new

    survey_points = pa.Table.from_pylist([dict(zip(survey_stream.SURVEY_SCHEMA.names, r)) for r in rows])
    expected = duckdb.sql(table_jobs.brute_force_sql()["device_tracks"]).fetchall()
    rounded = lambda found: sorted((*r[:3], None if r[3] is None else round(r[3], 5), r[4]) for r in found)
    tracks = device_tracks.current_tracks(spark, str(scratch / "tracks"))
    assert rounded(tracks.collect()) == rounded(expected)
    assert {r.jumped for r in tracks.collect()} == {True, False}


def test_a_late_point_adds_a_correction(spark, scratch):
    point = lambda i, hours, lat: (i, lat, 20.0, START + dt.timedelta(hours=hours), "GPS-A", None)
    for part in ([point(1, 0, 40.0), point(2, 100, 41.0)], [point(3, 50, 40.5), point(4, 200, 41.0)]):
        write_points(spark, scratch / "points", part)
        device_tracks.update_tracks(spark, str(scratch / "points"), str(scratch / "tracks"))
    changed = device_tracks.corrections(spark, str(scratch / "tracks")).collect()
    assert [(r.point_id, r.previous_point_id, r.jumped) for r in changed] == [(2, 3, False)]
    tracks = device_tracks.current_tracks(spark, str(scratch / "tracks")).orderBy("point_id").collect()
    assert [r.previous_point_id for r in tracks] == [None, 3, 1, 2]
