import pytest
from pyspark.sql import functions as F

from nearmark.functions.dms import dms_degrees
from nearmark.functions.geo import haversine_m

# Distances from (37:0.0/0, 127:0.0/0) and whether they fall in 0 < d < 200.
FROM_ORIGIN = [
    ("37:0.0/0", "127:0.0/0", 0.0, 0),
    ("37:0.0/1", "127:0.0/0", 0.030896, 1),
    ("37:0.3/0", "127:0.0/0", 92.688619, 1),
    ("37:0.6/473", "127:0.0/0", 199.991143, 1),
    ("37:0.6/474", "127:0.0/0", 200.022039, 0),
    ("37:0.0/0", "127:0.8/105", 199.989314, 1),
    ("37:0.0/0", "127:0.8/106", 200.013989, 0),
    ("38:0.0/0", "127:0.0/0", 111226.342571, 0),
]


def test_distances_and_band(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in FROM_ORIGIN], "lat string, lon string")
    d = haversine_m(dms_degrees(F.lit("37:0.0/0")), dms_degrees(F.lit("127:0.0/0")), dms_degrees("lat"), dms_degrees("lon"))
    got = [r[0] for r in df.select(d).collect()]
    for (lat, lon, want, hit), value in zip(FROM_ORIGIN, got):
        assert value == pytest.approx(want, abs=1e-6), (lat, lon)
        assert int(0 < value < 200) == hit


def test_symmetric(spark):
    pts = [(37.1, 127.2, 37.1005, 127.2013), (-89.9999, 10.0, -89.9998, -170.0), (0.0, 179.9999, 0.0005, -179.9999)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect()
    assert all(r.x == r.y for r in rows)
