import math

import pytest

from nearmark.functions.dms import coordinate_problem, dms_degrees, dms_is_valid

GOLDEN = [
    ("37:33.59/250", 37.566458333),
    ("127:0.0/5", 127.000001389),
    ("127:0.0/500", 127.000138889),
    ("-37:30.0/0", -36.5),
    ("-0:30.0/0", 0.5),
    ("37:75.0/0", 38.25),
    ("  037:33.59/250 ", 37.566458333),
    ("-32:1.8/235", -31.981045833),
    ("37:33.59/250.5", 37.566458472),
]

INVALID = [None, "", "   ", "37.5", "37:30.15", "37:30:15/0", "N37:30.15/0", "62°10′15.250″", "unknown", "1e1:0.0/0", "37:0.0/1/2"]


def test_golden_degrees(spark):
    df = spark.createDataFrame([(t,) for t, _ in GOLDEN], "dms string")
    got = [r[0] for r in df.select(dms_degrees("dms")).collect()]
    for (text, want), value in zip(GOLDEN, got):
        assert value == pytest.approx(want, abs=1e-7), text


def test_exact_order_of_additions(spark):
    df = spark.createDataFrame([("37:33.59/250",)], "dms string")
    value = df.select(dms_degrees("dms")).first()[0]
    assert value == ((37.0 + 33.0 / 60) + 59.0 / 3600) + 250.0 / 3600 / 1000


def test_whole_sign(spark):
    df = spark.createDataFrame([("-37:30.0/0",), ("-0:30.0/0",), ("37:30.0/0",)], "dms string")
    got = [r[0] for r in df.select(dms_degrees("dms", sign="whole")).collect()]
    assert got == [-37.5, -0.5, 37.5]


def test_invalid_is_null(spark):
    df = spark.createDataFrame([(t,) for t in INVALID], "dms string")
    rows = df.select(dms_degrees("dms").alias("v"), dms_is_valid("dms").alias("ok")).collect()
    assert all(r.v is None for r in rows)
    assert not any(r.ok for r in rows)


def test_invalid_error_mode(spark):
    df = spark.createDataFrame([("37:0.0/0",), ("unknown",)], "dms string")
    with pytest.raises(Exception):
        df.select(dms_degrees("dms", on_invalid="error")).collect()


def test_problem_labels(spark):
    df = spark.createDataFrame(
        [("37:0.0/0", "127:0.0/0"), ("  ", "x"), ("37.5", ""), ("37:0.0/0", " "), ("37:0.0/0", "bad"), (None, None)],
        "lat string, lon string",
    )
    got = [r[0] for r in df.select(coordinate_problem("lat", "lon")).collect()]
    assert got == ["ok", "lat_blank", "lat_malformed", "lon_blank", "lon_malformed", "lat_blank"]


def test_values_are_finite(spark):
    df = spark.createDataFrame([(t,) for t, _ in GOLDEN], "dms string")
    assert all(math.isfinite(r[0]) for r in df.select(dms_degrees("dms")).collect())


def test_invalid_modes_of_a_table(spark):
    from nearmark.plans.points import with_degrees

    df = spark.createDataFrame([("37:0.0/0", "127:0.0/0"), ("bad", "127:0.0/0")], "lat_dms string, lon_dms string")
    assert with_degrees(df).where("lat IS NULL").count() == 1
    assert with_degrees(df, on_invalid="drop").count() == 1
    with pytest.raises(Exception):
        with_degrees(df, on_invalid="error").collect()


def test_pair_operators(spark):
    from nearmark.operators.radius import filter_hits, label_pairs, pair_distances

    pairs = spark.createDataFrame([(37.0, 127.0, 37.0, 127.0), (37.0, 127.0, 37.001, 127.0), (37.0, 127.0, 38.0, 127.0)],
                                  "lat double, lon double, anchor_lat double, anchor_lon double")
    labelled = label_pairs(pair_distances(pairs))
    assert [r.hit for r in labelled.collect()] == [0, 1, 0]
    assert filter_hits(labelled).count() == 1
