"""Plan shape: no pairwise product, no Python evaluation in the pairing jobs."""

import pytest
from helpers import make_line

from nearmark.layout import CURRENT
from nearmark.plans import neighbours, table_jobs
from nearmark.plans.points import with_degrees
from nearmark.sources.extracts import csv_fields

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    "cross_neighbor_counts",
    "self_proximity_flags",
    "survey_point_flags",
    "self_radius_hits",
    "cross_radius_hits",
    "nearest_anchor_per_record",
    "same_latitude_matches",
    "pair_hit_labels",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_product(spark, data_dir, name):
    df = getattr(table_jobs, name)(spark, str(data_dir / "sf0.001"))
    text = plan_text(df)
    for node in BANNED:
        assert node not in text, f"{name}: {node}"


def test_scan_prunes_survey_columns(spark, data_dir):
    df = table_jobs.survey_point_hits(spark, str(data_dir / "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "device" not in text and "accuracy_m" not in text


def test_scan_gets_filters_and_pruned_columns(spark, data_dir):
    df = table_jobs.self_proximity_flags(spark, str(data_dir / "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon)]" in text
    assert "ReadSchema: struct<lat:double,lon:double>" in text


def test_near_positions_parse_each_line_once(spark):
    sites, anchors = (
        csv_fields(spark.createDataFrame([(line,) for line in lines], "line string").repartition(2), CURRENT)
        for lines in (
            [make_line(record_no=no, lat_dms=lat, lon_dms="127:0.0/0") for no, lat in [("R1", "37:0.0/0"), ("R1", "37:0.0/0"), ("R2", " 37:0.0/0"), ("R3", "bad")]],
            [make_line(record_no="P1", lat_dms="37:0.3/0", lon_dms="127:0.0/0")],
        )
    )
    pairs = neighbours.near_position_pairs(sites, anchors)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 2  # one for each extract
    assert [(r.n_site_records, r.n_anchor_records, round(r.distance_m, 3), r.hit) for r in pairs.collect()] == [(2, 1, 92.689, 1)]


def test_positions_of_an_extract_parse_each_line_once(spark):
    lines = [make_line(lat_dms=lat, lon_dms="127:0.0/0") for lat in ("37:0.0/0", "037:0.0/0", "bad", "")]
    records = csv_fields(spark.createDataFrame([(line,) for line in lines], "line string").repartition(2), CURRENT)
    positions = with_degrees(records, on_invalid="drop").select("lat", "lon").distinct()
    assert positions._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert [tuple(r) for r in positions.collect()] == [(37.0, 127.0)]
