"""Key semantics of the jobs on small extracts built by the tests.

All record values are made up for the test.
"""

import pytest

from helpers import legacy_line, make_line
from nearmark.layout import CURRENT, K6, K7, LEGACY
from nearmark.plans import cross_compare as cross
from nearmark.plans import self_compare as selfc
from nearmark.plans import survey_compare as survey
from nearmark.sources.extracts import csv_fields

LON = "127:0.0/0"

# (id, unit_id, attr5, lat_dms)
SITES = [
    (1, "U1", "A", "37:0.0/0"),
    (2, "U2", "A", "37:10.0/0"),
    (3, "U3", "A", "37:20.0/0"),
    (4, "U4", "A", "37:30.0/0"),
    (5, "U4", "A", "37:40.0/0"),
    (6, "U4", "B", "37:50.0/0"),
    (7, "U5", "A", "37:0.0/0"),
    (8, "U6", "A", "38:0.0/0"),
    (9, "U6", "A", "38:0.3/0"),
    (10, "U7", "A", "37:50.3/0"),
]
ANCHOR_LATS = ["37:0.0/0", "37:10.6/473", "37:20.6/474", "37:30.3/0", "37:30.3/0"]

CROSS_FLAGS = {1: "N", 2: "Y", 3: "N", 4: "Y", 5: "Y", 6: "N", 7: "N", 8: "N", 9: "N", 10: "N"}
SELF_FLAGS = {1: "N", 2: "N", 3: "N", 4: "Y", 5: "Y", 6: "Y", 7: "N", 8: "Y", 9: "Y", 10: "Y"}


def site_line(i, unit, attr5, lat):
    return make_line(record_no=f"{i:09d}", facility_code="F1", sector="S1", attr5=attr5, sequence_id="Q1",
                     unit_id=unit, lat_dms=lat, lon_dms=LON, module_id="M1")


def anchor_line(i, lat):
    return make_line(record_no=f"A{i:08d}", facility_code="F9", sector="S1", attr5="A", sequence_id="Q1",
                     unit_id="UA", lat_dms=f" {lat} ", lon_dms=LON, module_id="M1")


@pytest.fixture(scope="module")
def site_lines(spark):
    lines = [site_line(*s) for s in SITES]
    lines.append(lines[1])  # site 2 twice: copies change nothing
    return spark.createDataFrame([(l,) for l in lines], "line string")


@pytest.fixture(scope="module")
def anchor_lines(spark):
    return spark.createDataFrame([(anchor_line(i, lat),) for i, lat in enumerate(ANCHOR_LATS)], "line string")


def test_cross_enrich_flags(spark, site_lines, anchor_lines):
    cmp = cross.compare_across(csv_fields(site_lines, CURRENT), csv_fields(anchor_lines, CURRENT))
    out = cross.enrich_records(cmp)
    assert out.columns[:7] == list(K7) and out.columns[-1] == "flag" and len(out.columns) == 38
    got = {int(r.record_no): r.flag for r in out.collect()}
    assert got == CROSS_FLAGS
    counts = {(r.unit_id, r.attr5): r.n_hits for r in cross.neighbor_counts(cmp).collect()}
    # Key (U4, A) has two sites; site 4 is near two anchors that differ only in record_no.
    assert counts[("U4", "A")] == 2 and counts[("U2", "A")] == 1 and counts[("U1", "A")] == 0


def test_cross_without_anchors_is_all_n(spark, site_lines):
    empty = spark.createDataFrame([], "line string")
    out = cross.enrich_records(cross.compare_across(csv_fields(site_lines, CURRENT), csv_fields(empty, CURRENT)))
    assert {r.flag for r in out.collect()} == {"N"} and out.count() == 10


def test_self_flags_and_counts(spark, site_lines):
    cmp = selfc.compare_with_itself(site_lines, keep_lines=True)
    flags = {r.unit_id: r.flag for r in selfc.key_flags(cmp).collect()}
    assert flags == {"U1": "N", "U2": "N", "U3": "N", "U4": "Y", "U5": "N", "U6": "Y", "U7": "Y"}
    by_line = {int(r.line.split("|")[0]): r.flag for r in selfc.enrich_lines(cmp).collect()}
    assert by_line == SELF_FLAGS
    counts = {r.unit_id: r.n_hits for r in selfc.neighbor_counts(cmp).collect()}
    assert counts == {"U1": 0, "U2": 0, "U3": 0, "U4": 1, "U5": 0, "U6": 2, "U7": 1}
    summary = selfc.summary(site_lines).first().asDict()
    assert summary == {"n_lines": 11, "n_distinct": 10, "n_keys": 7, "n_flagged_keys": 3,
                       "n_flagged_lines": 6, "n_hits": 4}


def test_self_hit_pairs_and_lists(spark, site_lines):
    cmp = selfc.compare_with_itself(site_lines, keep_lines=True)
    pairs = sorted((r.site_record_no, r.anchor_record_no) for r in selfc.hit_pairs(cmp).collect())
    assert pairs == [("000000006", "000000010"), ("000000008", "000000009"), ("000000009", "000000008"),
                     ("000000010", "000000006")]


def test_self_odd_lines(spark):
    # Empty, junk, short and quoted lines are made up for the test.
    lines = [
        "",
        "#EXPORT trailer",
        site_line(1, "U1", "A", "37:0.0/0"),
        site_line(2, "U2", "A", "37:0.3/0").rsplit("|", 1)[0],  # ends early: module_id missing
        site_line(3, "U3", "A", "bad"),
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    flags = {tuple(r[k] for k in K6): r.flag for r in selfc.key_flags(selfc.compare_with_itself(df)).collect()}
    assert flags[("", "", "", "", "", "")] == "N"
    assert flags[("U1", "F1", "S1", "Q1", "", "M1")] == "Y"
    assert flags[("U2", "F1", "S1", "Q1", "", "")] == "Y"
    assert flags[("U3", "F1", "S1", "Q1", "", "M1")] == "N"
    assert len(flags) == 4


def test_legacy_layout(spark):
    lines = [
        legacy_line(record_no="L1", unit_id="U1", facility_code="F1", lat_dms="37:0.0/0", lon_dms=LON, module_id="M1"),
        legacy_line(record_no="L2", unit_id="U2", facility_code="F1", lat_dms="37:0.3/0", lon_dms=LON, module_id=""),
        legacy_line(record_no="L3", unit_id="U3", facility_code="F1", lat_dms="38:0.0/0", lon_dms=LON, module_id="M1"),
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    cmp = selfc.compare_with_itself(df, LEGACY, K6)
    flags = {r.unit_id: r.flag for r in selfc.key_flags(cmp).collect()}
    assert flags == {"U1": "Y", "U2": "Y", "U3": "N"}
    best = {r.unit_id: (r.hit, r.record_no) for r in selfc.best_label_per_key(cmp).collect()}
    assert best == {"U1": (1, "L1"), "U2": (1, "L2"), "U3": (0, "L3")}


def test_survey_points(spark, site_lines):
    north = 37.0 + 100.0 / (6372800.0 * 3.141592653589793 / 180.0)
    pts = spark.createDataFrame(
        [(1, 37.0, 127.0), (2, north, 127.0), (3, None, 127.0), (4, 50.0, 50.0)],
        "point_id long, lat double, lon double",
    )
    out = {r.unit_id: (r.n_hits, r.flag) for r in survey.survey_key_flags(site_lines, pts).collect()}
    # Sites 1 and 7 sit on point 1 (no hit) and 100 m from point 2.
    assert out["U1"] == (1, "Y") and out["U5"] == (1, "Y") and out["U2"] == (0, "N")
    hits = sorted((r.record_no, r.point_id) for r in survey.survey_hit_pairs(site_lines, pts).collect())
    assert hits == [("000000001", 2), ("000000007", 2)]
