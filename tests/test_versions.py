"""Moved records, legacy positions, nearest anchors, and CSV fields with odd characters.  All lines are made up for the test."""

import pytest
from pyspark.errors import AnalysisException

from helpers import legacy_line, make_line, rows_of
from nearmark.layout import CURRENT, LEGACY
from nearmark.plans import cross_compare, file_jobs, site_groups, versions
from nearmark.sources.extracts import csv_fields, read_delimited_files
from nearmark.sources.sinks import write_extract

LON = "127:0.0/0"


def fields(spark, lines, layout=CURRENT):
    return csv_fields(spark.createDataFrame([(line,) for line in lines], "line string"), layout)


def test_moved_records(spark):
    at = lambda no, lat, day: make_line(record_no=no, lat_dms=lat, lon_dms=LON, modified_at=day)
    rows = [at("R1", "37:0.0/0", "2026-01-01"), at("R1", "37:0.3/0", "2026-01-02"), at("R2", "37:0.0/0", "2026-01-01"), at("R2", "037:00.00/000", "2026-01-03"),
            at("R3", "37:0.0/0", "1"), at("R3", "37:0.3/0", "2"), at("R3", "37:0.0/0", "3"), at("", "37:0.0/0", "1"), at("", "38:0.0/0", "1"), at("R4", "bad", "1")]
    got = {r.record_no: (r.n_positions, round(r.distance_m, 3)) for r in versions.moved_records(fields(spark, rows)).collect()}
    assert got == {"R1": (2, 92.689), "R3": (2, 0.0)}


def test_legacy_positions_beside_current_ones_of_a_crowded_unit(spark):
    legacy = fields(spark, [legacy_line(record_no="L1", unit_id="U1", lat_dms="37:0.0/0", lon_dms=LON), legacy_line(record_no="L2", lat_dms="37:0.0/0", lon_dms=LON)], LEGACY)
    current = fields(spark, [make_line(record_no=f"R{i}", unit_id="U1", lat_dms="37:0.3/0" if i else "37:0.0/0", lon_dms=LON) for i in range(300)])
    got = sorted((r.legacy_record_no, r.n_current_lines, round(r.distance_m, 3)) for r in versions.positions_then_and_now(legacy, current).collect())
    assert got == [("L1", 1, 0.0), ("L1", 299, 92.689)]


def test_nearest_anchor(spark):
    sites = fields(spark, [make_line(record_no="R1", lat_dms="37:0.0/0", lon_dms=LON), make_line(record_no="R2", lat_dms="38:0.0/0", lon_dms=LON), make_line(record_no="R3")])
    anchors = fields(spark, [make_line(record_no=no, lat_dms=lat, lon_dms=LON) for no, lat in (("P1", "37:0.0/0"), ("P3", "37:0.3/0"), ("P2", "37:0.3/0"), ("P4", "37:0.5/0"))])
    compared = cross_compare.compare_across(sites, anchors, keep_records=False)
    got = {r.record_no: r.anchor_record_no for r in cross_compare.nearest_anchors(compared).collect()}
    assert got == {"R1": "P2", "R2": None, "R3": None}


def test_backslashes_and_spaces_are_ordinary_text(spark, scratch):
    lines = ['R1|"C:\\temp\\"|F1|x', '"a\\\\b"|y', "   ", ""]
    (scratch / "extract.txt").write_text("\n".join(lines) + "\n")
    for records in (fields(spark, lines), read_delimited_files(spark, str(scratch / "extract.txt"), CURRENT)):
        got = sorted(tuple(r)[:4] for r in records.na.fill("").collect())
        assert got == [("   ", "", "", ""), ("R1", "C:\\temp\\", "F1", "x"), ("a\\\\b", "y", "", "")]


def test_an_existing_output_folder_stops_a_job_before_it_reads(spark, scratch):
    with pytest.raises(FileExistsError):
        file_jobs.run_cross_proximity_enrich(spark, "/no/such/sites", "/no/such/anchors", str(scratch))


def test_latest_versions_and_lines_set_aside(spark):
    line = lambda no, day, note="": make_line(record_no=no, modified_at=day, note=note)
    first = "R0000000000001"
    rows = [line(first, "2026-01-01"), line(first, "2026-01-02", "a"), line(first, "2026-01-02", "b"), line(first, "2026-01-02", "b"), line(first + "2", "1"), "# end", "", "  "]
    records, others = versions.split_off_records(spark.createDataFrame([(r,) for r in rows], "line string"))
    assert [tuple(r) for r in versions.latest_versions(records).collect()] == [(first, "2026-01-02", 3, line(first, "2026-01-02", "b"))]
    assert sorted(r.line for r in others.collect()) == sorted([line(first + "2", "1"), "# end", "", "  "])


def test_a_chain_of_near_positions_is_one_site(spark):
    """Each point is about 93 m north of the one before; the last is far away."""
    lines = lambda no, lats: spark.createDataFrame([(make_line(record_no=f"{no}{i}", lat_dms=lat, lon_dms=LON),) for i, lat in enumerate(lats)], "line string")
    chain = [f"37:0.{3 * i}/0" for i in range(12)]
    got = site_groups.group_into_sites(lines("R", chain[::2] + [chain[0], "bad"]), lines("P", chain[1::2] + ["38:0.0/0"])).collect()
    assert sorted((r.site_lat, r.n_unit_lines, r.n_anchor_lines) for r in got) == [(37.0, 7, 6)] * 13 + [(38.0, 0, 1)]


def test_merged_extract_reads_back_as_the_same_records(spark, scratch):
    now = [make_line(record_no="R0000000000001", unit_id="U1", note='"a|b"', remark=" x "), make_line(record_no="R0000000000002", note="5\\"), "# trailer", ""]
    then = [legacy_line(record_no=f"L000000000000{i}", unit_id=unit, region_code="N", note=note) for i, unit, note in ((1, "U1", ""), (2, "U2", '"c|d"'), (3, "", "e"))]
    merged, others = versions.merge_extracts(*(spark.createDataFrame([(x,) for x in lines], "line string") for lines in (now, then)))
    write_extract(merged, str(scratch / "merged"))
    back = csv_fields(spark.read.text(str(scratch / "merged")), CURRENT, "value")
    assert rows_of(back) == rows_of(merged)
    assert sorted((r.record_no[0] + r.record_no[-1], r.unit_id, r.note) for r in back.collect()) == [("L2", "U2", "c|d"), ("L3", None, "e"), ("R1", "U1", "a|b"), ("R2", None, "5\\")]
    assert sorted(r.line for r in others.collect()) == ["", "# trailer"]
    with pytest.raises(AnalysisException):
        write_extract(merged, str(scratch / "merged"))
