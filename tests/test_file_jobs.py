"""File-to-file runs: text extracts in, CSV out.

The extract lines are made up for the test.
"""

from pathlib import Path

import pytest

from helpers import make_line
from nearmark.cli import main
from nearmark.session import shared_folder
from nearmark.layout import CURRENT, K7
from nearmark.plans import file_jobs


def write_extract(folder, lines):
    folder.mkdir()
    (folder / "part-0.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def unit(i, lat, unit="U1", note=""):
    return make_line(record_no=f"R{i}", facility_code="F1", sector="S1", attr5="A", sequence_id="Q1",
                     unit_id=unit, note=note, lat_dms=lat, lon_dms="127:0.0/0", module_id="M1")


def test_cross_enrich_file_to_file(spark, scratch):
    sites = write_extract(scratch / "sites", [unit(1, "37:0.0/0", "U1", '"x | y"'), unit(2, "38:0.0/0", "U2"), ""])
    anchors = write_extract(scratch / "anchors", [unit(9, " 37:0.3/0 ", "UA")])
    out = str(scratch / "out")
    file_jobs.run_cross_proximity_enrich(spark, sites, anchors, out)
    rows = spark.read.csv(out, header=False).collect()
    assert len(rows) == 2
    flags = {r[7]: r[-1] for r in rows}  # record_no follows the seven key fields
    assert flags == {"R1": "Y", "R2": "N"}
    order = list(K7) + [f for f in CURRENT.fields if f not in K7]
    notes = {r[7]: r[order.index("note")] for r in rows}
    assert notes["R1"] == "x | y"
    with pytest.raises(FileExistsError):
        file_jobs.run_cross_proximity_enrich(spark, sites, anchors, out)


def test_cli_self_flags(spark, scratch):
    extract = write_extract(scratch / "units", [unit(1, "37:0.0/0", "U1"), unit(2, "37:0.3/0", "U2"), unit(3, "50:0.0/0", "U3")])
    out = str(scratch / "flags")
    main(["self-flags", extract, out])
    got = {r[0]: r[-1] for r in spark.read.csv(out).collect()}
    assert got == {"U1": "Y", "U2": "Y", "U3": "N"}


def test_cli_hit_pairs_text(spark, scratch):
    extract = write_extract(scratch / "units", [unit(1, "37:0.0/0", "U1"), unit(2, "37:0.3/0", "U2"), unit(3, "50:0.0/0", "U3")])
    out = str(scratch / "pairs")
    main(["self-hit-pairs", extract, out])
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["R1|R2|92.689", "R2|R1|92.689"]
    with pytest.raises(FileExistsError):
        main(["self-hit-pairs", extract, out])


def test_cli_cross_flags_survey_and_quarantine(spark, scratch):
    sites = write_extract(scratch / "sites", [unit(1, "37:0.0/0", "U1"), unit(2, "38:0.0/0", "U2"), unit(3, "bad", "U3")])
    anchors = write_extract(scratch / "anchors", [unit(9, "37:0.3/0", "UA"), unit(8, "", "UB")])
    main(["cross-flags", sites, anchors, str(scratch / "flags")])
    flags = {r[4]: r[-1] for r in spark.read.csv(str(scratch / "flags")).collect()}  # unit_id is the fifth key field
    assert flags == {"U1": "Y", "U2": "N", "U3": "N"}

    points = str(scratch / "points")
    spark.createDataFrame([(1, 37.0 + 0.0009, 127.0)], "point_id long, lat double, lon double").write.parquet(points)
    main(["survey-flags", sites, points, str(scratch / "survey")])
    survey = {r[0]: (r[6], r[7]) for r in spark.read.csv(str(scratch / "survey")).collect()}
    assert survey == {"U1": ("1", "Y"), "U2": ("0", "N"), "U3": ("0", "N")}

    main(["quarantine", str(scratch / "quarantine"), f"unit_lines={sites}", f"anchor_lines={anchors}"])
    bad = {(r.source, r.problem) for r in spark.read.parquet(str(scratch / "quarantine")).collect()}
    assert bad == {("unit_lines", "lat_malformed"), ("anchor_lines", "lat_blank")}


def test_cli_reads_parquet_extracts_and_previews(spark, data_dir, capsys):
    extract = str(data_dir / "sf0.001" / "unit_lines.parquet")
    main(["--format", "parquet", "self-flags", extract])
    printed = [l for l in capsys.readouterr().out.splitlines() if l.count(",") == 6]
    assert len(printed) == 100
    assert printed == sorted(printed, key=lambda l: [f.encode() for f in l.split(",")[:6]])
    assert {l.rsplit(",", 1)[1] for l in printed} <= {"Y", "N"}


def test_cli_survey_stream_runs_incrementally(spark, scratch):
    extract = write_extract(scratch / "units", [unit(1, "37:0.0/0", "U1"), unit(2, "50:0.0/0", "U2")])
    points, out, ckpt = scratch / "arrivals", str(scratch / "hits"), str(scratch / "ckpt")
    schema = "point_id long, lat double, lon double, observed_at timestamp, device string, accuracy_m double"
    import datetime as dt
    when = dt.datetime(2026, 3, 1)
    spark.createDataFrame([(1, 37.0009, 127.0, when, "GPS-A", 1.0)], schema).write.mode("append").parquet(str(points))
    main(["survey-stream", extract, str(points), out, ckpt])
    assert [r.point_id for r in spark.read.parquet(out).collect()] == [1]
    spark.createDataFrame([(2, 50.0009, 10.0, when, "GPS-B", 1.0), (3, 37.0, 127.0009, when, "GPS-B", 1.0)],
                          schema).write.mode("append").parquet(str(points))
    main(["survey-stream", extract, str(points), out, ckpt])
    assert sorted(r.point_id for r in spark.read.parquet(out).collect()) == [1, 3]
    main(["survey-daily", extract, out, str(scratch / "daily")])
    assert [(r.unit_id, r.n_hits) for r in spark.read.parquet(str(scratch / "daily")).collect()] == [("U1", 2)]


def test_a_finished_job_leaves_no_intermediate_table(spark, scratch):
    shared = Path(shared_folder(spark).removeprefix("file:"))
    before = set(shared.iterdir()) if shared.exists() else set()
    extract = write_extract(scratch / "units", [unit(1, "37:0.0/0", "U1"), unit(2, "37:0.3/0", "U2")])
    main(["cross-enrich", extract, extract, str(scratch / "out")])
    assert {r[-1] for r in spark.read.csv(str(scratch / "out")).collect()} == {"Y"}
    assert set(shared.iterdir()) == before
