"""Survey points as a stream: points sent again, late points and daily counts.

Points and lines are made up for the test.
"""

import datetime as dt
import math

from helpers import make_line, rows_of
from nearmark.plans import table_jobs
from nearmark.streaming import survey_stream as stream

NORTH_100M = 100.0 / (6372800.0 * math.pi / 180.0)
DAY = dt.datetime(2026, 5, 1, 12, 0)


def unit(i, unit_id):
    return make_line(record_no=f"R{i}", facility_code="F1", unit_id=unit_id, lat_dms="37:0.0/0", lon_dms="127:0.0/0", module_id="M1")


def near(point_id, days=0):
    return (point_id, 37.0 + NORTH_100M, 127.0, DAY + dt.timedelta(days=days), "GPS-A", 3.0)


def write_points(spark, folder, rows):
    spark.createDataFrame(rows, stream.SURVEY_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_points_sent_again_count_once_and_late_ones_are_never_lost(spark, scratch):
    lines = spark.createDataFrame([(unit(1, "U1"),), (unit(2, "U2"),), (unit(2, "U2"),)], "line string")
    folder, out, checkpoint = scratch / "points", str(scratch / "hits"), str(scratch / "checkpoint")
    write_points(spark, folder, [near(1), (2, 37.0, 127.0, DAY, None, None), (3, None, 127.0, DAY, "GPS-B", None)])
    stream.run_point_hits(spark, lines, str(folder), out, checkpoint)
    write_points(spark, folder, [near(1), near(4, days=-120)])
    stream.run_point_hits(spark, lines, str(folder), out, checkpoint)

    sites, hits = stream.located_lines(lines), stream.collected_hits(spark, out)
    assert sorted((r.record_no, r.point_id) for r in stream.line_hits(sites, hits).collect()) == [("R1", 1), ("R1", 4), ("R2", 1), ("R2", 4)]
    days = sorted((r.window_start.date().isoformat(), r.unit_id, r.n_hits) for r in stream.daily_key_hits(sites, hits).collect())
    assert days == [("2026-01-01", "U1", 1), ("2026-01-01", "U2", 1), ("2026-05-01", "U1", 1), ("2026-05-01", "U2", 1)]


def test_a_table_in_part_files_gives_the_hits_of_the_batch_job(spark, scratch):
    spark.createDataFrame([(unit(1, "U1"),)], "line string").write.parquet(str(scratch / "unit_lines.parquet"))
    write_points(spark, scratch / "survey_points.parquet", [near(1), near(2)])
    write_points(spark, scratch / "survey_points.parquet", [near(3)])
    columns = ["record_no", "point_id", "distance_m"]
    got = rows_of(stream.survey_point_stream_hits(spark, str(scratch)).select(columns))
    assert len(got) == 3 and got == rows_of(table_jobs.survey_point_hits(spark, str(scratch)).select(columns))
