"""Matching survey points against equipment positions as the points arrive.

Equipment lines change slowly; survey points keep coming, some of them late
(observed weeks before the rows they arrive with).  The equipment side is a
static table of located lines.  The point stream is joined to it through the
same 3-D grid as the batch jobs: the static side keeps one cell per
position, each arriving point is copied into the cells it can reach, and
the exact haversine band is applied after the equi-join.  A watermark on
``observed_at`` bounds the state kept for duplicate removal and windowed
counts, so late points inside the allowed delay are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmark.layout import CURRENT, K6, Layout
from nearmark.operators.materialize import materialize, temporary_tables
from nearmark.operators.radius import radius_join
from nearmark.plans.points import line_points
from nearmark.session import fresh_output_path

SURVEY_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("accuracy_m", T.DoubleType()),
])

def located_lines(lines: DataFrame, layout: Layout = CURRENT, keys: tuple[str, ...] = K6) -> DataFrame:
    """Static side: distinct lines with record number, key and position."""
    return materialize(line_points(lines.select("line").distinct(), layout, keys, carry=()), "stream_sites")


def read_point_stream(spark: SparkSession, path: str) -> DataFrame:
    """Survey points arriving as parquet files in the folder, or folders, that ``path`` matches."""
    return spark.readStream.schema(SURVEY_SCHEMA).parquet(path)


def point_hits(sites: DataFrame, points: DataFrame, max_m: float = 200.0, min_m: float = 0.0) -> DataFrame:
    """Streaming hits of points on positions that hold lines: ``point_id, observed_at, lat, lon, distance_m``.

    The stream keeps no state, so no point comes too late.
    """
    positions = sites.where("lat is not null and lon is not null").select("lat", "lon").distinct()
    arriving = points.select("point_id", "observed_at", F.col("lat").alias("anchor_lat"), F.col("lon").alias("anchor_lon"))
    return radius_join(positions, arriving, max_m=max_m, min_m=min_m).select("point_id", "observed_at", "lat", "lon", "distance_m")


def run_point_hits(spark: SparkSession, lines: DataFrame, points_path: str, output_path: str,
                   checkpoint_path: str, max_m: float = 200.0) -> None:
    """Match every point available now, append the hits as parquet, then stop.

    The checkpoint folder records which files were read, so a later run
    picks up only new arrivals.
    """
    with temporary_tables(spark):
        hits = point_hits(located_lines(lines), read_point_stream(spark, points_path), max_m=max_m)
        query = (
            hits.writeStream.format("parquet")
            .option("path", output_path)
            .option("checkpointLocation", checkpoint_path)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def collected_hits(spark: SparkSession, output_path: str) -> DataFrame:
    """All hits that runs have appended so far; a point that was sent again counts once."""
    schema = "point_id long, observed_at timestamp, lat double, lon double, distance_m double"
    return spark.read.schema(schema).parquet(output_path).dropDuplicates(["point_id", "lat", "lon"])


def line_hits(sites: DataFrame, hits: DataFrame) -> DataFrame:
    """The hits of each located line: ``record_no, point_id, observed_at, distance_m``."""
    return sites.join(hits, ["lat", "lon"]).select("record_no", "point_id", "observed_at", "distance_m")


def daily_key_hits(sites: DataFrame, hits: DataFrame, keys: tuple[str, ...] = K6) -> DataFrame:
    """Hits per key and UTC day of observation: ``window_start, <keys>, n_hits``.

    Hits are counted per position and day, lines per key and position, and only then joined.
    """
    per_day = hits.groupBy("lat", "lon", F.window("observed_at", "1 day")["start"].alias("window_start")).agg(F.count("*").alias("n"))
    lines = sites.groupBy(*keys, "lat", "lon").agg(F.count("*").alias("lines"))
    return lines.join(per_day, ["lat", "lon"]).groupBy("window_start", *keys).agg(F.sum(F.col("n") * F.col("lines")).cast("long").alias("n_hits"))


def _matched(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Located lines and stream hits of a table folder; survey_points may be one file or a folder of part files."""
    folder, out = folder.rstrip("/"), fresh_output_path(spark, name)
    lines = spark.read.parquet(f"{folder}/unit_lines.parquet").select("line")
    run_point_hits(spark, lines, f"{folder}/survey_points.parquet*", out, out + "-checkpoint")
    return located_lines(lines), collected_hits(spark, out)


def survey_daily_key_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Survey-point hits per six-field key and UTC observation day, from the hits that the stream appends."""
    return daily_key_hits(*_matched(spark, folder, "survey_daily_key_hits"))


def survey_point_stream_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The survey points of a table folder matched as a stream: ``record_no, point_id, observed_at, distance_m``."""
    return line_hits(*_matched(spark, folder, "survey_point_stream_hits"))
