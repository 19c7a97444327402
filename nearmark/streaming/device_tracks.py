"""Following GPS receivers from point to point as surveys arrive, in any order.

Each run appends the points that came in since the last one to a log, then
places them among the device's earlier points.  A late point gets a row like any other.  The
point that comes after it is then measured anew, which adds a correction to the
tracks; nothing that was written is changed.  A run reads of the earlier points only
those of devices and days that got new points, and the first and last point of each
other day of these devices, since the neighbours of a new point are always among them.
A run that fails is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmark.functions.geo import haversine_m
from nearmark.operators.materialize import materialize, temporary_tables
from nearmark.operators.ordered import running
from nearmark.session import fresh_output_path, path_exists
from nearmark.streaming.survey_stream import read_point_stream

POINT = ("device", "day", "observed_at", "point_id", "lat", "lon")
POINT_SCHEMA = "device string, day long, observed_at timestamp, point_id long, lat double, lon double"
TRACK_SCHEMA = f"{POINT_SCHEMA}, previous_point_id long, distance_m double, jumped boolean, written_at timestamp, corrected boolean, run long"
MAX_KM_H = 300.0


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _next_run(spark: SparkSession, folder: str) -> int:
    """The number after the last finished run."""
    last = _stored(spark, f"{folder}/tracks", TRACK_SCHEMA).agg(F.max("run")).first()[0]
    if last is None:
        return 0
    return last + 1 if path_exists(spark, f"{folder}/tracks/run={last}/_SUCCESS") else last


def _log_arrivals(spark: SparkSession, points_path: str, folder: str, run: int) -> None:
    """Append the points available now that have a device and a position, then stop."""
    day = F.floor(F.unix_seconds("observed_at") / 86400).alias("day")
    usable = read_point_stream(spark, points_path).where("device is not null and lat is not null and lon is not null")
    arrived = usable.select("device", day, "observed_at", "point_id", "lat", "lon", F.lit(run).cast("long").alias("run"))
    writer = arrived.writeStream.format("parquet").partitionBy("run").option("path", f"{folder}/arrived")
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def _jumped(distance: Column, since: Column, max_km_h: float) -> Column:
    hours = (F.unix_micros("observed_at") - F.unix_micros(since)) / 3.6e9
    return F.coalesce(distance / 1000 > max_km_h * hours, F.lit(False))


def update_tracks(spark: SparkSession, points_path: str, folder: str, max_km_h: float = MAX_KM_H) -> None:
    """Add the survey points that came in since the last run to the tracks kept in ``folder``.

    Points without a device or position are left out.  One that is sent again changes nothing.
    """
    run = _next_run(spark, folder)
    _log_arrivals(spark, points_path, folder, run)
    with temporary_tables(spark):
        arrived = _stored(spark, f"{folder}/arrived", f"{POINT_SCHEMA}, run long").where(F.col("run") == run).select(*POINT)
        if run:
            days = arrived.select("device", "day").distinct()
            known = _stored(spark, f"{folder}/tracks", TRACK_SCHEMA).where((F.col("run") < run) & ~F.col("corrected"))
            known = known.select(*POINT).join(days, ["device", "day"], "left_semi")
            ends = _stored(spark, f"{folder}/day_ends", f"{POINT_SCHEMA}, run long").where(F.col("run") < run)
            ends = ends.select(*POINT).join(days.select("device").distinct(), "device", "left_semi")
            earlier = known.unionAll(ends).withColumn("new", F.lit(False))
        else:
            earlier = arrived.limit(0).withColumn("new", F.lit(False))
        # A point both new and known was sent again, and so counts as known.
        points = earlier.unionAll(arrived.withColumn("new", F.lit(True))).groupBy("device", "observed_at", "point_id")
        points = points.agg(F.min("new").alias("new"), *(F.min_by(c, "new").alias(c) for c in ("day", "lat", "lon")))
        here = F.struct("point_id", "observed_at", "lat", "lon", "new")
        placed = running(points, ["device"], ["observed_at", "point_id"], latest={"earlier": here}, inclusive=False)

        distance = haversine_m("earlier.lat", "earlier.lon", "lat", "lon")
        measured = placed.where("new or earlier.new").select(
            *POINT, F.col("earlier.point_id").alias("previous_point_id"), distance.alias("distance_m"),
            _jumped(distance, F.col("earlier.observed_at"), max_km_h).alias("jumped"), F.current_timestamp().alias("written_at"), (~F.col("new")).alias("corrected"),
        )
        measured = materialize(measured, "measured")
        point = F.struct("observed_at", "point_id", "lat", "lon")
        ends = measured.where("not corrected").groupBy("device", "day").agg(F.array(F.min(point), F.max(point)).alias("ends"))
        ends.select("device", "day", F.inline("ends")).write.mode("append").parquet(f"{folder}/day_ends/run={run}")
        measured.write.mode("append").partitionBy("corrected").parquet(f"{folder}/tracks/run={run}")


def current_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every point with the one before it: ``point_id, device, previous_point_id, distance_m, jumped``, after all corrections.

    The first three but ``point_id`` and ``device`` are null for a device's first point.  ``jumped`` marks
    points that the device can't have reached in time.
    """
    rows = _stored(spark, f"{folder}/tracks", TRACK_SCHEMA)
    last = F.max_by(F.struct("device", "previous_point_id", "distance_m", "jumped"), F.struct("run", "written_at")).alias("last")
    return rows.groupBy("point_id").agg(last).select("point_id", "last.*")


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What late points changed: the points measured anew, with what was written for them then, and when."""
    return _stored(spark, f"{folder}/tracks", TRACK_SCHEMA).where("corrected").select("point_id", "device", "previous_point_id", "distance_m", "jumped", "written_at")


def device_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The tracks of all devices in a table folder's survey points, read as a stream; the points may be one file or a folder of part files."""
    tracks = fresh_output_path(spark, "device_tracks")
    update_tracks(spark, f"{folder.rstrip('/')}/survey_points.parquet*", tracks)
    return current_tracks(spark, tracks)
