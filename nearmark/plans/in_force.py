"""What was true at a given time: the record in force at a survey, and ids in service at two facilities at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmark.functions.geo import haversine_m
from nearmark.operators.materialize import materialize, temporary_tables
from nearmark.operators.ordered import as_of_join, running
from nearmark.plans.points import with_degrees

UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_seconds(text: str) -> Column:
    """Seconds since 1970 of a UTC time written YYYY-MM-DD HH:MM:SS; null for any other text."""
    value = F.concat(F.when(F.col(text).rlike(UTC_TIME), F.col(text)), F.lit("+00:00"))
    return F.unix_seconds(value.try_cast("timestamp"))


def record_when_surveyed(records: DataFrame, points: DataFrame, targets: DataFrame) -> DataFrame:
    """Each survey point beside the record of its unit that was in force when it was taken.

    ``point_id, unit_id, record_no, modified_at, distance_m``.  ``records`` are
    the extract's fields and its ``line``.  Of a unit's lines the one with the latest ``modified_at`` that isn't
    after ``observed_at`` counts, of equally old ones that with the greatest text,
    even if its coordinates are invalid; the distance is then null.  All but
    the point's own columns are null where no line is that old.
    """
    with temporary_tables(records.sparkSession):
        located = with_degrees(records.where("unit_id <> ''").withColumn("since", utc_seconds("modified_at")).where("since is not null"))
        latest = F.max(F.struct("line", "record_no", "modified_at", F.col("lat").alias("line_lat"), F.col("lon").alias("line_lon"))).alias("latest")
        versions = located.groupBy("unit_id", "since").agg(latest).select("unit_id", "since", *(f"latest.{c}" for c in ("record_no", "modified_at", "line_lat", "line_lon")))
        taken = points.select("point_id", "lat", "lon", F.unix_seconds(_utc(points, "observed_at")).alias("at"))
        taken = taken.join(targets.select("point_id", "unit_id"), "point_id", "left")
        judged = as_of_join(taken, versions, "unit_id", "at", "since")
        distance = haversine_m("lat", "lon", "line_lat", "line_lon").alias("distance_m")
        return materialize(judged.select("point_id", "unit_id", "record_no", "modified_at", distance), "record_when_surveyed", keep=True)


def _utc(points: DataFrame, name: str) -> Column:
    """A time column, taken as UTC where it is stored without a time zone."""
    if points.schema[name].dataType.typeName() == "timestamp":
        return F.col(name)
    return F.concat(F.col(name).cast("string"), F.lit("+00:00")).cast("timestamp")


def ids_at_two_facilities(records: DataFrame, ids: tuple[str, ...] = ("serial_no", "cell_id")) -> DataFrame:
    """When an id was in service at two or more facilities at the same time.

    ``id_type, id, from_time, to_time, n_facilities``, one row per id and unbroken
    stretch of time; ``to_time`` is null if it lasts.  A version of a record holds from its
    ``modified_at`` to that of the next one, and is in service if its status is ACTIVE.
    ``n_facilities`` counts all facilities in service with the id at any time in the stretch.
    ``records`` are the extract's fields and its ``line``; of versions from the same second the greatest text counts.
    """
    with temporary_tables(records.sparkSession):
        fields = ("facility_code", "status", *ids)
        dated = records.where("record_no <> ''").withColumn("since", utc_seconds("modified_at")).where("since is not null")
        versions = dated.groupBy("record_no", "since").agg(F.max(F.struct("line", *fields)).alias("latest"))
        versions = versions.select("record_no", "since", (-F.col("since")).alias("back"), *(f"latest.{c}" for c in fields))
        held = running(versions, ["record_no"], ["back"], latest={"until": F.col("since")}, inclusive=False)
        named = F.array(*(F.struct(F.lit(name).alias("id_type"), F.col(name).alias("id")) for name in ids))
        service = held.where("status = 'ACTIVE' and facility_code <> ''").select("facility_code", "since", "until", F.explode(named).alias("named")).where("named.id <> ''")

        # Where records of one facility overlap or follow one another, it has one period of service.
        steps = F.array(F.struct(F.col("since").alias("time"), F.lit(1).alias("step")), F.struct(F.col("until").alias("time"), F.lit(-1).alias("step")))
        changes = service.select("named.*", "facility_code", F.explode(steps).alias("change")).where("change.time is not null")
        changes = changes.groupBy("id_type", "id", "facility_code", F.col("change.time").alias("time")).agg(F.sum("change.step").alias("step")).where("step <> 0")
        counted = running(changes, ["id_type", "id", "facility_code"], ["time"], totals={"active": F.col("step")})
        began, ended = F.col("active") == F.col("step"), F.col("active") == 0
        periods = materialize(counted.where(began | ended).select("id_type", "id", "facility_code", "time", F.when(began, 1).otherwise(-1).alias("step")), "periods")

        # A stretch starts when the facilities in service become two or more.  If one was there before, the running sum of hashes tells which.
        key = ["id_type", "id"]
        periods = periods.withColumn("code", F.xxhash64("facility_code").cast("decimal(20,0)"))
        times = periods.groupBy(*key, "time").agg(F.sum("step").alias("step"), F.sum(F.col("step") * F.col("code")).alias("codes"))
        times = running(times, key, ["time"], totals={"active": F.col("step"), "names": F.col("codes")})
        before = F.col("active") - F.col("step")
        start = F.when((F.col("active") > 1) & (before < 2), F.col("time"))
        times = running(times.withColumn("before", before).withColumn("start", start), key, ["time"], latest={"stretch": F.col("start")})
        times = materialize(times, "times")

        opened = periods.where("step = 1").join(times.where("active > 1").select(*key, "time", "stretch"), [*key, "time"]).select(*key, "stretch", "code")
        there = times.where("start is not null and before = 1").select(*key, "time", "stretch", (F.col("names") - F.col("codes")).cast("decimal(20,0)").alias("code"))
        stayed = there.join(periods.where("step = -1"), [*key, "time", "code"], "left_anti").select(*key, "stretch", "code")
        facilities = opened.unionAll(stayed).distinct().groupBy(*key, "stretch").agg(F.count("*").alias("n_facilities"))
        ends = times.where("active < 2 and before > 1").select(*key, "stretch", F.timestamp_seconds("time").alias("to_time"))
        found = facilities.join(ends, [*key, "stretch"], "left").select(*key, F.timestamp_seconds("stretch").alias("from_time"), "to_time", "n_facilities")
        return materialize(found, "ids_at_two_facilities", keep=True)
