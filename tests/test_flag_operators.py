"""Labels, counts and flags on a small pair table with a score of its own."""

from pyspark.sql import functions as F

from nearmark.operators import attach_flags, flag_counts


def test_counts_become_flags_on_every_record_of_the_key(spark):
    readings = spark.createDataFrame([("north", 7), ("north", 41), ("south", 12), ("east", 30)], "room string, noise int")
    loud = readings.groupBy("room").agg(F.count(F.when(F.col("noise") >= 30, 1)).alias("n_hits"))
    flags = {r.room: r.flag for r in flag_counts(loud).collect()}
    assert flags == {"north": "Y", "south": "N", "east": "Y"}
    records = spark.createDataFrame([("north", 1), ("north", 2), ("west", 3)], "room string, id int")
    assert {r.id: r.flag for r in attach_flags(records, flag_counts(loud), ["room"]).collect()} == {1: "Y", 2: "Y", 3: "N"}
