"""How many units each branch worked on per month, kept as sketches that new lines are added to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmark.plans.in_force import utc_seconds

#: A sketch of 2^14 cells is off by less than 1% as a rule (one standard error), and takes at most 16 kB.
CELLS_LOG2 = 14
SKETCHES = "branch_id string, month string, units binary"


def add_lines(records: DataFrame, folder: str) -> None:
    """Append the sketches of these extract records to those in ``folder``, which aren't read.

    Records without a unit, or without a time as ``modified_at``, are left out.  A line that was added before changes no count.
    """
    dated = records.where("unit_id <> ''").where(utc_seconds("modified_at").isNotNull())
    groups = dated.groupBy(F.coalesce("branch_id", F.lit("")).alias("branch_id"), F.substring("modified_at", 1, 7).alias("month"))
    groups.agg(F.hll_sketch_agg("unit_id", F.lit(CELLS_LOG2)).alias("units")).write.mode("append").parquet(folder)


def unit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """About how many distinct units each branch and month has, over all lines added: ``branch_id, month, n_units``."""
    merged = spark.read.schema(SKETCHES).parquet(folder).groupBy("branch_id", "month").agg(F.hll_union_agg("units").alias("units"))
    return merged.select("branch_id", "month", F.hll_sketch_estimate("units").alias("n_units"))
