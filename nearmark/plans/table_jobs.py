"""The proximity jobs over a folder of tables.

Each function takes a session and the folder holding the tables
``unit_lines`` (current equipment extract), ``anchor_lines`` (planned and
partner equipment, the anchors), ``legacy_unit_lines`` (older 38-field
extract), ``survey_points`` (GPS survey points) and ``survey_targets`` (the
unit each point was taken for), each stored as
``<name>.parquet``; extract tables have one ``line`` column.  Each returns a
DataFrame.  Jobs that write files write them to a new folder under the
session's shared folder and return what was written, read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmark.layout import CURRENT, K6, K7, LEGACY, PROJECTED_CURRENT, PROJECTED_LEGACY
from nearmark.operators.cleaning import distinct_records, fill_blanks
from nearmark.operators.density import dense_areas
from nearmark.operators.keys import count_keys
from nearmark.operators.materialize import temporary_tables
from nearmark.plans import cross_compare as cross
from nearmark.plans import changes, file_jobs, in_force, neighbours
from nearmark.plans import quality, site_groups, unit_counts, versions
from nearmark.plans import self_compare as selfc
from nearmark.plans import survey_compare as survey
from nearmark.session import fresh_output_path
from nearmark.sources.extracts import csv_fields, read_extract_lines, split_fields, spread
from nearmark.sources.sinks import CSV_WRITE_OPTIONS, write_csv, write_extract, write_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_extract_lines(spark, f"{folder.rstrip('/')}/{name}.parquet", fmt="parquet")


def _read_back_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).options(sep=",", **CSV_WRITE_OPTIONS).csv(path)
    return fill_blanks(df)


# ---------------------------------------------------------------- cross jobs

def _cross(spark: SparkSession, folder: str, keep_records: bool = False) -> cross.CrossComparison:
    sites = csv_fields(_lines(spark, folder, "unit_lines"), CURRENT)
    anchors = csv_fields(_lines(spark, folder, "anchor_lines"), CURRENT)
    return cross.compare_across(sites, anchors, keep_records=keep_records)


def _write_and_read_csv(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_output_path(spark, name)
    write_csv(df, path)
    return _read_back_csv(spark, path, df.columns)


def cross_proximity_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct equipment record with its seven-field key's flag
    against the anchor extract, written as headerless CSV and read back."""
    with temporary_tables(spark):
        out = cross.enrich_records(_cross(spark, folder, keep_records=True))
        return _write_and_read_csv(spark, out, "cross_proximity_enrich")


def cross_proximity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One flag per seven-field key of the equipment extract, written as
    headerless CSV and read back."""
    with temporary_tables(spark):
        sites, anchors = (csv_fields(_lines(spark, folder, name), CURRENT) for name in ("unit_lines", "anchor_lines"))
        return _write_and_read_csv(spark, cross.flags_by_key(sites, anchors).select(*K7, "flag"), "cross_proximity_flags")


def cross_neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Site-anchor record pairs in the band per seven-field key."""
    return cross.neighbor_counts(_cross(spark, folder)).select(*K7, "n_hits")


def cross_radius_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every site-anchor record pair in the band, with its distance."""
    return cross.hit_pairs(_cross(spark, folder))


def pair_hit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Site-anchor position pairs near enough to share a grid cell, with
    distance, a 1/0 band label and the record pairs each stands for."""
    return cross.labelled_candidate_pairs(_cross(spark, folder))


def same_latitude_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Site and anchor positions on exactly the same latitude and closer
    than 200 m, zero distance included."""
    return cross.same_latitude_matches(_cross(spark, folder))


# ----------------------------------------------------------------- self jobs

def _self(spark: SparkSession, folder: str, keep_lines: bool = False) -> selfc.SelfComparison:
    return selfc.compare_with_itself(_lines(spark, folder, "unit_lines"), CURRENT, K6,
                                     keep_lines=keep_lines)


def self_proximity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One flag per six-field key, the extract compared with itself."""
    return selfc.flags_by_key(_lines(spark, folder, "unit_lines"), CURRENT, K6).select(*K6, "flag")


def legacy_self_proximity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One flag per six-field key of the older 38-field extract."""
    return selfc.flags_by_key(_lines(spark, folder, "legacy_unit_lines"), LEGACY, K6).select(*K6, "flag")


def legacy_best_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per legacy key: its best label and the record number of a line with it."""
    cmp = selfc.compare_with_itself(_lines(spark, folder, "legacy_unit_lines"), LEGACY, K6)
    return selfc.best_label_per_key(cmp).select(*K6, "hit", "record_no")


def self_neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of distinct lines in the band, per six-field key."""
    return selfc.neighbor_counts(_self(spark, folder)).select(*K6, "n_hits")


def proximity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row census of the self comparison."""
    return selfc.summary(_lines(spark, folder, "unit_lines"), CURRENT, K6)


def self_flag_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 six-field keys in key order with their flags."""
    flags = selfc.flags_by_key(_lines(spark, folder, "unit_lines"), CURRENT, K6).select(*K6, "flag")
    return flags.orderBy(*[F.col(k).asc() for k in K6]).limit(100)


def flagged_unit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines whose six-field key is flagged, with record numbers."""
    return selfc.flagged_lines(_self(spark, folder, keep_lines=True))


def self_proximity_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line with its six-field key's flag."""
    return selfc.enrich_lines(_self(spark, folder, keep_lines=True))


def key_hit_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines whose six-field key has hits, with the key's hit count."""
    cmp = _self(spark, folder, keep_lines=True)
    counts = selfc.neighbor_counts(cmp).where(F.col("n_hits") > 0).withColumnRenamed("n_hits", "n_key_hits")
    return cmp.points.join(counts, list(K6)).select("line", "record_no", *K6, "n_key_hits")


def self_radius_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of distinct lines in the band, with the distance."""
    return selfc.hit_pairs(_self(spark, folder))


def hit_pairs_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Self hit pairs written as ``site|anchor|distance`` text lines (3
    decimals) to a new folder, read back from it."""
    path = fresh_output_path(spark, "hit_pairs_text_export")
    file_jobs.run_hit_pairs_text_export(spark, f"{folder.rstrip('/')}/unit_lines.parquet", path, fmt="parquet")
    return spark.read.text(path).withColumnRenamed("value", "line")


def distinct_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct six-field keys of the extract's lines.

    Copies of a line have the same key, so the keys are counted without
    first removing copies of whole lines.
    """
    keys = split_fields(_lines(spark, folder, "unit_lines"), CURRENT, names=K6)
    return count_keys(keys, list(K6))


# ---------------------------------------------------------- single records
def nearest_anchor_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct equipment record with the closest anchor record in the band, if any."""
    return cross.nearest_anchors(_cross(spark, folder))


def _sites_and_anchors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tuple(csv_fields(_lines(spark, folder, name), CURRENT) for name in ("unit_lines", "anchor_lines"))


def nearest_three_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """The three nearest anchor positions of each equipment position, however far away."""
    return neighbours.nearest_anchor_positions(*_sites_and_anchors(spark, folder), k=3)


def near_position_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment and anchor positions less than 200 m apart, with the records at each."""
    return neighbours.near_position_pairs(*_sites_and_anchors(spark, folder))


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the current extract added, removed and changed since the older one, by six-field key."""
    return changes.changed_keys(_lines(spark, folder, "legacy_unit_lines"), _lines(spark, folder, "unit_lines"))


def ids_in_two_places(spark: SparkSession, folder: str) -> DataFrame:
    """Serial numbers and cell ids in service at two facilities at the same time, and when."""
    return in_force.ids_at_two_facilities(csv_fields(_lines(spark, folder, "unit_lines"), CURRENT, keep=("line",)))


def moved_unit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment records whose versions lie at different positions, with the distance moved."""
    return versions.moved_records(csv_fields(_lines(spark, folder, "unit_lines"), CURRENT))


def legacy_to_current_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy lines beside the current positions of their unit, to check the older coordinates."""
    return versions.positions_then_and_now(
        csv_fields(distinct_records(_lines(spark, folder, "legacy_unit_lines")), LEGACY),
        csv_fields(distinct_records(_lines(spark, folder, "unit_lines")), CURRENT),
    )


def latest_unit_records(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each equipment record.

    Lines that are no records are written as a parquet table to a new
    ``lines_set_aside`` folder under the session's shared folder.
    """
    records, others = versions.split_off_records(_lines(spark, folder, "unit_lines"))
    write_table(others, fresh_output_path(spark, "lines_set_aside"))
    return versions.latest_versions(records)


def merged_inventory_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The current extract with the records of units that only the older one holds.

    It is written as an extract to a new folder under the session's shared folder and read back from there;
    lines of either extract that are no records are written to a new ``lines_set_aside`` folder.
    """
    merged, others = versions.merge_extracts(_lines(spark, folder, "unit_lines"), _lines(spark, folder, "legacy_unit_lines"))
    write_table(others, fresh_output_path(spark, "lines_set_aside"))
    path = fresh_output_path(spark, "merged_inventory_extract")
    write_extract(merged, path)
    return csv_fields(spark.read.option("lineSep", "\n").text(path), CURRENT, "value")


def branch_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """About how many units each branch worked on per month, from counts that later lines can be added to."""
    path = fresh_output_path(spark, "branch_month_units")
    unit_counts.add_lines(csv_fields(_lines(spark, folder, "unit_lines"), CURRENT), path)
    return unit_counts.unit_counts(spark, path)


def equipment_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Current and planned equipment grouped into physical sites."""
    return site_groups.group_into_sites(_lines(spark, folder, "unit_lines"), _lines(spark, folder, "anchor_lines"))


def self_flag_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For each flagged six-field key, whose equipment is near it and how near."""
    return selfc.flag_causes(_lines(spark, folder, "unit_lines")).select(*K6, "same_key", "same_facility", "other_facility", "nearest_m")


# -------------------------------------------------------------- survey jobs

def unit_survey_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far survey points lie from the recorded positions of their unit, by unit."""
    units = csv_fields(_lines(spark, folder, "unit_lines"), CURRENT)
    return survey.unit_errors(units, _table(spark, folder, "survey_points"), _table(spark, folder, "survey_targets"))


def survey_record_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey point beside the equipment record that was in force when it was taken."""
    units = csv_fields(_lines(spark, folder, "unit_lines"), CURRENT, keep=("line",))
    return in_force.record_when_surveyed(units, _table(spark, folder, "survey_points"), _table(spark, folder, "survey_targets"))


def survey_point_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per six-field key: survey points in the band and the flag."""
    out = survey.survey_key_flags(_lines(spark, folder, "unit_lines"), _table(spark, folder, "survey_points"))
    return out.select(*K6, "n_hits", "flag")


def survey_point_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(distinct line, survey point) pairs in the band, with the distance."""
    return survey.survey_hit_pairs(_lines(spark, folder, "unit_lines"), _table(spark, folder, "survey_points"))


def dense_survey_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The areas that surveys cover densely, and the points in each."""
    return dense_areas(_table(spark, folder, "survey_points"))


# ------------------------------------------------------ reading and quality

def scan_delimited_units(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's lines as 37 named CSV fields."""
    return csv_fields(_lines(spark, folder, "unit_lines"), CURRENT)


def scan_text_units(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's lines as 37 named split fields."""
    return split_fields(_lines(spark, folder, "unit_lines"), CURRENT)


def project_unit_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Key and coordinate fields of each line of the current extract."""
    return split_fields(_lines(spark, folder, "unit_lines"), CURRENT, names=PROJECTED_CURRENT)


def project_legacy_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Key and coordinate fields of each line of the older extract."""
    return split_fields(_lines(spark, folder, "legacy_unit_lines"), LEGACY, names=PROJECTED_LEGACY)


def units_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with both coordinate fields filled in."""
    return quality.lines_with_coordinates(_lines(spark, folder, "unit_lines"))


def _extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _lines(spark, folder, name) for name in ("unit_lines", "anchor_lines")}


def invalid_coordinate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of distinct lines with unreadable coordinates, written as
    a parquet table and read back."""
    out = quality.invalid_coordinate_lines(_extracts(spark, folder))
    path = fresh_output_path(spark, "invalid_coordinate_records")
    write_table(out, path)
    return spark.read.parquet(path)


def coordinate_problem_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines per extract and coordinate problem."""
    return quality.problem_counts(_extracts(spark, folder))


def normalize_unit_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with their coordinates in decimal degrees."""
    return quality.normalized_coordinates(_lines(spark, folder, "unit_lines"))


def decimal_point_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with their position as ``lat|lon`` decimal text."""
    return quality.decimal_point_text(_lines(spark, folder, "unit_lines"))


def distinct_unit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with exact copies of lines removed."""
    return distinct_records(_lines(spark, folder, "unit_lines"))


def repeated_unit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once, with their copy counts."""
    return quality.repeated_lines(_lines(spark, folder, "unit_lines"))


def brute_force_sql() -> dict[str, str]:
    """Brute-force DuckDB statements of what the jobs return, by job name.

    Each compares every pair of lines with no grid, over views named like
    the tables; they serve as independent checks of the jobs.
    """
    package = Path(__file__).resolve().parents[1]
    files = sorted(package.glob("plans/*.sql")) + sorted(package.glob("streaming/*.sql"))
    return {p.stem: p.read_text() for p in files}
