"""The jobs as file-to-file runs, for batch scheduling.

Extract folders hold headerless ``|``-delimited text files (``fmt="text"``)
or parquet tables with a ``line`` column (``fmt="parquet"``).  Every writer
refuses an output folder that already exists, before any work is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmark.functions.text import fixed3_text
from nearmark.layout import CURRENT, K6, K7, LEGACY
from nearmark.operators.materialize import temporary_tables
from nearmark.plans import cross_compare as cross
from nearmark.plans import quality
from nearmark.plans import self_compare as selfc
from nearmark.plans import survey_compare as survey
from nearmark.session import path_exists
from nearmark.sources.extracts import csv_fields, read_delimited_files, read_extract_lines, spread
from nearmark.sources.sinks import write_csv, write_table, write_text_lines


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[None]:
    """Refuse an existing output folder before any work, and drop the intermediate tables afterwards."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    with temporary_tables(spark):
        yield


def _records(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return spread(read_delimited_files(spark, path, CURRENT))
    return csv_fields(read_extract_lines(spark, path, fmt), CURRENT)


def run_cross_proximity_enrich(spark: SparkSession, sites_path: str, anchors_path: str, output_path: str,
                               max_m: float = 200.0, fmt: str = "text") -> None:
    """Flag every distinct site record by its seven-field key and write the
    enriched records as headerless CSV: key fields, other fields, flag."""
    with new_output(spark, output_path):
        cmp = cross.compare_across(_records(spark, sites_path, fmt), _records(spark, anchors_path, fmt), max_m=max_m)
        write_csv(cross.enrich_records(cmp), output_path)


def run_cross_proximity_flags(spark: SparkSession, sites_path: str, anchors_path: str, output_path: str,
                              max_m: float = 200.0, fmt: str = "text") -> None:
    """Write one ``key fields, flag`` CSV row per seven-field key."""
    with new_output(spark, output_path):
        flags = cross.flags_by_key(_records(spark, sites_path, fmt), _records(spark, anchors_path, fmt), max_m=max_m)
        write_csv(flags.select(*K7, "flag"), output_path)


def self_proximity_flags(spark: SparkSession, extract_path: str, max_m: float = 200.0, legacy: bool = False, fmt: str = "text") -> DataFrame:
    """One flag per six-field key of an extract compared with itself."""
    lines = read_extract_lines(spark, extract_path, fmt)
    return selfc.flags_by_key(lines, LEGACY if legacy else CURRENT, K6, max_m=max_m).select(*K6, "flag")


def run_hit_pairs_text_export(spark: SparkSession, extract_path: str, output_path: str, max_m: float = 200.0,
                              fmt: str = "text") -> None:
    """Write every ordered pair of distinct lines in the band as a text line
    ``site_record_no|anchor_record_no|metres`` (metres rounded half up, 3 decimals)."""
    with new_output(spark, output_path):
        lines = read_extract_lines(spark, extract_path, fmt)
        hits = selfc.hit_pairs(selfc.compare_with_itself(lines, CURRENT, K6, max_m=max_m))
        text = hits.select(F.concat_ws("|", "site_record_no", "anchor_record_no", fixed3_text("distance_m")).alias("line"))
        write_text_lines(text, output_path)


def survey_point_flags(spark: SparkSession, extract_path: str, points_path: str, max_m: float = 200.0,
                       fmt: str = "text") -> DataFrame:
    """Per six-field key, the survey points in the band and the flag."""
    lines = read_extract_lines(spark, extract_path, fmt)
    points = spread(spark.read.parquet(points_path))
    return survey.survey_key_flags(lines, points, max_m=max_m).select(*K6, "n_hits", "flag")


def run_quarantine(spark: SparkSession, extracts: dict[str, str], output_path: str, fmt: str = "text") -> None:
    """Write the distinct lines with unreadable coordinates as a parquet table."""
    with new_output(spark, output_path):
        tables = {name: read_extract_lines(spark, path, fmt) for name, path in extracts.items()}
        write_table(quality.invalid_coordinate_lines(tables), output_path)
