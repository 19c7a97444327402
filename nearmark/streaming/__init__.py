"""Incremental matching of arriving survey points against equipment."""

from nearmark.streaming.survey_stream import collected_hits, daily_key_hits, line_hits, point_hits, read_point_stream, run_point_hits

__all__ = ["collected_hits", "daily_key_hits", "line_hits", "point_hits", "read_point_stream", "run_point_hits"]
