"""DataFrame-in, DataFrame-out building blocks of the proximity jobs."""

from nearmark.operators.cleaning import copy_counts, distinct_records, fill_blanks, filter_has_coordinates
from nearmark.operators.keys import (
    attach_flags,
    attach_position_hits,
    best_row_per_key,
    count_keys,
    flag_counts,
    key_position_counts,
    neighbor_counts,
)
from nearmark.operators.materialize import materialize, temporary_tables
from nearmark.operators.radius import (
    candidate_pairs,
    filter_hits,
    label_pairs,
    neighbour_weights,
    pair_distances,
    position_pairs,
    radius_join,
    weighted_positions,
)

__all__ = [
    "attach_flags",
    "attach_position_hits",
    "best_row_per_key",
    "candidate_pairs",
    "copy_counts",
    "count_keys",
    "distinct_records",
    "fill_blanks",
    "filter_hits",
    "filter_has_coordinates",
    "flag_counts",
    "key_position_counts",
    "label_pairs",
    "materialize",
    "neighbor_counts",
    "neighbour_weights",
    "pair_distances",
    "position_pairs",
    "radius_join",
    "temporary_tables",
    "weighted_positions",
]
