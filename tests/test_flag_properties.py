"""Flags ignore row order, partitioning and copies; a wider radius never removes a Y.

Lines are made up for the test.
"""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import make_line
from nearmark.layout import K6
from nearmark.plans import self_compare as selfc


def lines_for(seed, n):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        ms = rng.randrange(0, 20000)  # up to 20 arcseconds apart: about 0 to 600 m
        lat = f"37:0.{ms // 1000}/{ms % 1000}" if rng.random() > 0.1 else rng.choice(["", "bad", " "])
        out.append(make_line(record_no=f"R{i}", unit_id=f"U{rng.randrange(8)}", facility_code="F1",
                             lat_dms=lat, lon_dms="127:0.0/0", module_id="M1"))
    return out


def flags(spark, lines, parts=4, max_m=200.0):
    df = spark.createDataFrame([(l,) for l in lines], "line string").repartition(parts)
    return {tuple(r[k] for k in K6): r.flag for r in selfc.key_flags(selfc.compare_with_itself(df, max_m=max_m)).collect()}


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 1_000_000))
def test_order_partitioning_and_copies_change_nothing(spark, seed):
    lines = lines_for(seed, 40)
    base = flags(spark, lines)
    shuffled = lines[:]
    random.Random(seed + 1).shuffle(shuffled)
    assert flags(spark, shuffled + shuffled[:10], parts=7) == base


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 1_000_000))
def test_wider_radius_never_turns_y_into_n(spark, seed):
    lines = lines_for(seed, 40)
    narrow, wide = flags(spark, lines, max_m=100.0), flags(spark, lines, max_m=300.0)
    assert set(narrow) == set(wide)
    assert not any(narrow[k] == "Y" and wide[k] == "N" for k in narrow)
