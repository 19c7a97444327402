"""A point, a key and a copy group holding a third of all rows.

The lines are made up for the test.
"""

import math

from helpers import make_line
from nearmark.plans import self_compare as selfc

NORTH = 100.0 / (6372800.0 * math.pi / 180.0)


def hub_line(i, unit_id, lat="62:10.15/250"):
    return make_line(record_no=f"R{i:06d}", facility_code="HUB", unit_id=unit_id, lat_dms=lat, lon_dms="24:41.3/80",
                     module_id="M1")


def test_hot_point_key_and_copies(spark):
    hub = [hub_line(i, f"U{i % 3}") for i in range(600)]           # 600 lines on one point, three keys
    copies = [hub_line(0, "U0")] * 300                              # one line copied 300 times
    moved = [hub_line(1000 + i, "UM", lat=f"62:10.15/{250 + 3 * (i + 1)}") for i in range(3)]  # 3 lines ~93-280 m north
    far = [make_line(record_no=f"F{i}", unit_id=f"FAR{i}", lat_dms=f"{10 + i}:0.0/0", lon_dms="10:0.0/0", module_id="M1")
           for i in range(200)]
    lines = hub + copies + moved + far
    df = spark.createDataFrame([(l,) for l in lines], "line string").repartition(8)
    cmp = selfc.compare_with_itself(df)
    counts = {r.unit_id: r.n_hits for r in selfc.neighbor_counts(cmp).collect()}

    def dist(a_ms, b_ms):
        # distance due north between two latitudes given by their milliarcsecond parts
        return abs(a_ms - b_ms) / 3600.0 / 1000.0 * math.pi / 180.0 * 6372800.0

    moved_ms = [250 + 3 * (i + 1) for i in range(3)]
    hub_hits_per_line = sum(1 for m in moved_ms if 0 < dist(250, m) < 200)
    assert counts["U0"] == 200 * hub_hits_per_line
    assert counts["U1"] == 200 * hub_hits_per_line
    expected_um = sum(600 * (0 < dist(250, m) < 200) + sum(1 for o in moved_ms if 0 < dist(m, o) < 200) for m in moved_ms)
    assert counts["UM"] == expected_um
    assert all(counts[f"FAR{i}"] == 0 for i in range(200))
    summary = selfc.summary(df).first()
    assert summary.n_lines == len(lines) and summary.n_distinct == 600 + 3 + 200
