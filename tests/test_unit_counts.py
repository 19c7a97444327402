"""Units per branch and month from sketches, against exact counts.  Lines are made up for the test."""

import random

from helpers import make_line
from nearmark.layout import CURRENT
from nearmark.plans import unit_counts
from nearmark.sources.extracts import csv_fields


def test_counts_stay_near_the_exact_ones_however_lines_are_divided(spark, scratch):
    rnd = random.Random(3)
    lines, exact = [], {}
    for _ in range(30_000):  # one branch has most of the lines
        branch, month, unit = rnd.choice(["B1", "B1", "B1", "", "B2"]), rnd.choice(["2026-03", "2026-04"]), f"U{rnd.randrange(20_000)}"
        lines.append(make_line(record_no="R1", branch_id=branch, unit_id=unit, modified_at=f"{month}-05 10:00:00"))
        exact.setdefault((branch, month), set()).add(unit)
    lines += [make_line(branch_id="B3", unit_id="U1", modified_at="2026-13-05 10:00:00"), make_line(branch_id="B3", modified_at="2026-03-05 10:00:00"), ""]
    for part in (lines[:20_000], lines[15_000:], lines[:10]):
        unit_counts.add_lines(csv_fields(spark.createDataFrame([(x,) for x in part], "line string"), CURRENT), str(scratch / "counts"))
    got = {(r.branch_id, r.month): r.n_units for r in unit_counts.unit_counts(spark, str(scratch / "counts")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(units)) <= max(2, 0.05 * len(units)) for k, units in exact.items())
