"""The best row per legacy key: its label agrees with the key's flag, and the
record it names belongs to the key and, when labelled 1, has a neighbour."""

import math

import duckdb

from nearmark.layout import K6, LEGACY
from nearmark.plans import table_jobs

R = 6372800.0


def dms(text):
    t = text.strip(" ")
    try:
        d, rest = t.split(":", 1)
        m, rest = rest.split(".", 1)
        s, ms = rest.split("/", 1)
        if not (d.lstrip("+-").isdigit() and m.isdigit() and s.isdigit() and ms.replace(".", "", 1).isdigit()):
            return None
        return ((float(d) + float(m) / 60) + float(s) / 3600) + float(ms) / 3600 / 1000
    except ValueError:
        return None


def dist(a, b):
    s_lat = math.sin(math.radians(b[0] - a[0]) / 2)
    s_lon = math.sin(math.radians(b[1] - a[1]) / 2)
    h = s_lat * s_lat + (math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))) * (s_lon * s_lon)
    return 2 * R * math.asin(math.sqrt(h))


def test_best_row_per_legacy_key(spark, data_dir):
    folder = data_dir / "sf0.01"
    lines = sorted({r[0] for r in duckdb.sql(f"SELECT line FROM '{folder}/legacy_unit_lines.parquet'").fetchall()})
    fields = [(l.split("|") + [""] * LEGACY.n_fields)[: LEGACY.n_fields] for l in lines]
    pos = [(dms(f[LEGACY.position("lat_dms")]), dms(f[LEGACY.position("lon_dms")])) for f in fields]
    located = [p if None not in p else None for p in pos]
    hits_line = [
        p is not None and any(q is not None and 0 < dist(p, q) < 200 for q in located)
        for p in located
    ]
    by_key = {}
    for f, h in zip(fields, hits_line):
        key = tuple(f[LEGACY.position(k)] for k in K6)
        by_key.setdefault(key, []).append((f[0], h))
    out = table_jobs.legacy_best_row_per_key(spark, str(folder)).collect()
    assert len(out) == len(by_key)
    assert any(row.hit for row in out)
    for row in out:
        key = tuple(row[k] for k in K6)
        members = by_key[key]
        assert row.hit == int(any(h for _, h in members))
        if row.hit:
            assert (row.record_no, True) in members
        else:
            assert row.record_no in {r for r, _ in members}
