"""Each job against its brute-force DuckDB statement over the same tables."""

import duckdb
import pytest

from nearmark.plans import table_jobs
from nearmark.streaming import device_tracks, survey_stream

TABLES = ("unit_lines", "anchor_lines", "legacy_unit_lines", "survey_points", "survey_targets")
SQL = table_jobs.brute_force_sql()


def normalized(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def folders(data_dir):
    out = [data_dir / "sf0.001"]
    if (data_dir / "odd").exists():
        out.append(data_dir / "odd")
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_sql(spark, folders, name):
    for folder in folders:
        job = next(getattr(module, name) for module in (table_jobs, survey_stream, device_tracks) if hasattr(module, name))
        df = job(spark, str(folder))
        rel = duck(folder).sql(SQL[name])
        assert df.columns == rel.columns
        assert normalized(df.collect()) == normalized(rel.fetchall()), f"{name} on {folder.name}"
