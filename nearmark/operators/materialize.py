"""Writing an intermediate table once so several branches can read it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nearmark.session import fresh_output_path, remove_folder

_temporary: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, the tables that :func:`materialize` writes inside, but for those it is told to keep.

    Results must be written, or kept, before the block ends.
    """
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            remove_folder(spark, path)


def materialize(df: DataFrame, name: str = "stage", keep: bool = False) -> DataFrame:
    """Write ``df`` as parquet under the session's shared folder and read it back.

    Used where one expensive intermediate (copy removal and coordinate
    parsing) feeds several joins and aggregations.  Reading the written table
    cuts the lineage, so the optimizer cannot push different filters into
    each branch and repeat the shuffle, and a lost executor costs a re-read
    rather than a recomputation.  Parquet keeps values exact and gives the
    planner true sizes.
    """
    spark = df.sparkSession
    path = fresh_output_path(spark, name)
    if not keep and (paths := _temporary.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
