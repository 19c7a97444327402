"""Reading equipment extracts.

An extract reaches the jobs either as files of pipe-delimited text or as a
table with one ``line`` column holding those lines.  Two ways of cutting a
line into fields exist, and the jobs use both:

* **split fields**: cut at every ``|`` with no quote handling; a position
  past the end of the line reads as empty text, so nothing is ever null.
* **CSV fields**: headerless delimited text with ``|`` as separator; a field
  that begins with a double quote runs to the next one and loses the quotes,
  an empty field is null, missing positions are null, positions past the
  layout's last one are dropped, and empty lines give no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmark.layout import Layout

SEP = "|"

# Values are kept byte for byte; a backslash is an ordinary character.
CSV_READ_OPTIONS = {
    "sep": SEP,
    "escape": "",
    "header": "false",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the session can
    run at once (a single small file, say) over all task slots.

    Inputs read from many files already have enough partitions and pass
    through untouched, so this adds no shuffle to a large job.
    """
    slots, parts = task_slots(df.sparkSession), partition_count(df)
    if slots and parts is not None and parts < slots:
        return df.repartition(slots)
    return df


def partition_count(df: DataFrame) -> int | None:
    """Partitions the DataFrame's plan produces, or None where the session
    cannot tell (a remote Spark Connect session has no RDD view)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def task_slots(spark: SparkSession) -> int | None:
    """Tasks the session can run at once, or None where it cannot tell."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def string_schema(layout: Layout) -> T.StructType:
    """All-string schema with one column per layout position."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in layout.fields])


def read_extract_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Lines of an extract as a ``line`` column.

    ``fmt="text"`` reads plain text files, one record per line;
    ``fmt="parquet"`` reads a table that already has a ``line`` column.
    """
    if fmt == "text":
        return spread(spark.read.text(path).withColumnRenamed("value", "line"))
    if fmt == "parquet":
        return spread(spark.read.parquet(path).select("line"))
    raise ValueError("fmt must be 'text' or 'parquet'")


def _field(parts: Column, i: int) -> Column:
    return F.coalesce(F.get(parts, i), F.lit(""))


def split_fields(
    lines: DataFrame,
    layout: Layout,
    names: tuple[str, ...] | list[str] | None = None,
    line_col: str = "line",
    keep: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Fields of each line by position, with no quote handling.

    ``names`` picks layout fields (all of them by default); ``keep`` lists
    input columns carried along, such as the line itself.
    """
    names = tuple(layout.fields if names is None else names)
    # The line is split once in its own projection; the optimizer keeps an
    # expensive expression that is used many times from being inlined into
    # every field.
    staged = lines.select(*[F.col(c) for c in keep], F.split(F.col(line_col), r"\|", -1).alias("_parts"))
    cols = [F.col(c) for c in keep] + [_field(F.col("_parts"), layout.position(n)).alias(n) for n in names]
    return staged.select(*cols)


def csv_fields(lines: DataFrame, layout: Layout, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a table of lines into the layout's CSV fields, after the input columns named in ``keep``.

    Every non-empty line gives a record.  The parser makes none of a line
    with only spaces, so that line is taken as its first field.

    Each line is parsed once.  ``explode`` keeps it so: filters on the fields
    stay above it, while in a plain projection they would be moved down to the
    lines, with a parse of the whole line for each use of a field.
    """
    schema = string_schema(layout)
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    parsed = F.from_csv(F.col(line_col), ddl, {k: v for k, v in CSV_READ_OPTIONS.items() if k != "header"})
    blank = F.when(~F.col(line_col).rlike(r"[^\x00-\x20]"), F.col(line_col))
    return (
        lines.where(F.col(line_col) != "")
        .select(*keep, blank.alias("blank"), F.explode(F.array(parsed)).alias("r"))
        .select(*keep, F.coalesce("blank", F.col("r").getField(layout.fields[0])).alias(layout.fields[0]),
                *[F.col("r").getField(n).alias(n) for n in layout.fields[1:]])
    )


def read_delimited_files(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read headerless ``|``-delimited files as the layout's CSV fields."""
    return csv_fields(spark.read.text(path), layout, "value")
