"""Writers.  Each fails without writing when its target already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are written byte for byte: no trimming of surrounding spaces.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "lineSep": "\n",  # else a carriage return inside a value would end the row when read back
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write a table as headerless delimited text (comma-separated by default)."""
    df.write.mode(mode).options(sep=sep, **CSV_WRITE_OPTIONS).csv(path)


def write_text_lines(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = "|",
                     mode: str = "errorifexists") -> None:
    """Write one plain text line per row, its columns joined by ``sep``.

    With a single string column the column is written as it is.
    """
    columns = columns or df.columns
    if len(columns) == 1:
        out = df.select(F.col(columns[0]).alias("value"))
    else:
        out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value"))
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a table in a columnar format (parquet by default)."""
    df.write.mode(mode).format(fmt).save(path)


def write_extract(records: DataFrame, path: str) -> None:
    """Write records as an extract: headerless ``|``-delimited lines that read back as the same CSV fields.

    A value that holds a ``|`` is put in double quotes.
    """
    quoted = [F.when(F.contains(F.col(c), F.lit("|")), F.concat(F.lit('"'), c, F.lit('"'))).otherwise(F.col(c)).alias(c) for c in records.columns]
    write_text_lines(records.select(*quoted), path)
