"""Text outputs: one tuple-shaped line per row, and headerless CSV.

Text outputs print each row as ``(a,b,c)``; nested values
(arrays, structs) are written as JSON inside the tuple, and backslashes and
line breaks inside text are escaped, so one row is always one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.coalesce(F.to_json(c), F.lit("null"))
    if isinstance(dtype, T.StringType):
        # Backslashes and line breaks are escaped so every row stays on one line.
        escaped = F.regexp_replace(c, r"\\", r"\\\\")
        escaped = F.regexp_replace(F.regexp_replace(escaped, "\n", r"\\n"), "\r", r"\\r")
        return F.coalesce(escaped, F.lit("null"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def tuple_lines(df: DataFrame) -> DataFrame:
    """One ``value`` column: ``(f1,f2,...)`` per row, NULL written as ``null``."""
    parts = [_field_text(df, f.name) for f in df.schema.fields]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    tuple_lines(df).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = False,
              mode: str = "overwrite", order_by: str | None = None) -> None:
    """Headerless CSV by default; ``single_file`` asks for one part file.

    One file funnels the whole table through one task, so it is meant for
    small daily tables such as the training table, not for post-level data.
    ``order_by`` orders the lines of each file.
    """
    out = df.coalesce(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(order_by)
    (out.write.mode(mode).option("header", header).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(path))
