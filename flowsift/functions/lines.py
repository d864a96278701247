"""Column expressions for raw capture lines.

Capture files are plain comma-separated text with no quoting.  A line is split
on every comma and its fields are addressed by position, so a damaged line can
be measured and reported instead of breaking the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.schema import HEADER_LINE


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (files written with CRLF endings)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty and trailing fields ('' gives one field)."""
    return F.split(line, ",", -1)


def field(parts: Column, index: int) -> Column:
    """Field at a 0-based position, NULL when the line is too short."""
    return F.get(parts, index)


def is_header(line: Column) -> Column:
    return line == F.lit(HEADER_LINE)


def with_fields(lines, line_col: str = "line"):
    """Add ``clean`` (line without its trailing CR), ``parts`` and ``n_fields``."""
    clean = strip_cr(F.col(line_col))
    return lines.withColumn("clean", clean).withColumn("parts", split_fields(F.col("clean"))).withColumn(
        "n_fields", F.size("parts")
    )
