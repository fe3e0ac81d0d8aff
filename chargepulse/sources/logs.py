"""Landed log lines: clean-up before a line is decoded as a message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One leading byte-order mark, then white space (blank, tab, CR, LF) at both ends.
_LEADING_BOM = "^\ufeff"
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def clean_line(line):
    """The line without one leading U+FEFF and without white space at both ends."""
    return F.regexp_replace(F.regexp_replace(line, _LEADING_BOM, ""), _EDGE_SPACE, "")


def prepare_log_lines(lines: DataFrame) -> DataFrame:
    """``file_path``, ``line_no`` and the cleaned text of each line as ``text``.

    Empty lines and comment lines (starting with ``#`` after clean-up) are
    dropped without rejection; every other line is one message value.  Copies of
    a line stay: jobs remove them after decoding, when the rows are narrow.
    """
    cleaned = lines.select("file_path", "line_no", clean_line(F.col("line")).alias("text"))
    return cleaned.filter((F.length("text") > 0) & ~F.col("text").startswith("#"))
