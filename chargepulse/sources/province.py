"""The province code list: text lines ``code name`` loaded into a lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def province_lines_tokens(lines: DataFrame) -> DataFrame:
    """Split every line at each single blank: token 0 is the code, token 1 the name.

    Empty tokens are values (``'124  X'`` has the empty name), further tokens are
    ignored, nothing is trimmed.  A line with fewer than two tokens fails the
    job with an error naming the line.
    """
    tokens = F.split(F.col("line"), " ", -1)
    return lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.when(F.size(tokens) >= 2, F.get(tokens, 0))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit("province list line "),
                    F.col("line_no").cast("string"),
                    F.lit(" has no name: '"),
                    F.col("line"),
                    F.lit("'"),
                )
            )
        )
        .alias("code"),
        F.get(tokens, 1).alias("name"),
    )


def load_province_dim(lines: DataFrame) -> DataFrame:
    """One row per code with the name of its last line: ``code, name, line_no``.

    The last line (largest ``line_no``) wins, so joining orders to the result
    never multiplies them.
    """
    winner = F.max_by(F.struct("name", "line_no"), F.col("line_no"))
    return (
        province_lines_tokens(lines)
        .groupBy("code")
        .agg(winner.alias("w"))
        .select("code", F.col("w.name").alias("name"), F.col("w.line_no").alias("line_no"))
    )


def dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Codes listed on two or more lines, how many distinct names, and the winner."""
    return (
        province_lines_tokens(lines)
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("name").alias("distinct_names"),
            F.max_by("name", "line_no").alias("winning_name"),
        )
        .filter(F.col("lines") >= 2)
    )


def shared_province_names(dim: DataFrame) -> DataFrame:
    """Names held by two or more codes of the loaded lookup, with the codes sorted."""
    return (
        dim.groupBy("name")
        .agg(F.array_sort(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).alias("code_count"))
        .filter(F.col("code_count") >= 2)
    )
