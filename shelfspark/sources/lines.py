"""Tab-separated text exports read as whole lines, and the order of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_keyed_lines(spark: SparkSession, path: str, key_index: int = 4,
                     key_name: str = "isbn") -> DataFrame:
    """Read a text export line by line (no header, no quoting) and take the
    tab-separated field at ``key_index`` as ``key_name``: null when the line is
    shorter or the field is empty. Lines are kept whole, carriage returns
    included."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    field = F.get(F.split("line", "\t"), key_index)
    return lines.withColumn(key_name, F.when(field != "", field))


def number_lines(rows: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the rows of a table read from files, from 1: files by name, and within each as stored.

    ``rows`` must come straight from the reader. Each part of a file that one task
    reads is counted where it is, and only the counts are summed up to where each
    part begins, so no row moves and no task sees more than its own part.
    """
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_row"))
    part = ["_file", "_path", "_start"]
    parts = placed.groupBy(*part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy(*part)) - F.col("_n")
    parts = parts.select(*part, (before - F.col("_first") + 1).alias("_shift"))
    return placed.join(parts, part).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(name))
