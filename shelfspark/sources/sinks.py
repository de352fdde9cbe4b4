"""Writers for documents, flat records and text lines.

Every writer runs on the executors, one file per partition; nothing passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_documents(df: DataFrame, target: str, fmt: str = "json", mode: str = "append",
                    **options) -> None:
    """Write one document per row (JSON Lines by default, or Parquet).

    Null fields are written out rather than dropped. ``mode='append'`` adds to
    earlier output; ``mode='overwrite'`` replaces it so a rerun does not
    duplicate documents.
    """
    writer = df.write.format(fmt).mode(mode)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(target)


def write_records(df: DataFrame, target: str, fmt: str = "json", mode: str = "append",
                  order_by: list[str] | None = None) -> None:
    """Write flat rows. With ``order_by`` the rows are globally sorted as the
    last step (a range-partitioned sort), so part files follow that order."""
    if order_by:
        df = df.orderBy(*order_by)
    write_documents(df, target, fmt=fmt, mode=mode)


def write_enriched_lines(df: DataFrame, path: str, column: str = "value", order_by: str | None = None) -> None:
    """Replace ``path`` with one text line per row. The output is a pure
    function of the input, so a rerun after a failure gives the same files.
    With ``order_by`` the files, read by name, hold the lines in that order."""
    if order_by:
        df = df.orderBy(order_by)
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def to_json_documents(df: DataFrame, keys: list[str] | None = None) -> Column:
    """Serialise whole rows (or the given columns) as JSON text, nulls kept."""
    cols = keys or df.columns
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
