"""Keeping and renaming columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (in its order), renamed to its values,
    e.g. ``{"user_id": "id_utente"}`` or ``{"goodreads_book_id": "gr_id"}``."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])
