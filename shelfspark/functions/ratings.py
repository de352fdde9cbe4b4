"""Rating validity and time bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_VOTE = 1
MAX_VOTE = 5


def is_valid_vote(book_id: str | Column = "book_id", rating: str | Column = "rating") -> Column:
    """A usable vote names a book and carries a rating from 1 to 5."""
    book_id = F.col(book_id) if isinstance(book_id, str) else book_id
    rating = F.col(rating) if isinstance(rating, str) else rating
    return book_id.isNotNull() & rating.between(MIN_VOTE, MAX_VOTE) & rating.isNotNull()


def invalid_reason(book_ids_known: Column | None = None) -> Column:
    """The first failing check of a ratings row, or null when the row is usable.

    ``book_ids_known`` is a boolean column telling whether ``book_id`` is in the
    catalogue (from a left join against ``books``); without it the catalogue
    check is skipped.
    """
    reason = (F.when(F.col("book_id").isNull(), F.lit("null_book"))
              .when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~F.col("rating").between(MIN_VOTE, MAX_VOTE), F.lit("rating_out_of_range")))
    if book_ids_known is not None:
        reason = reason.when(~book_ids_known, F.lit("unknown_book"))
    return reason


def to_utc(ts: str | Column) -> Column:
    """Shift a timestamp so that its session-time rendering is its UTC wall clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(to_utc(ts)), "month")
