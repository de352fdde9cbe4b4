"""The named jobs, for the command line and schedulers."""

from __future__ import annotations

from shelfspark.plans import (approx, catalog, document_export, genres, learning, pages, places, rating_documents,
                              rating_stats, recommenders, similarity, tags, works)
from shelfspark.streaming import jobs as streaming

JOBS = {
    fn.__name__: fn
    for module in (rating_documents, rating_stats, tags, genres, pages, catalog, places, approx, learning,
                   similarity, recommenders, document_export, works)
    for fn in vars(module).values()
    if callable(fn) and getattr(fn, "__module__", None) == module.__name__
    and not fn.__name__.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "base_dir")
}
JOBS.update({
    name: getattr(streaming, name)
    for name in ("rating_stream_book_counts", "rating_stream_hourly_counts", "user_documents_upsert",
                 "ratings_stream_ingest", "page_stream_settlement", "place_snapshot_merge")
})
