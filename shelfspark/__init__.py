"""shelfspark: Spark jobs for book-catalogue, rating, tag, bookseller-page and place data.

The package is organised by role:

* ``sources``   -- declared schemas, table readers (Parquet, CSV, tab-separated
  lines) and document / record / text writers.
* ``functions`` -- column expressions shared by the jobs (rating validity, ISBN
  normalisation, HTML page parsing, genre clean-up, great-circle distance).
* ``operators`` -- DataFrame-to-DataFrame building blocks (nesting, ranking,
  joins, settlement, grid joins, connected components, similarity).
* ``plans``     -- the named jobs: each reads tables from a folder and returns the
  result DataFrame, optionally writing it.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
