"""Named jobs. Each takes ``(spark, base_dir)`` -- the folder holding the
tables -- and returns its result DataFrame; jobs that produce documents or
tables also take an optional output location."""
