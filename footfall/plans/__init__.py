"""Whole jobs.  Each job function takes ``(spark, data_dir, ...)`` where
``data_dir`` holds the input tables as ``<name>.parquet``, runs one lazy plan,
writes the outputs the job promises under a new run folder, and returns its
result as a DataFrame (read back from what it wrote, so collecting the
result does not recompute the job)."""
