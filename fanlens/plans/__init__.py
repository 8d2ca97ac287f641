"""The named jobs. Each takes ``(spark, data_dir)`` plus keyword parameters (days, sizes, output
folder) and returns its result table. ``data_dir`` holds one Parquet file per raw table; written
outputs go under ``out_dir`` or the session's shared folder (see :mod:`fanlens.session`)."""
