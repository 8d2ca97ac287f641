"""Readers and writers: Parquet tables, delimited text, daily files, features and LIBSVM."""
