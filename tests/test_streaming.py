"""Streaming results do not depend on how files fall into batches."""

import pytest

from fanlens.sources.outputs import read_partitions, write_partitions


def test_a_repeated_batch_replaces_its_partition(spark, tmp_path):
    path, schema = f"{tmp_path}/sums", "n bigint, batch_id bigint"
    assert read_partitions(spark, path, schema, "batch_id").count() == 0
    for batch_id, n in ((0, 10), (1, 20), (2, 30), (1, 20), (2, 31)):
        write_partitions(spark.createDataFrame([(n, batch_id), (1, batch_id)], schema), path, "batch_id")
    rows = read_partitions(spark, path, schema, "batch_id").groupBy("batch_id").sum("n").collect()
    assert dict(map(tuple, rows)) == {0: 11, 1: 21, 2: 32}
