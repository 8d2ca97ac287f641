"""Readers and writers: exact round trips, malformed lines dropped, file names and days."""

import os

import pytest
from pyspark.sql import types as T
from fanlens.sources.tables import read_partitions


SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("uid", T.LongType()),
                       T.StructField("exposures", T.LongType()), T.StructField("ts", T.LongType())])


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def test_partition_filters(spark):
    df = spark.createDataFrame([("20251031",), ("20251101",), ("20251201",)], "dt string")
    assert [r.dt for r in read_partitions(df, since="20251101", until="20251130").collect()] == ["20251101"]
    assert [r.dt for r in read_partitions(df, equals="20251201").collect()] == ["20251201"]


def test_order_files_quarantine_and_strict(spark, tmp_path):
    from fanlens.plans.import_jobs import import_order_files
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "20260101_fans").write_text("a\t1\t2\t3\na\t1\t2\t3\nb\t1\t\t3\nc\t1\t2\n")
    (tmp_path / "in" / "20260102_nonfans").write_text(" d \t1\t2\t99999999999999999999\n e \t1\t2\t3\n")
    (tmp_path / "in" / "20260102.data").write_text("1\tfeed\n")
    for _ in range(2):
        got = import_order_files(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
        assert sorted((r.order_id, str(r.file_day), r.promotion) for r in got.collect()) == [
            (" e ", "2026-01-02", "nonfans"), ("a", "2026-01-01", "fans"), ("a", "2026-01-01", "fans")]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r.file_name, r.reason) for r in bad) == [
        ("20260101_fans", "bad exposures"), ("20260101_fans", "field count"), ("20260102_nonfans", "bad time")]
    with pytest.raises(ValueError, match="20260"):
        import_order_files(spark, str(tmp_path / "in"), strict=True, out_dir=str(tmp_path / "out"))


def test_second_run_replaces_outputs(spark, sf001, tmp_path):
    """Two runs, then a plain read: one copy of features, new-user file and model."""
    from fanlens.operators.segments import load_model
    from fanlens.plans import rfm_jobs, segment_jobs
    small = sf001.replace("sf0.01", "sf0.001")
    for _ in range(2):
        features = rfm_jobs.monthly_rfm_features(spark, small, out_dir=str(tmp_path / "f"))
        labels = rfm_jobs.new_user_labels(spark, small, run_day="20260201", out_dir=str(tmp_path / "n"))
        segment_jobs.train_segment_model(spark, small, out_dir=str(tmp_path / "m"))
    again = spark.read.parquet(str(tmp_path / "f" / "features"))
    assert again.columns == features.columns and again.count() == features.count() == again.select("uid").distinct().count()
    assert spark.read.text(str(tmp_path / "n" / "20260201")).count() == labels.count()
    assert load_model(str(tmp_path / "m" / "current")).clusterCenters()
