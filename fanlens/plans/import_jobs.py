"""Loading raw text exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.functions.columns import file_day
from fanlens.session import job_dir, written
from fanlens.sources.text import split_fields
from fanlens.sources.outputs import replace_folder

ORDER_COLUMNS = "order_id string, uid bigint, exposures bigint, ts bigint, file_day date, promotion string"


def import_order_files(spark: SparkSession, folder: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """The daily order files of ``folder`` as one table, partitioned by the day in the file name.

    Files are named ``<yyyyMMdd>_fans`` or ``<yyyyMMdd>_nonfans`` (others are left alone) and hold
    tab-separated order id, user, exposures and time. Lines without exactly four fields, or with anything
    but whole numbers in the last three, go to ``quarantine`` with file name and reason; with ``strict``
    they fail the job and leave the table as it was."""
    root = job_dir(spark, "import_order_files", out_dir, folder)
    lines = spark.read.option("pathGlobFilter", "*_{fans,nonfans}").option("lineSep", "\n").text(folder)
    fields = split_fields("value", "\t")
    numbers = [F.when(F.get(fields, i).rlike(r"^[+-]?[0-9]+\z"), F.get(fields, i).try_cast("bigint")) for i in (1, 2, 3)]
    name = F.col("_metadata.file_name")
    reason = F.when(F.size(fields) != 4, "field count")
    for column, number in zip(("user", "exposures", "time"), numbers, strict=True):
        reason = reason.when(number.isNull(), f"bad {column}")
    parsed = written(lines.select(
        F.get(fields, 0).alias("order_id"), *[n.alias(c) for n, c in zip(numbers, ("uid", "exposures", "ts"), strict=True)],
        file_day(name).alias("file_day"), F.substring_index(name, "_", -1).alias("promotion"),
        F.col("value").alias("line"), name.alias("file_name"), reason.alias("reason")), "order_lines")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    if strict and (first := bad.first()):
        raise ValueError(f"{first.reason} in {first.file_name}: {first.line!r}")
    replace_folder(spark, f"{root}/quarantine", bad.write.parquet)
    orders = parsed.where(F.col("reason").isNull()).drop("line", "file_name", "reason")
    # One shuffle by day and user: few files per day, and a day with many orders is spread over tasks.
    spread = orders.repartition("file_day", F.pmod(F.xxhash64("uid"), F.lit(8)))
    table = replace_folder(spark, f"{root}/orders", spread.write.partitionBy("file_day").parquet)
    return spark.read.schema(ORDER_COLUMNS).parquet(table).select("order_id", "uid", "exposures", "ts", "file_day", "promotion")
