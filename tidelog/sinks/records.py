"""Sinks for key/value output records and quarantines.

Output topics are written as zstd-compressed Parquet folders of ``key,
value`` records (plus any ordering columns), the file-system stand-in for a
compacted topic. Writes go through Spark's commit protocol: a folder is
complete only when its ``_SUCCESS`` marker exists, and a failed or retried
job never leaves partial files visible to readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidelog.session import new_work_dir

COMPRESSION = "zstd"


def write_records(spark: SparkSession, records: DataFrame, name: str, out_dir: str | None = None,
                  order: list[str | Column] | None = None) -> DataFrame:
    """Write ``records`` to ``out_dir`` (a fresh folder under the checkpoint root by default).

    Returns the records read back from the written folder, so the result
    reflects exactly what consumers of the folder see. ``order`` sorts the rows
    within and across files (e.g. by key and sequence number); a key with many
    rows may span several files. A folder that exists already is an error.
    """
    path = out_dir or new_work_dir(spark, name)
    if order:
        records = records.repartitionByRange(*order).sortWithinPartitions(*order)
    records.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def write_quarantine(spark: SparkSession, rejects: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected records with their reason to a quarantine folder; return them as read back."""
    return write_records(spark, rejects, f"{name}-quarantine", out_dir)
