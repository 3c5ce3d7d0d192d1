"""Topic exports: the five-column record envelope every job reads.

A topic export holds the records of one topic as the stream jobs receive
them: ``partition INT, offset BIGINT, ts TIMESTAMP, key STRING, value STRING``.
A record is identified by ``(partition, offset)``; exports may hold re-read
copies (exact repeats of a row), which are one record. Log order is
``(ts, partition, offset)`` and is total over records.

The schema is fixed, never inferred, so a malformed or drifting export fails
at the reader instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# Columns that identify a record, and the total log order over records.
RECORD_ID = ["partition", "offset"]
LOG_ORDER = ["ts", "partition", "offset"]


def topic_path(folder: str, topic: str) -> str:
    """Location of a topic export inside a folder of exports."""
    return os.path.join(folder, f"{topic}.parquet")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic export (a Parquet file or folder) with the fixed schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of topic-export files as a stream, oldest files first.

    Each new file is one slice of the topic in log order, as an exporter or a
    connector landing the topic in files writes them.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                         exactly_once_reads: bool = False, **client_options: str) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading a topic from its start.

    ``client_options`` are passed through as ``kafka.*`` settings (security
    protocol, SASL mechanism and JAAS config, ...). Reading committed records
    only matches transactional producers. The Kafka connector jar must be on
    the classpath; select ``partition, offset, timestamp AS ts, CAST(key AS
    STRING), CAST(value AS STRING)`` to obtain the record envelope.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if exactly_once_reads:
        opts["kafka.isolation.level"] = "read_committed"
    for k, v in client_options.items():
        opts[k if k.startswith("kafka.") else f"kafka.{k.replace('_', '.')}"] = v
    return opts


def read_kafka_topic(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Read a Kafka topic (options from :func:`kafka_stream_options`) as the record envelope.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.selectExpr("partition", "offset", "timestamp AS ts", "CAST(key AS STRING) AS key",
                          "CAST(value AS STRING) AS value")


def repeated_records(df: DataFrame) -> DataFrame:
    """Ids of the records that an export holds more than once, and their number of ``copies``.

    Only the ids are shuffled, not the payloads.
    """
    return df.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one row per record: re-read copies share ``(partition, offset)`` and every column.

    ``df`` must carry the record id and only columns derived from the record,
    so copies are equal in every column and ``distinct`` keeps one of each.
    Unlike ``dropDuplicates``, which keeps ``first()`` of the other columns and
    falls back to a sort-based aggregate for text, ``distinct`` stays a hash
    aggregate; an input already hash-spread on the record id needs no
    further shuffle.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"drop_copies needs the record id columns; missing {missing}")
    return df.distinct()
