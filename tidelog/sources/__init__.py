"""Readers for topic exports and changelogs (batch and streaming)."""

from tidelog.sources.topics import (
    LOG_ORDER,
    RECORD_ID,
    TOPIC_SCHEMA,
    drop_copies,
    kafka_stream_options,
    read_kafka_topic,
    read_topic,
    read_topic_stream,
    topic_path,
)

__all__ = [
    "LOG_ORDER",
    "RECORD_ID",
    "TOPIC_SCHEMA",
    "drop_copies",
    "kafka_stream_options",
    "read_kafka_topic",
    "read_topic",
    "read_topic_stream",
    "topic_path",
]
