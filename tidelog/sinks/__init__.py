"""Sinks: key/value output records, quarantine folders, and the tables that streams write batch by batch."""

from tidelog.sinks.batch_store import BatchStore
from tidelog.sinks.records import COMPRESSION, write_quarantine, write_records

__all__ = ["BatchStore", "COMPRESSION", "write_quarantine", "write_records"]
