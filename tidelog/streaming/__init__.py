"""Structured Streaming forms of the jobs: checkpointed, restartable, exactly-once outputs."""

from tidelog.streaming import batches, jobs

__all__ = ["batches", "jobs"]
