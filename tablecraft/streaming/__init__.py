"""Incremental jobs: new raw files cleaned and appended as they arrive."""

from tablecraft.streaming.calls import ingest_calls

__all__ = ["ingest_calls"]
