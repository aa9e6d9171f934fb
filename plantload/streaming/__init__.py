"""Incremental refresh of the weekly board as order-book exports arrive."""

from plantload.streaming.refresh import refresh_stream, start_refresh

__all__ = ["refresh_stream", "start_refresh"]
