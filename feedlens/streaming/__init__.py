"""Structured Streaming versions of the master build and the critical-ghost alerts."""

from feedlens.streaming.master_stream import (
    StreamPaths,
    compact,
    current_alerts,
    current_master,
    run_until_caught_up,
    start_master_stream,
    stream_feeds,
)

__all__ = [
    "StreamPaths",
    "stream_feeds",
    "start_master_stream",
    "run_until_caught_up",
    "current_master",
    "current_alerts",
    "compact",
]
