"""Structured Streaming loads."""

from starmart.streaming.snapshot_stream import snapshot_stream_load

__all__ = ["snapshot_stream_load"]
