"""Structured Streaming jobs."""

from .loads import start_insert_stream, start_media_stream

__all__ = ["start_insert_stream", "start_media_stream"]
