"""Structured Streaming jobs: topic -> Bronze landing and Bronze -> Silver cleaning."""

from stratus.streaming.bronze import bronze_stream_query
from stratus.streaming.silver import clean_stream, silver_stream_query
from stratus.streaming.sources import message_stream, table_stream

__all__ = ["bronze_stream_query", "clean_stream", "message_stream", "silver_stream_query", "table_stream"]
