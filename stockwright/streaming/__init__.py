"""Structured Streaming jobs: landed pages applied as they arrive."""

from stockwright.streaming.page_stream import streaming_sync, streaming_sync_paths
from stockwright.streaming.stock_alerts import stock_alerts

__all__ = ["stock_alerts", "streaming_sync", "streaming_sync_paths"]
