"""Incremental, restartable loading of landing folders with Structured Streaming."""
