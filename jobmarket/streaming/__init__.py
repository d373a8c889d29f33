"""Incremental loads with Structured Streaming over landing folders."""
