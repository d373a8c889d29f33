"""Scans of landed inputs: API pages, statistics responses, crawled pages, the offer log."""
