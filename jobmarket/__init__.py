"""Spark jobs for a job-market data load.

The package turns landed offer-search pages, crawled offer pages, a JSON-lines
offer log and employment-access statistics into the stored offer and statistics
tables, and reports on them. Every transform is a DataFrame function; table
loads write new table versions instead of rewriting what they read.
"""

__all__ = ["schemas", "session", "storage"]
