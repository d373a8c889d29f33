"""Composed loads: landed input to stored tables, exports and reports."""
