"""Readiness checks that gate loads, fatal and warning data quality checks, and diagnostic reports."""
