"""Scheduler-agnostic hourly and daily pipeline runs, with all loads gated by readiness and data quality checks."""
