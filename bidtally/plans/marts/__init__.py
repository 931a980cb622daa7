"""Hourly and daily data marts for analysts and dashboards."""
