"""Base tables built directly from the logs: request-level tables and hourly fact tables."""
