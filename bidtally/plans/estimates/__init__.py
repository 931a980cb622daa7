"""Estimation jobs over the logs: sketches, identity clusters, bid models and a volume forecast."""
