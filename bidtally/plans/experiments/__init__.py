"""Experiment jobs: request-to-group assignments and their revenue impact."""
