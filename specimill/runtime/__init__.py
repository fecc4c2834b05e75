"""Cluster runtime utilities for all jobs: configuration, shared storage and size estimation."""
