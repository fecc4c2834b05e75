"""Readers for Darwin Core archives and for the harvested Parquet tables."""
