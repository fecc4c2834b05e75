"""Facets: each parses one aspect of a record into typed fields with data quality flags."""
