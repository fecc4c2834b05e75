"""Predefined queries for every job and report, each a function of ``(spark, data_dir)``."""
