"""Reports, maps and searches over interpreted records."""
