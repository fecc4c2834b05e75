"""Country boundary and taxonomy lookup tables for joining to records."""
