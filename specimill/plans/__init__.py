"""End-to-end batch jobs, from input to stored output."""
