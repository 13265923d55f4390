"""Structured Streaming jobs. Each incrementally updates a table and resumes from its output directory on restart."""
