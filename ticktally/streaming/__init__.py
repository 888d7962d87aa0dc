"""Structured Streaming jobs. Each resumes from its output directory on restart."""
