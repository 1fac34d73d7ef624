"""Structured Streaming jobs. Each resumes from its checkpoint, and replaying a batch never creates duplicates."""
