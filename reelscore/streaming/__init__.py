"""Structured Streaming jobs.

Each job processes all available files, updates its tables and returns. When restarted with the
same ``output_dir``, it resumes from its checkpoint, so it can be scheduled as often as fresh
results are needed.
"""
