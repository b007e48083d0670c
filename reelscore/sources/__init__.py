"""Data sources and sinks: input tables, text files, outputs and scratch storage."""
