"""Data sources and sinks: input tables, text files, and persistent and scratch tables."""
