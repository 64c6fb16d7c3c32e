"""Iterative algorithms on the graph of IDs and their shared identifiers."""
