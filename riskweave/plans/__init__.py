"""Batch jobs: each reads named inputs, chains operators and saves tables under a prefix."""
