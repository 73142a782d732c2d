"""Batch jobs that move bars between archives, landing folders and stored tables."""
