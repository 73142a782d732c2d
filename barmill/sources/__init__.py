"""Readers for ZIP archives, landing folders and CSV files."""
