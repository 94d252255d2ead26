"""Readers and writers: stored tables, CSV files and saved models."""
