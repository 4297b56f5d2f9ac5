"""Readers and writers: stored tables, landed CSV files and the tick topic."""
