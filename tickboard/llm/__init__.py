"""Preparing text corpora for language-model training: filters, deduplication, scans, mixing and sharding."""
