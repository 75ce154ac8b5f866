"""Readers and writers for N-Triples, cluster JSON, CSV and a data directory's Parquet tables."""
