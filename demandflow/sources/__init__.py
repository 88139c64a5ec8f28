"""Readers and writers: raw feeds, the curated table, SQL tables and CSV reports."""
