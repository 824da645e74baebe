"""Readers and writers: Parquet tables, JSON deliveries, spreadsheet CSV and stored tables."""
