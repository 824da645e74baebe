"""Unpacked environment records: cleaning, coverage, sensor health and distributions."""
