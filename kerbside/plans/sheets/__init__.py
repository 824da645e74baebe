"""Hourly CSV files from other studies: inspection, joining, repair and comparison."""
