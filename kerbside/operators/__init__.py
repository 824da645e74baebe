"""Reusable DataFrame transformations, independent of storage layout and individual jobs."""
