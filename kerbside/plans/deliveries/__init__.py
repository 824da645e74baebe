"""Reconcile delivered files and ingest their records exactly once into typed tables."""
